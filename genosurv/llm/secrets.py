"""Secret scans that weigh candidates by who owns them.

Patterns find credentials in texts. Across the corpus, each candidate's value is
counted by distinct repositories and owners. A value that many owners share is
an example copied from documentation; a value of few owners looks live.
Everything runs as Spark functions on whole texts.

Null texts count as empty. Each row gives one row, repeated rows included. Rows
without an owner or repository add none to a value's counts, so their
candidates look live unless others share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.store import numbered, stored
from genosurv.session import table

#: Kinds of credentials in the order in which spans of equal start are listed.
#: For each: its pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "issued": (r"(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
}
#: Kinds that are always reported; the others only where they look live.
ALWAYS = ("assign", "access", "hex")
#: Owners from which on a value counts as a copied example.
SHARED_OWNERS = 3
#: Matches of a text that are gathered in one list before it joins the others.
CHUNK = 128
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def kind_spans(text: Column, rank: int, kind: str) -> Column:
    """Leftmost matches that do not overlap, with places in characters: the text between matches tells where they start."""
    pattern, group, least = KINDS[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        value = F.regexp_extract(part["hit"], pattern, group)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(part["hit"])).alias("end"),
            F.lit(kind).alias("kind"), value.alias("value"),
        )
        found = part["hit"].isNotNull() & (F.length(value) >= least)
        spans = F.when(found, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + F.coalesce(F.length(part["hit"]), F.lit(0))).alias("at"), spans.cast(SPANS).alias("spans"))

    none = F.array().cast(SPANS)

    def add_chunk(done: Column, chunk: Column) -> Column:
        """Spans are gathered by chunks of matches, as adding one to a list copies it."""
        own = F.aggregate(F.slice(done["parts"], chunk * CHUNK + 1, CHUNK), F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return F.struct(own["at"].alias("at"), F.concat(done["chunks"], F.array(own["spans"])).alias("chunks"), done["parts"].alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("chunks"), parts.alias("parts"))
    chunks = F.sequence(F.lit(0), F.floor((F.regexp_count(text, F.lit(pattern)) + 1) / CHUNK).cast("int"))
    found = F.flatten(F.aggregate(chunks, start, add_chunk)["chunks"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def candidate_spans(documents: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Store ``row``, ``doc_id``, ``owner``, ``repository`` and the candidate ``spans`` of every document, in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = F.concat(*(kind_spans(F.col("text"), i, k) for i, k in enumerate(KINDS)))
    rows = documents.select("doc_id", owner.alias("owner"), repository.alias("repository"), text.alias("text"))
    found = rows.select("doc_id", "owner", "repository", F.array_sort(spans).alias("spans"))
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")


def value_owners(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each candidate value, by its hash."""
    seen = candidates.select("owner", "repository", F.explode("spans.value").alias("value"))
    pairs = seen.select(F.sha2("value", 256).alias("value"), "owner", "repository").distinct()
    return pairs.groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )


def ownership(candidates: DataFrame, shared: int = SHARED_OWNERS) -> DataFrame:
    """``row`` and its ``spans`` with ``live``: whether fewer than ``shared`` owners and repositories hold the value."""
    each = candidates.select("row", F.explode("spans").alias("span")).withColumn("value", F.sha2("span.value", 256))
    known = each.join(value_owners(candidates), "value")
    live = (F.col("owners") < shared) & (F.col("repositories") < 2 * shared)
    span = F.struct("span.start", "span.rank", "span.end", "span.kind", "span.value", live.alias("live"))
    return known.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Counts and places of the credentials in each document, and how many look live."""
    candidates = candidate_spans(documents, owner, repository)
    rows = candidates.select("row", "doc_id").join(ownership(candidates), "row", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,live:boolean>>"))
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.array_remove(kinds, k))) for k in ALWAYS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, ALWAYS, strict=True)]
    kept = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS) | s["live"])
    return rows.select("doc_id", spans.alias("spans")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(kept).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def secret_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The secret report of every document; its source owns it, with a repository for each language."""
    documents = table(spark, tables, "documents")
    return secret_report(documents, F.col("source"), F.concat_ws("/", "source", "lang"))


def redact(documents: DataFrame, owner: Column, repository: Column, mark: str = "[secret]") -> DataFrame:
    """Replace credentials that look live by ``mark``; copied examples and all other text stay as they are.

    The columns stay those of ``documents``; ``n_chars`` follows the text. Each
    row is cut by the credentials in its own text, also where rows share an id.
    """
    rows = numbered(documents, "documents")
    columns = {c: F.col(f"document.`{c}`") for c in documents.columns}
    keyed = rows.select(*(col.alias(c) for c, col in columns.items() if c != "doc_id"), F.col("row").alias("doc_id"))
    candidates = candidate_spans(keyed, owner, repository)
    live = candidates.select("row", "doc_id").join(ownership(candidates), "row").select("doc_id", F.explode("spans").alias("span")).where("span.live")
    longest_first = F.sort_array(F.collect_set(F.struct((-F.length("span.value")).alias("order"), F.col("span.value").alias("value"))))
    by_row = live.groupBy(F.col("doc_id").alias("row")).agg(longest_first.alias("secret_values"))
    joined = rows.join(by_row, "row", "left")
    text = F.aggregate("secret_values", columns["text"], lambda text, v: F.replace(text, v["value"], F.lit(mark)))
    text = F.when(F.col("secret_values").isNull(), columns["text"]).otherwise(text)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*(changed.get(c, col).alias(c) for c, col in columns.items()))
