"""Near-duplicate documents by a Jaccard join over word shingles.

A document is the set of its five-word shingles. Two documents link when the
sets' intersection is at least 75 % of their union. Equal sets are one class.
Classes are found by their prefixes in a common order of shingles, frequent
ones last: similar sets share a shingle among the first quarter or so.

* Rare shingles of the prefix are indexed singly.
* Frequent ones of short sets are indexed in pairs, from prefixes that are one
  shingle longer, since similar sets then share two of them. Longer sets would
  give too many pairs; they index frequent shingles singly as well.

Within an index entry, classes are first compared with the entry's smallest and
largest class. That joins most copies without listing all pairs. Only classes
that are still apart are then compared with each other:

* Entries of up to ``FULL`` classes give their pairs.
* A pair that meets in fuller entries only must share several of them, the more
  the larger its sets are. So a class with fewer full entries than that leaves
  them all, as long documents with a widespread passage do. Others keep only the
  first ones. Each class brings its few smallest entries along, so that nearly
  every pair is formed once, in the smallest entry that it shares.

A bitmap of each set bounds the intersection and rules most pairs out; the rest
are counted exactly.

Null and blank texts have no shingles and link with nothing. Each row gives one
row; rows that share an id stay rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.llm.store import numbered, stored
from genosurv.llm.words import SPACED_LOWER, map_texts, mix, shingles, slices, split_words, text_batches
from genosurv.operators.graph import components
from genosurv.operators.lookup import look_up
from genosurv.session import table

SHINGLE = 5
#: Sets link from an intersection of ``SAME`` per 100 of their union on.
SAME = 75
#: A shingle is frequent when more than one document in so many has it.
FREQUENT = 2000
#: Shingles up to which a set's frequent ones are indexed in pairs.
PAIRED = 64
#: Prefixes are extended by one shingle for so many that they have, and by one at least.
EXTENDED = 8
#: Classes up to which an index entry gives all of its pairs.
FULL = 16
#: Smallest full entries of a class that tell which pairs have met. Entries are hashes, so similar sets share one of them.
EARLY = 8
#: A set is widespread if one row in so many has it.
WIDESPREAD = 10_000
#: Classes up to which a list of them is sent to every executor; a longer one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Shingles that a task counts at a time.
COUNTED = 2_000_000
#: Bits of a shingle's hash; the rest of a 64-bit number holds the text within a slice.
BITS = 52
MAP_WORDS = 8


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's set begins, and the sorted shingles of all sets on end. Texts of fewer words are one shingle."""
    words = split_words(texts, SPACED_LOWER)
    owner = words.owner.astype(np.uint64) << np.uint64(BITS)
    found = []
    for size in range(1, SHINGLE + 1):
        chosen = words.first[:-1][words.counts == size] if size < SHINGLE else None
        if chosen is not None and not len(chosen):
            continue
        gram, whole = shingles(words, size)
        chosen = np.flatnonzero(whole) if chosen is None else chosen
        found.append(owner[chosen] | (gram[chosen] >> np.uint64(64 - BITS)))
    packed = np.unique(np.concatenate(found))
    starts = np.searchsorted(packed, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(BITS))
    return starts, packed & np.uint64((1 << BITS) - 1)


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles of more than one document in ``FREQUENT``, rarest first, from counts in every task.

    Their number is at most ``FREQUENT`` times the mean size of a set. A shingle
    that is spread so thinly that no task sees it twice may be missing, which
    changes the order and the work but no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (p for b in batches for p in slices(b, 0)):
            held.append(shingle_sets(part.column(0))[1])
            size += len(held[-1])
            if size >= COUNTED:
                yield repeated(held)
                held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingle[n > 1].astype(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    least = max(20, documents.count() // FREQUENT)
    counts = text_batches(documents.select(F.col("text").cast("string"))).mapInArrow(count, "shingle long, n long")
    found = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > least).toArrow()
    order = np.lexsort((found["shingle"].to_numpy(), found["n"].to_numpy()))
    return found["shingle"].to_numpy()[order].astype(np.uint64)


def prefix_keys(tokens: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Index entries of one set; ``rank`` is 0 for rare shingles and orders frequent ones."""
    n = len(tokens)
    length = n - (SAME * n + 99) // 100 + 1
    length += max(1, length // EXTENDED)
    rare = tokens[rank == 0][:length]
    if len(rare) in (length, n):
        return rare
    often = tokens[rank > 0][np.argsort(rank[rank > 0])][: length - len(rare)]
    single = often if n > PAIRED else often[:0]
    if SAME * n > 100 * PAIRED:
        return np.concatenate([rare, single])
    i, j = np.triu_indices(len(often), 1)
    with np.errstate(over="ignore"):
        pairs = mix(often[i] * np.uint64(0x9E3779B97F4A7C15) + often[j]) | np.uint64(1 << 63)
    return np.concatenate([rare, single, pairs])


def class_table(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Store each document's ``row``, ``doc_id``, set size ``n``, two hashes of the set, its bitmap and index entries."""
    known = np.sort(frequent)
    ranks = np.empty(len(frequent), np.int64)
    ranks[np.searchsorted(known, frequent)] = np.arange(1, len(frequent) + 1)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, tokens = shingle_sets(batch.column(1))
        sizes, keys = np.diff(starts), set_hashes(starts, tokens)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        bit = (tokens & np.uint64(64 * MAP_WORDS - 1)).astype(np.int64)
        odd = np.bincount(owner * 64 * MAP_WORDS + bit, minlength=len(sizes) * 64 * MAP_WORDS).astype(np.uint8) & 1
        bitmap = np.packbits(odd).view(np.int64).reshape(len(sizes), MAP_WORDS)
        rank = np.zeros(len(tokens), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
            rank = np.where(known[at] == tokens, ranks[at], 0)
        entries = [prefix_keys(tokens[a:b], rank[a:b]).view(np.int64) if b > a else tokens[:0].view(np.int64) for a, b in zip(starts, starts[1:], strict=False)]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, entries)]), pa.int32()), pa.array(np.concatenate(entries)))
        columns = [batch.column(0), pa.array(sizes), *map(pa.array, keys), *map(pa.array, bitmap.T.copy()), lists]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "k1", "k2", *_maps(), "entries"])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    longs = "".join(f", {c} long" for c in ("n", "k1", "k2", *_maps()))
    found = map_texts(source, describe, f"doc_id {source.schema['doc_id'].dataType.simpleString()}{longs}, entries array<long>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "sets")


def _maps(prefix: str = "m") -> list[str]:
    return [f"{prefix}{i}" for i in range(MAP_WORDS)]


def set_hashes(starts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set; 0 for an empty one."""
    with np.errstate(over="ignore"):
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens + np.uint64(s)), dtype=np.uint64)]) for s in (1, 1 << 60)]
        first, second = ((s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums)
    return first, second


def sized(rows: DataFrame) -> DataFrame:
    """Send a small table to every executor; leave a large one to a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def shared_entries(n: Column) -> Column:
    """Index entries that a set of ``n`` shingles shares with any larger set that it links with, at least."""
    length = n - F.ceil(SAME * n / 100) + 1
    return F.when(n <= PAIRED, 1).otherwise(1 + F.greatest(F.lit(1), F.floor(length / EXTENDED)))


def possible(a: str, b: str) -> Column:
    """Whether sizes and bitmaps leave room for a link: sets differ in at least as many shingles as their bitmaps in bits."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _maps()), F.lit(0))
    return (100 * F.least(n, m) >= SAME * F.greatest(n, m)) & (apart * (100 + SAME) <= (100 - SAME) * (n + m))


def promising(shared: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs with a row for each entry that they share, if these are enough and sizes and bitmaps allow a link.

    ``full`` counts the entries of a class that have given no rows.
    """
    counted = shared.groupBy("a", "b").agg(F.count("*").alias("shared"))
    both = counted.join(sized(facts).alias("x"), F.col("a") == F.col("x.class")).join(sized(facts).alias("y"), F.col("b") == F.col("y.class"))
    return both.where((F.col("shared") + F.least("x.full", "y.full") >= shared_entries(F.least("x.n", "y.n"))) & possible("x", "y")).select("a", "b")


def common_shingles(one: pa.Array, two: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the intersection and of the union of the sets of each text in ``one`` and the text beside it in ``two``."""
    both = [shingle_sets(texts) for texts in (one, two)]
    sizes = [np.diff(starts) for starts, _ in both]
    rows = [np.repeat(np.arange(len(one)), n).astype(np.uint64) << np.uint64(BITS) for n in sizes]
    packed = np.sort(np.concatenate([row | tokens for row, (_, tokens) in zip(rows, both, strict=True)]))
    twice = packed[1:][packed[1:] == packed[:-1]] >> np.uint64(BITS)
    common = np.bincount(twice.astype(np.int64), minlength=len(one))
    return common, sizes[0] + sizes[1] - common


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets link, by exact counts.

    Texts are moved rather than sets, which take several times the room, and only those of the pairs.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, 3)):
            common, union = common_shingles(part.column(2), part.column(3))
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= SAME * union))

    one, two = (texts.select(F.col("class").alias(c), F.col("text").alias(f"{c}_text")).join(sized(pairs.select(c).distinct()), c, "left_semi") for c in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "a_text", "b_text")
    return text_batches(both).mapInArrow(linked, "a long, b long").distinct()


def class_texts(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Store a text of each given class, read again from its first document."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = map(pa.array, set_hashes(*shingle_sets(batch.column(1))))
        return pa.RecordBatch.from_arrays([batch.column(0), *keys, batch.column(1)], ["doc_id", "k1", "k2", "text"])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = map_texts(source, hashed, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, k1 long, k2 long, text string")
    wanted = sized(classes.select("class", F.col("k1").alias("w1"), F.col("k2").alias("w2"), F.col("doc_id").alias("first")))
    same = (F.col("k1") == F.col("w1")) & (F.col("k2") == F.col("w2")) & F.col("doc_id").eqNullSafe(F.col("first"))
    return stored(found.join(wanted, same).select("class", "text"), "texts", "zstd")


def class_index(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries that classes share, and the classes with enough of them to have a link.

    An entry's rows tell its smallest and largest class, ``low`` and ``high``, and
    its number of classes, ``held``.
    """
    entry = Window.partitionBy("entry")
    index = classes.select("class", F.explode("entries").alias("entry"))
    index = index.withColumns({"low": F.min("class").over(entry), "high": F.max("class").over(entry), "held": F.count("*").over(entry)})
    index = stored(index.where("low < high"), "index")
    counts = index.groupBy("class").agg(F.count("*").alias("entries"), F.count_if(F.col("held") > FULL).alias("full"))
    facts = counts.join(sized(classes.drop("entries")), "class").withColumn("least", shared_entries(F.ceil(SAME * F.col("n") / 100)))
    facts = stored(facts.where("entries >= least").drop("entries"), "classes")
    return stored(index.join(sized(facts.select("class")), "class", "left_semi"), "index"), facts


def apart_pairs(index: DataFrame, facts: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes with different roots: a row for each entry of few classes that they share, and those that meet in full entries."""
    known = facts.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    known = stored(known.select("class", "root", "n", "full", "least", *_maps()), "known")
    lows = index.select("low").distinct().join(roots.withColumnRenamed("root", "low_root"), F.col("low") == F.col("node"), "left")
    lows = stored(lows.select("low", F.coalesce("low_root", "low").alias("low_root")), "lows")

    # Bitmaps stay behind here: an entry of few classes gives few pairs, and they are looked at afterwards.
    placed = index.where(F.col("held") <= FULL).select("class", "entry", "low").join(sized(lows), "low").join(sized(known.select("class", "root", "n")), "class")
    placed = placed.select("class", "entry", "root", "n", (F.col("root") != F.col("low_root")).alias("stray"))
    near = 100 * F.least("x.n", "y.n") >= SAME * F.greatest("x.n", "y.n")
    few = _pairs(placed, near)

    ordered = F.sort_array(F.collect_list(F.struct("held", "entry", "low")))
    full = index.where(F.col("held") > FULL).join(sized(known.where("full >= least").select("class", "full", "least")), "class")
    lists = full.groupBy("class", "full", "least").agg(ordered.alias("every"))
    lists = lists.select("class", F.slice("every", 1, F.col("full") - F.col("least") + 1).alias("every"))
    lists = lists.withColumn("early", F.slice(F.sort_array("every.entry"), 1, EARLY))
    firsts = lists.select("class", "early", F.explode("every").alias("one"))
    firsts = firsts.select("class", "one.entry", "one.low", F.filter("early", lambda e: e < F.col("one.entry")).alias("before"))
    meeting = stored(firsts.join(sized(lows), "low").join(sized(known), "class").withColumn("stray", F.col("root") != F.col("low_root")), "full_entries")
    meeting = meeting.select("class", "entry", "root", "n", "stray", "before", *_maps())
    many = _pairs(meeting, possible("x", "y") & ~F.arrays_overlap("x.before", "y.before"))
    return few, many.select("a", "b").distinct()


def _pairs(rows: DataFrame, condition: Column) -> DataFrame:
    """Pairs with different roots in each entry; one of them is always apart from the entry's smallest class."""
    same = (F.col("x.entry") == F.col("y.entry")) & (F.col("x.root") != F.col("y.root"))
    once = ~F.col("y.stray") | (F.col("x.class") < F.col("y.class"))
    both = rows.where("stray").alias("x").join(rows.alias("y"), same & once & condition)
    return both.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"), F.col("x.entry").alias("entry"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach, for every document."""
    rows = class_table(documents, frequent_shingles(documents))
    owners = rows.where("n > 0").groupBy("k1", "k2").agg(F.min("row").alias("class"), F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    classes = rows.join(sized(owners.select("class")), F.col("row") == F.col("class"), "left_semi").withColumnRenamed("row", "class")
    index, facts = class_index(classes)
    texts = class_texts(documents, facts)

    first = index.where("class <> low").select("class", F.explode(F.array("low", "high")).alias("other"))
    first = first.where("class <> other").select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b"))
    links = stored(verified(stored(promising(first, facts), "pairs"), texts), "links")
    few, many = apart_pairs(index, facts, components(links))
    left = stored(promising(few, facts).union(many).distinct(), "pairs")
    roots = components(links.union(verified(left, texts)))

    member = owners.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = member.groupBy("root").agg(F.min("least_id").alias("component_id"))
    often = (F.col("copies") * WIDESPREAD > rows.count()).alias("often")
    found = stored(look_up(member, smallest, ["root"]).select("k1", "k2", "component_id", often), "components")
    whole = look_up(rows.select("doc_id", "n", "k1", "k2"), found, ["k1", "k2"], often="often")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def without_copies(documents: DataFrame) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, and the first of several; missing ids come last."""
    rows = numbered(documents, "documents")
    place = F.struct(F.col("document.doc_id").isNull().alias("missing"), F.col("document.doc_id").alias("id"), "row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), F.col("document.text").alias("text")))
    copies = groups.where("doc_id <> component_id").select("doc_id.row")
    return rows.join(sized(copies), "row", "left_anti").select("document.*")


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, tables, "documents"))
