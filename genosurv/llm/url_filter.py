"""URL filters by a blocked Bloom filter and an exact hash join.

A list holds canonical URLs: a lower-case host, a path and a verdict. It goes for
the host with all subdomains. A path that is empty or ends in "/" stands for all
paths that start with it, any other for itself. So a page's URL is looked up
under each of its parent hosts with each such beginning of its path.

These lookups go to a Bloom filter first. Each 64-bit block of it holds all bits
of the keys that fall into it, so one read answers a lookup. Parent hosts are
asked for before paths, and most URLs end there. Possible hits are joined with
the list itself, which removes the false ones. The longest listed URL decides.

The filter has at most ``MOST_BLOCKS`` blocks (32 MB), however long the list is;
a fuller filter lets more URLs through to the join and loses none. Everything
runs as Spark functions.

Null URLs and those without ``://`` have an empty host and path, which nothing
lists. Each page gives one row, repeated rows included. Listed rows without a
host, path or verdict are ignored; of equal ones with different verdicts,
"block" counts. With an empty list or an empty table of pages nothing is decided
or returned. Parts of hosts and paths beyond the deepest listed one are never
looked at, so very long URLs cost no more than their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.store import stored
from genosurv.session import table

#: Listed URLs and what they decide.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Verdict on URLs that no listed one covers.
OTHERWISE = "allow"
#: Bits of a block that each key sets, at most.
HASHES = 4
#: Filter bits for each key, and the most blocks of 64 bits that a filter has.
KEY_BITS, MOST_BLOCKS = 16, 1 << 22
#: Listed URLs up to which they are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Parts into which the pages of one listed URL are dealt in that shuffle.
SALTS = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, both empty where it has none."""
    whole = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (F.regexp_extract(whole, r"://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block, from parts of its hash that don't choose the block."""
    own = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("long")
    for k in range(HASHES):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(own, 6 * k).bitwiseAND(63).cast("int")))
    return mask


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks)


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row with the array ``blocks``, from the column ``key``."""
    n = keys.count()
    blocks = min(MOST_BLOCKS, n * KEY_BITS // 64 + 1)
    masks = keys.groupBy(_block(F.col("key"), F.lit(blocks)).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("mask"))
    every = keys.sparkSession.range(blocks).withColumnRenamed("id", "block").join(masks, "block", "left")
    pair = F.struct("block", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))
    return every.agg(F.sort_array(F.collect_list(pair))["mask"].alias("blocks"))


def may_hold(blocks: Column, key: Column) -> Column:
    """Whether the filter may hold the key: false only if it doesn't."""
    own = _bits(key)
    return F.get(blocks, _block(key, F.size(blocks)).cast("int")).bitwiseAND(own) == own


def parent_hosts(host: Column, deepest: Column) -> Column:
    """The host and the domains above it, of up to ``deepest`` names."""
    names = F.split(host, r"\.")
    kept = F.slice(names, F.greatest(F.size(names) - deepest + 1, F.lit(1)), deepest)
    return F.transform(kept, lambda name, i: F.array_join(F.slice(kept, i + 1, F.size(kept)), "."))


def path_beginnings(path: Column, deepest: Column) -> Column:
    """The empty path, beginnings that end in "/", of up to ``deepest`` parts, and the whole path."""
    parts = F.split(path, "/")
    kept = F.slice(parts, 1, F.least(F.size(parts) - 1, deepest))
    starts = F.transform(kept, lambda part, i: F.concat(F.array_join(F.slice(kept, 1, i + 1), "/"), F.lit("/")))
    return F.array_distinct(F.concat(F.array(F.lit("")), starts, F.array(path)))


def listed_urls(listed: DataFrame) -> DataFrame:
    """Store the distinct ``host``, ``path`` and ``verdict`` of a list, with what they are looked up by, ``entry``."""
    host = F.translate(F.col("host"), _UPPER, _LOWER)
    rows = listed.select(host.alias("host"), "path", "verdict").where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
    rows = rows.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    return stored(rows.withColumn("entry", F.concat("host", "path")), "listed_urls")


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """``page_id``, ``host``, ``path``, the listed URL that decides (``rule``) and the ``verdict``, for every page."""
    known = listed_urls(listed)
    depth = known.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("names"),
        F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(1)).alias("parts"),
    )
    # Hosts have no "/", so they share a filter with whole entries.
    keys = known.select(F.explode(F.array(F.concat(F.lit("//"), "host"), "entry")).alias("key")).distinct()
    facts = F.broadcast(bloom_filter(keys).crossJoin(depth))

    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id())
    hosts = F.filter(parent_hosts(F.col("host"), F.col("names")), lambda h: may_hold(F.col("blocks"), F.concat(F.lit("//"), h)))
    entries = F.flatten(F.transform(hosts, lambda h: F.transform(path_beginnings(F.col("path"), F.col("parts")), lambda p: F.concat(h, p))))
    possible = F.filter(entries, lambda e: may_hold(F.col("blocks"), e))
    asked = rows.crossJoin(facts).select("row", "page_id", "host", "path", possible.alias("possible"))

    hits = asked.select("row", "page_id", "host", "path", F.explode_outer("possible").alias("entry"))
    rules = known.select("entry", F.concat("host", "path").alias("rule"), "verdict")
    if known.count() <= BROADCAST_ROWS:
        found = hits.join(F.broadcast(rules), "entry", "left")
    else:  # a third of all pages may share a listed URL, and most may have none
        occurring = rules.join(hits.select("entry").distinct(), "entry", "left_semi")
        dealt = occurring.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = hits.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
        found = salted.withColumn("entry", F.coalesce("entry", F.concat(F.lit("?"), "row"))).join(dealt, ["entry", "salt"], "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict"))).alias("best")
    judged = found.groupBy("row", "page_id", "host", "path").agg(best)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(table(spark, tables, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
