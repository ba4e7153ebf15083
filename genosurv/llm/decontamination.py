"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item occurs in a document where ten of its words in a row do (all
of them, if it has fewer). Such a window is a set of three-word shingles. Since
a document must hold the whole set, it must hold the window's rarest shingle:
only that one, the window's prefix in the order of rarity, is looked up. The
place gives the window's start, which must leave room for the window in the
text. Then all other shingles are checked at their places.

Null texts and items have no words. Each row gives one row, repeated rows
included. Items that share an id count as one. The words of an item without an
id are found like others, but it is not listed among the items. An empty
benchmark hits nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.llm.grams import FILTER_BITS, exploded, gram_places, sized_grams
from genosurv.llm.store import numbered, stored
from genosurv.llm.words import ALPHANUMERIC, map_texts, split_words
from genosurv.session import table

WINDOW, SHINGLE = 10, 3
#: Rows up to which the benchmark's shingles are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of each item: ``item``, ``window``, ``length`` and the ``shingles`` at each word."""

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column(1), ALPHANUMERIC)
        items, lengths, grams = [], [], []
        for k, (at, n) in enumerate(zip(words.first, words.counts, strict=False)):
            length = min(int(n), WINDOW)
            own = split_words(batch.column(1).slice(k, 1), ALPHANUMERIC)
            gram = sized_grams(own, [min(length, SHINGLE)])[2] if n else []
            for start in range(n - length + 1 if n else 0):
                items.append(batch.column(0)[k])
                lengths.append(length)
                grams.append(gram[start : start + max(1, length - SHINGLE + 1)])
        columns = [pa.array(items, batch.column(0).type), pa.array(lengths, pa.int32()), pa.array(grams, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["item", "length", "shingles"])

    source = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string"))
    found = map_texts(source, windows, "item string, length int, shingles array<long>")
    return found.withColumn("window", F.xxhash64("shingles"))


def sized(rows: DataFrame) -> DataFrame:
    """Send a small table to every executor; leave a large one to a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents (``row``, ``doc_id``, ``n_words``), and windows in them (``row``, ``start``, ``length``, ``item``)."""
    windows = stored(item_windows(benchmark), "benchmark")
    shingles = windows.select(F.explode("shingles").alias("gram")).distinct()
    low = shingles.select(F.col("gram").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("low")).distinct()
    wanted = low.toArrow()["low"].to_numpy()  # at most one value for each bit of the filter
    sizes = sorted({min(int(r.length), SHINGLE) for r in windows.select("length").distinct().collect()})
    places = gram_places(documents, wanted, sizes, "decontamination")
    hits = stored(exploded(places).join(sized(shingles), "gram"), "shingles")

    frequency = hits.groupBy("gram").count()
    tokens = windows.dropDuplicates(["window"]).select("window", "length", "shingles", F.posexplode("shingles").alias("offset", "gram"))
    rarest = tokens.join(frequency, "gram").groupBy("window", "length", "shingles").agg(
        F.min(F.struct("count", "gram", "offset")).alias("prefix")
    )
    prefix = rarest.select("window", "length", "shingles", "prefix.gram", "prefix.offset")
    start = F.col("position") - F.col("offset")
    candidates = hits.join(sized(prefix), "gram").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
    expected = candidates.select("row", "window", "length", start.alias("start"), F.size("shingles").alias("most"), F.posexplode("shingles").alias("k", "gram"))
    checked = expected.withColumn("position", F.col("start") + F.col("k")).join(hits.select("row", "position", "gram"), ["row", "position", "gram"])
    whole = checked.groupBy("row", "window", "length", "start", "most").count().where("count = most")
    return places, whole.select("row", "window", "start", "length").join(sized(windows.select("window", "item").distinct()), "window")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document inside benchmark windows, and the items they belong to."""
    places, found = benchmark_hits(documents, benchmark)
    found = stored(found, "windows")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    words = found.select("row", "start", "length").distinct().withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    items = found.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    rows = places.select("row", "doc_id", "n_words").join(words, "row", "left").join(items, "row", "left")
    n_hit, own = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(own).cast("long").alias("n_items"),
        F.sha2(F.array_join(own, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents in which a benchmark window occurs; others stay, whatever their ids."""
    rows = numbered(documents, "documents")
    places, found = benchmark_hits(rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")), benchmark)
    hit = places.join(found.select("row").distinct(), "row", "left_semi").select(F.col("doc_id").alias("row"))
    return rows.join(sized(hit), "row", "left_anti").select("document.*")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark words of every document."""
    return contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
