"""Quality rules: simple statistics of each text, judged by an isolation forest.

The forest splits a sample of documents at random values of random statistics.
Unusual documents end up alone after few splits, so a short mean path marks an
anomaly. Two thresholds come from labelled documents. Documents that are too
short, or mostly repeat themselves, fail outright.

Null texts have no words. Each row gives one row, repeated rows included.
Without labels of both kinds, only the outright failures are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from genosurv.llm.store import stored
from genosurv.llm.words import SPACED, Alphabet, map_texts, mix, shingles, split_words
from genosurv.session import table

SYMBOLS = b"#*$%&|<>"
_LINES = Alphabet.of({10}, lower=False)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_marks")
#: Documents that the forest is grown from, at most.
SAMPLE_ROWS = 20_000
TREES, TREE_ROWS = 100, 256


def rule_counts(texts: pa.Array) -> np.ndarray:
    """A column of ``COUNTS`` for each text."""
    words, lines = split_words(texts, SPACED), split_words(texts, _LINES)
    data, inside = words.data, ~SPACED.separator[words.data]

    def per_text(hit: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
        return np.diff(total[words.offsets])

    window, whole = shingles(words, 3)
    again = np.zeros(len(window), bool)
    again[whole] = _repeated(words.owner[whole], window[whole])[0]
    covered = again.copy()
    covered[1:] |= again[:-1]
    covered[2:] |= again[:-2]
    filled = np.concatenate([[0], np.cumsum(inside)])
    with_word = filled[lines.ends] > filled[lines.starts]
    later = _repeated(lines.owner[with_word], lines.hashes[with_word])[1]
    marks = np.isin(data, np.frombuffer(b"!?~^", np.uint8))
    columns = [
        words.counts,
        per_text(inside & ((data & 0xC0) != 0x80)),
        per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        np.bincount(lines.owner[with_word][later], minlength=len(texts)),
        np.bincount(words.owner[covered], minlength=len(texts)),
        np.bincount(words.owner[~_repeated(words.owner, words.hashes)[1]], minlength=len(texts)),
        per_text((data >= 65) & (data <= 90)),
        per_text(marks),
    ]
    return np.stack(columns).astype(np.int64)


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their text, and all but one of each such kind."""
    with np.errstate(over="ignore"):
        keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def rule_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rule_counts(batch.column(1)))], ["doc_id", *COUNTS])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_texts(source, count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """Shares by which documents of any length compare: a row for each document."""
    n = dict(zip(COUNTS, counts.astype(np.float64), strict=True))
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    return np.stack([
        n["n_symbols"] / words, n["n_capitals"] / chars, n["n_marks"] / words,
        np.maximum(n["n_repeat_words"] / words - 0.3, 0), n["word_chars"] / words,
    ], axis=1)


@dataclass
class IsolationForest:
    """Trees as arrays: the split of each node, its first child (the second follows), and the path length at leaves."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    path: np.ndarray

    @staticmethod
    def grow(rows: np.ndarray, trees: int = TREES, size: int = TREE_ROWS, seed: int = 11) -> IsolationForest:
        random = np.random.default_rng(seed)
        size = min(size, len(rows))
        most = int(np.ceil(np.log2(max(size, 2)))) + 4
        grown = []
        for _ in range(trees):
            nodes: list[list[float]] = [[0, 0, 0, 0]]
            todo = [(0, rows[random.choice(len(rows), size, replace=False)], 0)]
            while todo:
                at, own, depth = todo.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
                ways = np.flatnonzero(high > low)
                if len(own) <= 1 or depth >= most or not len(ways):
                    nodes[at] = [0, np.inf, 0, depth + _mean_path(len(own))]
                    continue
                k = int(random.choice(ways))
                value = random.uniform(low[k], high[k])
                nodes[at] = [k, value, len(nodes), 0]
                left = own[:, k] <= value
                todo += [(len(nodes), own[left], depth + 1), (len(nodes) + 1, own[~left], depth + 1)]
                nodes += [[0, 0, 0, 0], [0, 0, 0, 0]]
            grown.append(np.array(nodes))
        width = max(map(len, grown))
        full = np.stack([np.pad(t, ((0, width - len(t)), (0, 0))) for t in grown])
        return IsolationForest(full[..., 0].astype(np.int64), full[..., 1], full[..., 2].astype(np.int64), full[..., 3])

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher for documents that few splits set apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, child, path in zip(self.feature, self.value, self.child, self.path, strict=True):
            at = np.zeros(len(rows), np.int64)
            while (inner := child[at] > 0).any():
                at = np.where(inner, child[at] + (rows[every, feature[at]] > value[at]), at)
            total += path[at]
        return 2.0 ** (-total / len(self.child) / max(_mean_path(TREE_ROWS), 1))


def _mean_path(n: int) -> float:
    """Mean depth of an unsuccessful search among ``n`` rows."""
    return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def base_failed() -> Column:
    """Too short, or half of the words lie in phrases that the text repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_anomaly(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``anomaly`` to rows of ``doc_id`` and ``COUNTS``."""

    def judge(batches):
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS]) if batch.num_rows else np.zeros((len(COUNTS), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.anomaly(features(counts)))], [*batch.schema.names, "anomaly"])

    return statistics.mapInArrow(judge, StructType([*statistics.schema, StructField("anomaly", DoubleType())]))


def grow_forest(statistics: DataFrame, most: int = SAMPLE_ROWS) -> IsolationForest:
    """Grow the forest from ``most`` documents at most, in the order of a hash."""
    sample = statistics.orderBy(F.xxhash64("doc_id", *COUNTS)).limit(most).select(*COUNTS).toPandas()
    return IsolationForest.grow(features(sample.to_numpy().T) if len(sample) else np.zeros((1, 5)))


def threshold(judged: DataFrame, labels: DataFrame) -> float:
    """The anomaly that parts good from bad labelled documents best; counts of all labelled rows decide."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    bins = judged.select("doc_id", F.ceil(F.col("anomaly") * 1000).alias("bin")).join(marked, "doc_id")
    found = bins.groupBy("bin", "quality").count().toPandas()
    good, bad = (np.bincount(x["bin"], x["count"], 1002) for _, x in (("good", found[found["quality"] == 1]), ("bad", found[found["quality"] == 0])))
    if not good.sum() or not bad.sum():
        return 1.0
    kept, caught = np.cumsum(good) / good.sum(), 1 - np.cumsum(bad) / bad.sum()
    return float(np.argmax(kept * 2 + caught)) / 1000


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    statistics = stored(rule_statistics(table(spark, tables, "documents")), "quality")
    judged = with_anomaly(statistics, grow_forest(statistics))
    most = threshold(judged.where(~base_failed()), table(spark, tables, "labels"))
    kept = ~base_failed() & (F.col("anomaly") <= most)
    return judged.select("doc_id", *COUNTS[:5], base_failed().alias("base_failed"), kept.alias("kept"), "anomaly")
