"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their first letters, hashed into a fixed
number of buckets. Besides a weight for each term, the machine learns a short
vector for each; the product of two vectors weighs the two terms together, so
that an insult next to a group's name can count for more than either alone.

The model is fitted on at most ``FIT_ROWS`` labelled texts; every text is
scored. Null texts count as empty and get the score of a text without known
terms. Each row gives one row, repeated rows included. Without labels of both
kinds, every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.csr import stretches
from genosurv.llm.words import ALPHANUMERIC, Words, map_texts, mix, powers, split_words
from genosurv.session import table

#: Labelled texts that the model is fitted on, at most.
FIT_ROWS = 20_000
#: Buckets for hashed terms, and the fewest labelled texts that a term is learnt from.
BUCKETS, FEWEST = 1 << 20, 3
#: Texts that are learnt from in all, at least; each comes up 3 to 20 times.
LESSONS = 60_000
#: Texts of a step, its size, the pull of all values towards 0, how far vectors start from 0, and how much the
#: rarer label's texts count for more: 0 is not at all, 1 as much as the others.
BATCH, RATE, DECAY, START, BALANCE = 64, 0.1, 1e-3, 0.1, 0.5
#: Standard deviations from an even spread over both labels from which on a term learns at full speed.
CLEAR = 12.0
#: Letters (bytes) at the start of a word that are a term of their own.
PREFIX = 5


@dataclass
class FactorizationMachine:
    """``slots`` gives the row of each bucket in ``weights`` and ``factors``, or -1."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        rows, slots = known_terms(split_words(texts, ALPHANUMERIC), self.slots)
        n = len(texts)
        total = self.bias + np.bincount(rows, self.weights[slots], n)
        for column in self.factors.T:
            v = column[slots]
            total += (np.bincount(rows, v, n) ** 2 - np.bincount(rows, v * v, n)) / 2
        return sigmoid(total)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def term_buckets(words: Words) -> np.ndarray:
    """Buckets of all words, then of their first letters."""
    up, down = powers(len(words.data))
    inside = np.minimum(words.ends - words.starts, PREFIX)
    prefix = np.zeros(len(words.starts), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(PREFIX):
            at = np.minimum(words.starts + k, words.ends - 1)
            prefix += np.where(k < inside, ALPHANUMERIC.values[words.data[at]] * up[k], np.uint64(0))
    both = np.concatenate([words.hashes, mix(prefix + np.uint64(1))])
    return (both & np.uint64(BUCKETS - 1)).astype(np.int64)


def known_terms(words: Words, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of each distinct term that has a slot."""
    slot = slots[term_buckets(words)]
    row = np.tile(words.owner, 2)
    pairs = np.unique(row[slot >= 0] * BUCKETS + slot[slot >= 0])
    return pairs // BUCKETS, pairs % BUCKETS


def fit(flat: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, rank: int = 4, seed: int = 7) -> FactorizationMachine:
    """Learn weights and vectors of all terms that ``FEWEST`` texts have, by gradient descent.

    ``flat`` has the distinct terms of all texts on end, ``lengths`` how many each
    text has. A step changes only the terms of its texts.
    """
    toxic = toxic.astype(np.float64)
    rate = float(toxic.mean()) if len(toxic) else 0.0
    slots = np.full(BUCKETS, -1, np.int32)
    bias = float(np.log(max(rate, 1e-9) / max(1 - rate, 1e-9)))
    if rate in (0.0, 1.0):
        return FactorizationMachine(slots, bias, np.zeros(1), np.zeros((1, rank)))
    owner = np.repeat(np.arange(len(toxic)), lengths)
    there, bad = np.bincount(flat, minlength=BUCKETS), np.bincount(flat, toxic[owner], minlength=BUCKETS)
    chosen = np.flatnonzero(there >= FEWEST)
    slots[chosen] = np.arange(len(chosen))
    # Terms that go with a label learn faster than the many that do so by chance, and so do
    # widespread ones, which may matter in pairs only.
    apart = np.abs(bad - there * rate) / np.sqrt(there * rate * (1 - rate) + 1)
    strength = np.minimum(1, (apart[chosen] / CLEAR) ** 2 + there[chosen] / len(toxic))
    keep = slots[flat] >= 0
    flat, owner = slots[flat[keep]], owner[keep]
    first = np.searchsorted(owner, np.arange(len(toxic) + 1))

    random = np.random.default_rng(seed)
    # A term's weight and vector lie side by side.
    values = np.column_stack([np.zeros(len(chosen)), random.normal(0, START, (len(chosen), rank))])
    squares = np.full(len(chosen), 1e-8)
    scale = np.where(toxic > 0, 0.5 / rate, 0.5 / (1 - rate)) ** BALANCE
    for _ in range(min(20, max(3, LESSONS // len(toxic)))):
        order = random.permutation(len(toxic))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            sizes = first[batch + 1] - first[batch]
            term = flat[stretches(first[batch], sizes)]
            text = np.repeat(np.arange(len(batch)), sizes)
            own = values[term] * strength[term, None]
            sums = np.column_stack([np.bincount(text, own[:, k], len(batch)) for k in range(rank + 1)])
            squared = np.bincount(text, (own[:, 1:] ** 2).sum(axis=1), len(batch))
            score = bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squared) / 2
            error = (sigmoid(score) - toxic[batch]) * scale[batch]
            bias -= RATE * float(error.mean())
            slope = (error[text] * strength[term])[:, None] * np.column_stack([np.ones(len(term)), sums[text, 1:] - own[:, 1:]])
            touched, place = np.unique(term, return_inverse=True)
            slope = np.column_stack([np.bincount(place, slope[:, k]) for k in range(rank + 1)]) + DECAY * values[touched]
            squares[touched] += (slope**2).mean(axis=1)
            values[touched] -= RATE * slope / np.sqrt(squares[touched])[:, None]
    values *= strength[:, None]
    return FactorizationMachine(slots, bias, values[:, 0], values[:, 1:])


def term_lists(rows: DataFrame) -> DataFrame:
    """The distinct term buckets of each text; the rows have a label and a text."""

    def terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column(1), ALPHANUMERIC)
        found = np.unique(np.tile(words.owner, 2) * BUCKETS + term_buckets(words))
        ends = np.searchsorted(found, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, (found % BUCKETS).astype(np.int32))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["toxic", "terms"])

    return map_texts(rows, terms, "toxic int, terms array<int>")


def held_out(key: str = "doc_id") -> Column:
    """One row in five, by a checksum of the key, whose label is never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on the labelled documents that are not held out, or on ``most`` of them in the order of a hash."""
    chosen = labels.where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.col("text").cast("string"))
    found = term_lists(rows).toArrow()
    lists = found["terms"].combine_chunks()
    return fit(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), found["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: FactorizationMachine, key: Column | None = None) -> DataFrame:
    """``key`` (by default the id) and ``score`` of every document."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["key", "score"])

    source = documents.select((F.col("doc_id") if key is None else key).alias("key"), F.col("text").cast("string").alias("text"))
    return map_texts(source, score, f"key {source.schema['key'].dataType.simpleString()}, score double")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    scored = score_toxicity(documents, fit_toxicity(documents, labels), F.struct("*"))
    return scored.where("score < 0.5").select("key.*")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model fitted on labels outside the held-out fifth."""
    documents = table(spark, tables, "documents")
    scored = score_toxicity(documents, fit_toxicity(documents, table(spark, tables, "labels")))
    scored = scored.withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
