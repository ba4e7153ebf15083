"""Rolling word k-grams of texts, kept where a given set of k-grams may hold them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.llm.store import stored
from genosurv.llm.words import ALPHANUMERIC, Words, map_texts, shingles, split_words

#: Size of the filter that is sent along with the scan: 2 MB, however many k-grams are asked for.
FILTER_BITS = 24
WORDS_SCHEMA = "n_words long, positions array<int>, grams array<long>"


def sized_grams(words: Words, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word within it and hash of every k-gram of each size."""
    found = []
    start = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    for size in sizes:
        gram, whole = shingles(words, size)
        found.append((words.owner[whole], start[whole], gram[whole] ^ np.uint64(size)))
    owner, start, gram = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    return owner, start, gram.astype(np.uint64).view(np.int64)


def gram_filter(grams: np.ndarray) -> np.ndarray:
    """A bit for each value that the low bits of a wanted k-gram take."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[grams & ((1 << FILTER_BITS) - 1)] = True
    return np.packbits(bits)


def gram_places(documents: DataFrame, wanted: np.ndarray, sizes: Sequence[int], job: str) -> DataFrame:
    """Scan all texts once and store their k-grams for joins with the wanted ones.

    Each document gives a row with its own number ``row``, ``doc_id``,
    ``n_words`` and, as arrays, the ``positions`` and ``grams`` that pass the
    filter. The filter lets some other k-grams pass and never holds one back.
    """
    packed = gram_filter(wanted)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column(1), ALPHANUMERIC)
        owner, start, gram = sized_grams(words, sizes)
        low = gram & ((1 << FILTER_BITS) - 1)
        keep = np.flatnonzero((packed[low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1)
        keep = keep[np.argsort(owner[keep], kind="stable")]
        ends = pa.array(np.searchsorted(owner[keep], np.arange(batch.num_rows + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (start[keep].astype(np.int32), gram[keep])]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts), *lists], ["doc_id", "n_words", "positions", "grams"])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    found = map_texts(source, scan, f"doc_id {kind}, {WORDS_SCHEMA}")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), job)


def exploded(places: DataFrame) -> DataFrame:
    """One row for each k-gram: ``row``, ``n_words``, ``position`` and ``gram``."""
    pair = F.explode(F.arrays_zip("positions", "grams")).alias("place")
    return places.select("row", "n_words", pair).select(
        "row", "n_words", F.col("place.positions").alias("position"), F.col("place.grams").alias("gram")
    )
