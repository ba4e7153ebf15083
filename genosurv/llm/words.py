"""Vectorised word splitting and hashing over Arrow string columns.

Texts are read as UTF-8 bytes. A word is a maximal run of bytes that are not
separators; words never cross texts. Word and shingle hashes are 64-bit
polynomials of the bytes, so equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled at a time; a single longer text is handled on its own.
SLICE_BYTES = 1 << 18
#: Texts handled at a time, at most.
SLICE_ROWS = 4096
#: Rows that Spark hands to Python at a time, unless the session says otherwise; its default suits short rows.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1B54A32D192ED03


@dataclass(frozen=True)
class Alphabet:
    """Which bytes part words, and which bytes count as equal."""

    separator: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(separators: set[int], lower: bool) -> Alphabet:
        folded = np.arange(256, dtype=np.uint64)
        if lower:
            folded[65:91] += np.uint64(32)
        separator = np.zeros(256, bool)
        separator[list(separators)] = True
        return Alphabet(separator, np.where(separator, np.uint64(0), mix(folded + np.uint64(1))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Words between white space, upper and lower case apart.
SPACED = Alphabet.of({32, *range(9, 14)}, lower=False)
#: Words between white space, A-Z read as a-z.
SPACED_LOWER = Alphabet.of({32, *range(9, 14)}, lower=True)
#: Runs of digits, letters and characters beyond ASCII, A-Z read as a-z.
ALPHANUMERIC = Alphabet.of({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, lower=True)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    with np.errstate(over="ignore"):
        both = [np.cumprod(np.full(size, np.uint64(b)), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(18, int(size).bit_length()))


@dataclass
class Words:
    """Words of some texts, in order. ``first`` has each text's first word, and the number of words at the end."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text starts; a null text is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """The words of each text with their hashes."""
    data, offsets = text_bytes(texts)
    inside = ~alphabet.separator[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = False
    before[1:-1] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = powers(len(data))
    with np.errstate(over="ignore"):
        terms = alphabet.values[data] * up[: len(data)]
        hashes = np.add.reduceat(terms, starts) * down[starts] if len(starts) else np.zeros(0, np.uint64)
        hashes = mix(hashes + (ends - starts).astype(np.uint64))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in its text."""
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(min(size, n)):
            out[: n - k] += words.hashes[k:] * np.uint64(pow(_STEP, k + 1, 1 << 64))
    last = np.repeat(words.first[1:], words.counts)
    return mix(out), np.arange(n) + size <= last


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most`` bytes."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1))
        yield batch.slice(at, to - at)
        at = to


def text_batches(rows: DataFrame) -> DataFrame:
    """Keep Arrow batches of whole texts small."""
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) in (None, "10000"):
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return rows


def map_texts(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to small batches of rows whose last column is a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                yield work(part)

    return text_batches(rows).mapInArrow(run, schema)
