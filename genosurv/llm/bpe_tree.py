"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

A text is encoded in halves, down to leaves of ``LEAF`` characters. Two encoded neighbours are joined by encoding
a window around their seam again and keeping the tokens outside it. The window
grows until it ends where every split of the text has a boundary: after a
letter or digit that the next character does not continue. No token crosses
such a place and none depends on what lies beyond it, so the joined tokens are
those of the whole text. Decoding concatenates the bytes of halves.

Null texts count as empty. Each row gives one row, repeated rows included.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.words import map_texts, text_batches
from genosurv.session import table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BOUNDARY = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters, or tokens to decode, up to which a part of a text is not halved any more.
LEAF = 1024


class TreeCodec:
    """Encodes and decodes texts of any length, ``leaf`` characters or tokens at a time."""

    def __init__(self, ranks: bytes, leaf: int = LEAF, window: int = 32):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding(
            "corpus", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
        )
        self._leaf, self._window = leaf, window

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._bpe.encode_ordinary(text)
        left, right = text[: len(text) // 2], text[len(text) // 2 :]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        width = self._window
        while True:
            near = left[-width:] + right[:width]
            seam = min(width, len(left))
            sure = [m.start() for m in _BOUNDARY.finditer(near) if 0 < m.start() < len(near)]
            before = [0] * (width >= len(left)) + [c for c in sure if c <= seam]
            after = [c for c in sure if c >= seam] + [len(near)] * (width >= len(right))
            if before and after:
                break
            width *= 4
        start, end = before[-1], after[0]
        encode = self._bpe.encode_ordinary
        kept = len(left_ids) - len(encode(near[start:seam]))
        return left_ids[:kept] + encode(near[start:end]) + right_ids[len(encode(near[seam:end])) :]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids)
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> TreeCodec:
    """One codec for all tasks of a worker."""
    return TreeCodec(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, read once where the job starts and sent along with it (under 1 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode_texts(rows: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each text: columns ``key`` and ``token_ids``."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(ranks)
        ids = [own.encode(t or "") for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["key", "token_ids"])

    source = rows.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_texts(source, encode, f"key {kind}, token_ids array<int>").withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Replace the column of token ids by the bytes they stand for, as the last column."""
    others = [c for c in rows.columns if c != ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                data = [codec(ranks).decode(x or []) for x in batch.column(len(others)).to_pylist()]
                columns = [batch.column(i) for i in range(len(others))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], [*others, into])

    source = rows.select(*others, ids)
    schema = source.select(*others).schema.add(into, "binary")
    return text_batches(source).mapInArrow(decode, schema)


def token_digests(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them."""
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    coded = encode_texts(rows, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "token_ids"
    )
    return decode_ids(coded, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(table(spark, tables, "documents"), read_ranks())
