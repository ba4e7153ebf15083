"""Exact token counts at the prefixes of a text.

A dynamic program runs over the pieces into which the tokenizer splits a text:
the count at a piece's end is the count at its start plus the piece's own
tokens. The stored table answers how many tokens a truncated text has, and
where to cut a text for a token budget, without encoding the text again. The
counts of distinct pieces are remembered, so common words are encoded once.

Null texts count as empty. Each row gives one row, repeated rows included.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genosurv.llm.words import map_texts
from genosurv.session import table

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SPACES = regex.compile(r"\s\s")
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct pieces whose counts a worker remembers at most; then it starts afresh.
REMEMBERED = 600_000


class PrefixCounter:
    """Token counts at prefixes for a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        if parsed["normalizer"] or parsed["pre_tokenizer"] != parsed["pre_tokenizer"] | {"type": "ByteLevel", "add_prefix_space": False}:
            raise ValueError("only byte-level BPE tokenizers without a normalizer split texts into independent pieces")
        self._tokenizer = Tokenizer.from_str(spec)
        special = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._known: dict[str, int] = {}

    def pieces(self, text: str) -> list[str]:
        """The parts of the text that are encoded apart, special tokens among them."""
        if self._special is None or not self._special.search(text):
            return SPLIT.findall(text)
        parts = self._special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else SPLIT.findall(part))]

    def counts(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each piece by itself."""
        new = list(set(pieces).difference(self._known))
        if new:
            if len(self._known) + len(new) > REMEMBERED:
                self._known.clear()
                new = list(set(pieces))
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                encoded = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self._known.update(zip(part, map(len, encoded), strict=True))
        return np.fromiter(map(self._known.__getitem__, pieces), np.int32, len(pieces))

    def tables(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's table ends; then, for all texts on end, prefix lengths in characters and their tokens."""
        split = [self.pieces(t) for t in texts]
        ends = np.cumsum([0, *map(len, split)])
        every = [p for pieces in split for p in pieces]
        chars = _within(np.fromiter(map(len, every), np.int32, len(every)), ends)
        tokens = _within(self.counts(every), ends)
        for i, text in enumerate(texts):
            if _SPACES.search(text):
                self._spaces(every, ends[i], ends[i + 1], tokens)
        return ends, chars, tokens

    def _spaces(self, every: list[str], start: int, end: int, tokens: np.ndarray) -> None:
        """Where white space parts before a word, a prefix without the word has the space as one piece."""
        exact = {}
        for k in range(start + 1, end):
            if every[k].isspace() and every[k - 1].isspace():
                before = int(tokens[k - 2]) if k - 2 >= start else 0
                exact[k] = before + int(self.counts([every[k - 1] + every[k]])[0])
        for k, n in exact.items():
            tokens[k] = n

    def count(self, text: str, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` characters; only the piece that is cut is encoded, with signs right before it."""
        _, chars, tokens = self.tables([text])
        k = int(np.searchsorted(chars, n_chars, "right"))
        while k and chars[k - 1] < n_chars and not text[chars[k - 1] - 1].isalnum():
            k -= 1  # a cut can change how spaces and signs before it are split
        done, n = (int(chars[k - 1]), int(tokens[k - 1])) if k else (0, 0)
        return n + int(self.counts(self.pieces(text[done:n_chars])).sum())


def _within(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Running sums that start afresh with each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[1:] - np.repeat(total[ends[:-1]], np.diff(ends))).astype(np.int32)


@lru_cache(maxsize=2)
def counter(spec: str) -> PrefixCounter:
    """One counter for all tasks of a worker."""
    return PrefixCounter(spec)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content, read once where the job starts and sent along with it (under 2 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def prefix_tables(rows: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``prefix_chars`` and ``prefix_tokens`` of each text: exact token counts at the end of every piece."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ends, chars, tokens = counter(spec).tables(texts)
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (chars, tokens)]
        return pa.RecordBatch.from_arrays([batch.column(0), *lists], ["key", "prefix_chars", "prefix_tokens"])

    source = rows.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, prefix_chars array<int>, prefix_tokens array<int>"
    return map_texts(source, count, schema).withColumnRenamed("key", key)


def total_tokens(prefix_tokens: Column | str) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def fitting_chars(prefix_chars: str, prefix_tokens: str, budget: int) -> Column:
    """The longest stored prefix, in characters, that has at most ``budget`` tokens."""
    fits = F.filter(F.arrays_zip(prefix_chars, prefix_tokens), lambda x: x[prefix_tokens] <= budget)
    return F.coalesce(F.array_max(F.transform(fits, lambda x: x[prefix_chars])), F.lit(0))


def counted_documents(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    return count_documents(documents, read_tokenizer(), limit)


def count_documents(documents: DataFrame, spec: str, limit: int) -> DataFrame:
    tokens = total_tokens("prefix_tokens")
    size = F.col("n_bytes").cast("long")
    keyed = documents.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")).alias("key"), "text")
    counted = prefix_tables(keyed, spec, key="key").select("key.*", tokens.alias("n_tokens"))
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
