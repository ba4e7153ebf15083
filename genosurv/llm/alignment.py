"""Alignment of two tokenizers' tokens over the same texts.

A text is encoded twice, by a byte-level BPE tokenizer (A) and by a sentence
piece model (B), each with a space in front. Sparse matrices tell which bytes
each token covers. The product of A's matrix with B's transposed one links the
tokens that overlap. Where a token of either ends at the same byte, a group of
tokens ends, so groups are the linked parts of that product. A second product,
of the matrices that tell which groups each token id occurs in, links all ids
that share a group, with the number of their links.

Over the corpus, each pair of ids is counted by the documents that link it. A
token's best counterparts are those with its highest count.

Null and empty texts have no tokens. Nor have texts that a tokenizer does not
give back byte for byte, such as those with U+2581, which stands for a space.
Each row gives one row, repeated rows included; an empty table gives none. A
text is encoded whole and takes about 200 bytes of memory for each of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.llm.bpe_tree import SPLIT
from genosurv.llm.csr import Csr, stretches
from genosurv.llm.store import stored
from genosurv.llm.words import map_texts, text_bytes
from genosurv.session import table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of ids up to which their counts are sent to every executor.
BROADCAST_ROWS = 2_000_000
#: Beyond that, pairs that more than one document in so many has are sent, and the others joined by a shuffle.
COMMON = 1000
SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, links array<int>"


def byte_values() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The bytes of all tokens on end, with each token's place."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[stretches(self.starts[ids], self.sizes[ids])]


@dataclass
class Aligned:
    """Token ids of some texts on end, the number of each text's tokens, and the group of each token."""

    ids: np.ndarray
    counts: np.ndarray
    groups: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, spec: str, model: bytes):
        parsed, values = json.loads(spec), byte_values()
        names = parsed["model"]["vocab"]
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(values[c] for c in name): i for name, i in names.items() if name not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        made = [names[left + right] for left, right in merges]
        if parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["normalizer"] or made != sorted(made):
            raise ValueError("only byte-level BPE tokenizers whose ids follow the order of their merges are supported")
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        own = {i: t for t, i in ranks.items()}
        self.a = Vocabulary([own.get(i, b"") for i in range(max(own) + 1)])
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self._pieces.get_piece_size())
        read = lambda i, piece: bytes([int(piece[1:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()
        self.b = Vocabulary([read(i, self._pieces.id_to_piece(i)) for i in pieces])
        self._names_a = [f"{i}{end}" for i in range(len(self.a.sizes)) for end in ",|"]
        self._names_b = [f"{i}{end}" for i in pieces for end in ",;"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A's tokens on end and their number in each text, then the same for B; 0 where bytes get lost."""
        plain = [t or "" for t in texts.to_pylist()]
        a = [self._bytes.encode_to_numpy(" " + t) if t else np.zeros(0, np.uint32) for t in plain]
        b = self._pieces.encode(plain, num_threads=1)
        data, offsets = text_bytes(texts)
        exact = np.ones(len(plain), bool)
        found = []
        for ids, vocabulary in ((np.concatenate(a).astype(np.int64), self.a), (np.fromiter(chain.from_iterable(b), np.int64), self.b)):
            counts = np.fromiter(map(len, a if vocabulary is self.a else b), np.int64, len(plain))
            at = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
            joined = vocabulary.joined(ids)
            for i in range(len(plain)):
                own = joined[at[i] : at[i + 1]]
                exact[i] &= len(own) > 1 and own[0] == 32 and np.array_equal(own[1:], data[offsets[i] : offsets[i + 1]])
            found += [ids, counts]
        for k in (0, 2):
            found[k], found[k + 1] = found[k][np.repeat(exact, found[k + 1])], found[k + 1] * exact
        return tuple(found)

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> Csr:
        """How many bytes each token of A shares with each of B, for tokens that cover the same bytes."""
        covers = []
        for ids, vocabulary in ((a, self.a), (b, self.b)):
            starts = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])
            n = int(starts[-1])
            covers.append(Csr(starts, np.arange(n), np.ones(n, np.int32), n))
        return covers[0] @ covers[1].transposed()

    def align(self, texts: pa.Array) -> tuple[Aligned, Aligned]:
        """Both encodings with the groups of their tokens, numbered through all texts."""
        a, counts_a, b, counts_b = self.encode(texts)
        shared = self.overlaps(a, b)
        row, column = shared.rows, shared.columns
        # From one link to the next, both tokens change only where both end.
        both = (row[1:] != row[:-1]) & (column[1:] != column[:-1])
        group = np.concatenate([[0], np.cumsum(both)])[: len(row)]
        groups_b = np.zeros(len(b), np.int64)
        groups_b[column] = group
        return Aligned(a, counts_a, group[shared.starts[:-1]]), Aligned(b, counts_b, groups_b)

    def written(self, a: Aligned, b: Aligned) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``."""
        last_a, last_b = (np.append(x.groups[1:] != x.groups[:-1], True)[: len(x.ids)] for x in (a, b))
        names = np.concatenate([2 * a.ids + last_a, 2 * b.ids + last_b + len(self._names_a)])
        order = np.argsort(np.concatenate([2 * a.groups, 2 * b.groups + 1]), kind="stable")
        every = self._names_a + self._names_b
        parts = list(map(every.__getitem__, names[order].tolist()))
        ends = np.concatenate([[0], np.cumsum(a.counts + b.counts)]).tolist()
        return ["".join(parts[i:j])[:-1] for i, j in zip(ends, ends[1:], strict=False)]


def id_links(a: Aligned, b: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, id of A, id of B and number of links, for each pair of ids that shares a group of a text."""
    groups = int(max(a.groups[-1], b.groups[-1])) + 1 if len(a.ids) else 0
    known, within = [], []
    for x in (a, b):
        keys, row = np.unique(np.repeat(np.arange(len(x.counts)), x.counts) << 32 | x.ids, return_inverse=True)
        known.append(keys)
        within.append(Csr.of(row, x.groups, np.ones(len(row), np.int64), len(keys), groups))
    links = within[0] @ within[1].transposed()
    row = links.rows
    return known[0][row] >> 32, known[0][row] & 0xFFFFFFFF, known[1][links.columns] & 0xFFFFFFFF, links.values


@lru_cache(maxsize=2)
def aligner(spec: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(spec, model)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizer files, read once where the job starts and sent along with it (about 2 MB)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as one, open(os.path.join(folder, PIECE_FILE), "rb") as two:
        return one.read(), two.read()


def align_texts(documents: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Store for each document its numbers of tokens, groups and links, a digest of its groups, and its linked ids.

    ``a``, ``b`` and ``links`` list each linked pair of ids once, with the number of its links.
    """

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = aligner(spec, model)
        a, b = own.align(batch.column(1))
        text, one, two, links = id_links(a, b)
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
        total = np.concatenate([[0], np.cumsum(links)])
        size = np.concatenate([[0], np.cumsum(a.counts)])
        group = np.append(a.groups, a.groups[-1] + 1 if len(a.groups) else 0)
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in own.written(a, b)]
        columns = [batch.column(0), pa.array(a.counts), pa.array(b.counts), pa.array(np.diff(group[size])), pa.array(np.diff(total[ends])), pa.array(digests)]
        columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.int32))) for x in (one, two, links)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = map_texts(source, align, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")


def linked_ids(aligned: DataFrame) -> DataFrame:
    """One row for each document and pair of ids: ``row``, ``a``, ``b`` and ``links``."""
    return aligned.select("row", F.inline(F.arrays_zip("a", "b", "links")))


def counterparts(aligned: DataFrame) -> DataFrame:
    """Store how many ``documents`` link each pair of ids, and whether that is ``best``, the most for its ``a``."""
    counts = linked_ids(aligned).groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy("a"))  # at most B's vocabulary
    return stored(counts.withColumn("best", F.col("documents") == most), "counterparts")


def with_counts(each: DataFrame, counts: DataFrame, documents: int) -> DataFrame:
    """Add the counts to each linked pair of ids, without gathering a pair that many documents have in one task."""
    if counts.count() <= BROADCAST_ROWS:
        return each.join(F.broadcast(counts), ["a", "b"])
    often = F.col("documents") * COMMON > documents
    common = F.broadcast(counts.where(often))
    rare = each.join(common, ["a", "b"], "left_anti").join(counts.where(~often), ["a", "b"])
    return each.join(common, ["a", "b"]).unionByName(rare)


def align_documents(documents: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Numbers of tokens, groups and links of every document, and how common its links are in all documents."""
    aligned = align_texts(documents, spec, model)
    counted = with_counts(linked_ids(aligned), counterparts(aligned), aligned.count())
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
    )
    rows = aligned.drop("a", "b", "links").join(sums, "row", "left")
    return rows.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")),
        F.col("groups").alias("groups_sha256"),
    )


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The alignment of every document's tokens."""
    return align_documents(table(spark, tables, "documents"), *read_tokenizers())
