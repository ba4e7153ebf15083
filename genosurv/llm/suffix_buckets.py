"""Remove long byte strings that an earlier document already has.

Every position of every text begins a suffix. Suffixes are sorted one bucket at
a time: a block of buckets is taken from the texts, dealt out, sorted and
forgotten before the next block, so memory and disk stay bounded. The bucket of
a suffix follows from a cover sample: the least hash among the ``SAMPLE``-byte
strings in its first ``SPAN`` bytes. Neighbouring suffixes mostly share it, so
they travel as one piece of text. Only the first ``SPAN`` bytes matter, so ties
are settled by a 64-bit rank of these bytes, however long they are.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts in a
document with a smaller ``doc_id``. Null texts are empty. Each row gives one
row; rows with equal ids are taken for copies of one document. Documents
without an id are left whole and take nothing from others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.store import stored
from genosurv.llm.words import map_texts, mix, powers, slices, text_batches, text_bytes
from genosurv.session import run_dir, table

SPAN = 50
#: Length of the strings that choose a suffix's bucket; longer ones are rarer, shorter ones make longer pieces.
SAMPLE = 20
#: Blocks of buckets that are sorted one after another; more need less disk and more reading.
BLOCKS = 3
#: Suffixes in a bucket, about.
BUCKET = 700_000
#: Repeated pieces that a task remembers, at most; others meet in their bucket.
REMEMBERED = 500_000
#: Documents whose removed runs are put together at a time, about.
GROUP = 20_000
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of the bytes follows, and the factors that make it independent of its place."""
    up, down = powers(len(data))
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)]), down


def cover_samples(sums: np.ndarray, down: np.ndarray) -> np.ndarray:
    """For each ``SPAN`` bytes the least hash of the ``SAMPLE``-byte strings within; equal bytes have equal samples."""
    with np.errstate(over="ignore"):
        least = mix((sums[SAMPLE:] - sums[:-SAMPLE]) * down[: len(sums) - SAMPLE])
    width, wanted = 1, SPAN - SAMPLE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def text_pieces(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Cut texts where the sample changes: all bytes, then the text, place, first byte, number of suffixes, sample and hash of each piece."""
    data, offsets = text_bytes(texts)
    if len(data) < SPAN:
        return (data, *(np.zeros(0, np.int64),) * 4, *(np.zeros(0, np.uint64),) * 2)
    sums, down = byte_sums(data)
    sample, sizes = cover_samples(sums, down), np.diff(offsets)
    whole = np.minimum(sizes, SPAN - 1)
    inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([sizes - whole, whole], 1).ravel())[: len(sample)]
    fresh = np.concatenate([[True], (sample[1:] != sample[:-1]) | ~inside[:-1]])
    first = np.flatnonzero(inside & fresh)
    owner = np.searchsorted(offsets, first, "right") - 1
    count = np.minimum(np.append(first[1:], len(data)), offsets[owner + 1] - SPAN + 1) - first
    with np.errstate(over="ignore"):
        content = mix((sums[first + count + SPAN - 1] - sums[first]) * down[first] + count.astype(np.uint64))
    return data, owner, first - offsets[owner], first, count, mix(sample[first]), content


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indices of the stretches, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _edges(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)


class Copies:
    """The smallest document of each piece that has come up repeatedly in one task.

    A copy of a piece from a smaller document is settled at once, so a string that
    a third of all texts hold gives its bucket a few pieces for each task only.
    """

    def __init__(self) -> None:
        self.content, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def settled(self, content: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which pieces an earlier document has too, as far as this task has seen."""
        both, all_ids = np.concatenate([content, self.content]), np.concatenate([ids, self.ids])
        order = np.lexsort((all_ids, both))
        edges = _edges(both[order])
        first, sizes = edges[:-1], np.diff(edges)
        least = np.empty(len(both), np.int64)
        least[order] = np.repeat(all_ids[order[first]], sizes)
        again = order[first]
        again = again[(sizes > 1) | (again >= len(ids))]
        if len(again) <= REMEMBERED:
            self.content, self.ids = both[again], all_ids[again]
        return ids > least[: len(ids)]


def repeated_places(documents: DataFrame, block: int, buckets: int) -> DataFrame:
    """Sort one block of suffix buckets; returns the stretches of documents whose bytes start in an earlier document too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = Copies()
        for batch in (p for b in batches for p in slices(b, 1, 1 << 20)):
            data, owner, place, first, count, sample, content = text_pieces(batch.column(1))
            keep = np.flatnonzero(sample % np.uint64(BLOCKS) == block)
            ids = batch.column(0).to_numpy()[owner[keep]]
            place, first, count = place[keep], first[keep], count[keep]
            settled = copies.settled(content[keep], ids)
            # Settled pieces travel without their bytes, to any bucket.
            key = np.where(settled, mix(content[keep] ^ ids.view(np.uint64)), sample[keep])
            part = (key >> np.uint64(32)).astype(np.int64) * buckets >> 32
            sizes = np.where(settled, 0, count + SPAN - 1)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[_stretches(first, sizes)])])
            columns = [part.astype(np.int32), ids, place.astype(np.int32), (place + count + SPAN - 1).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), text], ["part", "doc_id", "start", "end", "bytes"])

    def sort(rows: pa.Table) -> pa.Table:
        ids, start, end = (rows[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "end"))
        cells = rows["bytes"].to_pylist()
        settled = np.fromiter(map(len, cells), np.int64, len(cells)) == 0
        found = [(ids[settled], start[settled], end[settled])]
        ids, start, end = ids[~settled], start[~settled], end[~settled]
        if len(ids):
            sums, down = byte_sums(np.frombuffer(b"".join(cells), np.uint8))
            sizes = end - start
            count = sizes - SPAN + 1
            at = _stretches(np.cumsum(sizes) - sizes, count)
            with np.errstate(over="ignore"):
                rank = mix((sums[at + SPAN] - sums[at]) * down[at])
            order, owner = np.argsort(rank), np.repeat(np.arange(len(ids)), count)
            edges = _edges(rank[order])
            again = np.empty(len(rank), bool)
            again[order] = ids[owner[order]] > np.repeat(np.minimum.reduceat(ids[owner[order]], edges[:-1]), np.diff(edges))
            edges = _edges(owner * 2 + again)
            begin, size = edges[:-1][again[edges[:-1]]], np.diff(edges)[again[edges[:-1]]]
            piece = owner[begin]
            place = start[piece] + begin - (np.cumsum(count) - count)[piece]
            found.append((ids[piece], place, place + size + SPAN - 1))
        ids, start, end = map(np.concatenate, zip(*found, strict=True))
        return pa.table([ids, start.astype(np.int32), end.astype(np.int32)], ["doc_id", "start", "end"])

    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = text_batches(texts).mapInArrow(deal, "part int, doc_id long, start int, end int, bytes binary")
    return dealt.groupBy("part").applyInArrow(sort, "doc_id long, start int, end int")


def removed_runs(places: DataFrame, groups: int) -> DataFrame:
    """The maximal runs of removed bytes of each document, as ``starts`` and ``ends``."""

    def merge(rows: pa.Table) -> pa.Table:
        ids, start, end = (rows[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "end"))
        order = np.lexsort((end, start, ids))
        ids, start, end = ids[order], start[order], end[order]
        owner = np.repeat(np.arange(len(_edges(ids)) - 1), np.diff(_edges(ids))) << 32
        reach = np.maximum.accumulate(owner + end)  # the furthest end so far within the document
        first = np.flatnonzero(np.concatenate([[True], owner[1:] + start[1:] > reach[:-1]]))
        last = np.append(first[1:], len(ids)) - 1
        edges = _edges(ids[first])
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x)) for x in (start[first], (reach - owner)[last])]
        return pa.table([pa.array(ids[first][edges[:-1]], pa.int64()), *lists], ["doc_id", "starts", "ends"])

    return places.groupBy(F.pmod("doc_id", F.lit(groups))).applyInArrow(merge, "doc_id long, starts array<long>, ends array<long>")


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document's remaining bytes: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``."""
    spark = documents.sparkSession
    size, n = documents.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets, groups = (size or 0) // BLOCKS // BUCKET + 1, n // GROUP + 1
    before, folder = spark.conf.get(_CLEANUP), run_dir(spark, "repeats")
    spark.conf.set(_CLEANUP, "true")  # each block's shuffle files go before the next block comes
    try:
        for block in range(BLOCKS):
            repeated_places(documents, block, buckets).write.parquet(f"{folder}/block={block}")
        runs = stored(removed_runs(spark.read.parquet(folder), groups), "runs")
    finally:
        spark.conf.set(_CLEANUP, before)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for starts, ends, text in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            data, at, kept = (text or "").encode(), 0, []
            for start, end in zip(starts or [], ends or [], strict=True):
                kept.append(data[at:start])
                at = end
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), len(starts or []), kept))
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = runs.select(F.col("doc_id").alias("id"), "starts", "ends")
    rows = documents.select("doc_id", F.col("text").cast("string")).join(runs, F.col("doc_id") == F.col("id"), "left")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(rows.select("doc_id", "starts", "ends", "text"), cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what stays."""
    rows = without_repeats(table(spark, tables, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
