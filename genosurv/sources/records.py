"""Records of plain delimited text files whose quoted cells may hold line breaks, read by many tasks.

A file is split into ranges of bytes, and a range has the records that begin in
it. Whether a line begins a record depends on all quotes before it. So each range
is first scanned for both cases, inside and outside a quoted cell; these answers,
two flags for a range, are then followed from the start of each file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from genosurv.sources.files import file_opener

#: Bytes of a range, and records that a task hands on at once.
RANGE_BYTES, BATCH_RECORDS = 32 * 1024 * 1024, 10_000


def split_records(sep: str):
    """A function that splits lines into records and tells whether the last one ends inside a quoted cell."""
    opening = re.compile(rb'(?:\A|(?<=[\n' + re.escape(sep.encode()) + rb']))"')
    closing = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')

    def split(lines: bytes, inside: bool = False) -> tuple[list[bytes], bool]:
        records, at, search = [b""], 0, 0

        def add(text: bytes) -> None:
            first, *others = text.split(b"\n")
            records[-1] += first
            records.extend(others)

        while inside or (found := opening.search(lines, search)):
            start = search if inside else found.end()
            end = closing.match(lines, start)
            if inside := end is None:
                add(lines[at:start])
                records[-1] += lines[start:]
                return records, True
            search = end.end()
            if lines.find(b"\n", start, search) >= 0:
                add(lines[at:start])
                records[-1] += lines[start:search]
                at = search
        add(lines[at:])
        return records, False

    return split


def scan_records(spark: SparkSession, paths: Sequence[str], sep: str = "\t") -> DataFrame:
    """``path`` and ``record`` for every record after the header of each file, without its line break."""
    open_file, split, most, together = file_opener(), split_records(sep), RANGE_BYTES, BATCH_RECORDS

    def lines(file, start: int) -> bytes:
        """The lines that begin in a range."""
        file.seek(max(start - 1, 0))
        if start:
            file.readline()
        left = start + most - file.tell()
        found = file.read(left) if left > 0 else b""
        return found if not found or found.endswith(b"\n") else found + file.readline()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    yield pa.RecordBatch.from_pydict({"path": [path], "size": [file.size()]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import io

        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True):
                with io.BufferedReader(open_file(path)) as file:
                    text = lines(file, start)
                after = [split(text, inside)[1] if b'"' in text else inside for inside in (False, True)]
                yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "outside": after[:1], "inside": after[1:]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import io

        for batch in batches:
            for path, start, inside in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with io.BufferedReader(open_file(path)) as file:
                    records, cut = split(lines(file, start), inside)
                    begun, more = len(records) > 1 or not inside, most // 8
                    while cut and begun and (text := file.read(more) + file.readline()):  # the last record ends in a later range
                        found, cut = split(records[-1] + text)
                        cut = cut and len(found) == 1
                        records[-1], more = found[0], 2 * more
                records = records[inside or not start:]  # without the header or the end of an earlier record
                for k in range(0, len(records), together):
                    texts = [r.removesuffix(b"\r").decode("utf-8", "replace") for r in records[k:k + together] if r.strip(b"\r")]
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(texts), "record": pa.array(texts, pa.string())})

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartitionByRange(len(paths), "path")
    found = files.mapInArrow(sizes, "path string, size long").collect()
    ranges = sorted((f.path, start) for f in found for start in range(0, f.size, most))
    inside = dict.fromkeys(ranges, False)
    if len(ranges) > len(found):
        scanned = _dealt(spark, ranges, "path string, start long").mapInArrow(scan, "path string, start long, outside boolean, inside boolean")
        state = False
        for r in sorted(scanned.collect()):
            state = state if r.start else False
            inside[r.path, r.start] = state
            state = r.inside if state else r.outside
    return _dealt(spark, [(*r, inside[r]) for r in ranges], "path string, start long, inside boolean").mapInArrow(read, "path string, record string")


def _dealt(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """The rows, one for each task."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(len(rows), 1)), schema)
