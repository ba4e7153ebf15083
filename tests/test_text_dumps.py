"""Line breaks, tabs and quotes inside the cells of text dumps."""

import csv
import gzip
import io
import os
import tarfile
import tempfile

import pytest
from fixtures import rows_of

from genosurv.sources import records
from genosurv.sources.metadata import METADATA_COLUMNS, scan_raw_metadata, scan_text_dumps

# Invented cells.
CELLS = [("S1", 'two\nlines and a "quote"', "2022-01-01"), ("S2", "a\ttab\r\nand\n\nmore", "NA"), ("S3", "", "None")]


def dumps(endings, columns=("Accession ID", "Location", "Collection date")):
    folder = tempfile.mkdtemp(prefix="dumps-")
    text = io.StringIO(newline="")
    writer = csv.writer(text, delimiter="\t", lineterminator="\n")
    order = [("Accession ID", "Location", "Collection date").index(c) for c in columns]
    writer.writerows([columns, *([row[i] for i in order] for row in CELLS)])
    data, paths = text.getvalue().encode(), [f"{folder}/dump b+%{e}" for e in endings]
    for path in paths:
        if ".tar" in path:
            with tarfile.open(path, "w:gz") as tar:
                info = tarfile.TarInfo("metadata.tsv")
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
        else:
            with (gzip.open if path.endswith(".gz") else open)(path, "wb") as f:
                f.write(data)
    return paths


@pytest.mark.parametrize("ending", [".tsv", ".tsv.gz", ".tar.gz"])
def test_same_rows_from_every_kind_of_dump(spark, ending):
    path = dumps([ending])[0]
    found = scan_raw_metadata(spark, path).fillna("").select("accession_id", "location", "collection_date", "source_file")
    assert rows_of(found) == sorted([(*row, os.path.basename(path)) for row in CELLS], key=repr)


def test_cells_are_kept_as_written(spark):
    paths = dumps([".tsv", ".csv.gz"]) + dumps([".tsv.gz"], ("Collection date", "Accession ID", "Location"))
    found = scan_text_dumps(spark, paths)
    assert found.columns == ["file", *METADATA_COLUMNS]
    assert rows_of(found.select("file", "accession_id", "location", "collection_date", "clade")) == sorted([(os.path.basename(p), *row, "") for p in paths for row in CELLS], key=repr)


@pytest.mark.parametrize("size", [1, 7, 40, 1000])
def test_tasks_share_a_plain_dump_with_line_breaks_in_cells(spark, monkeypatch, size):
    monkeypatch.setattr(records, "RANGE_BYTES", size)
    paths = dumps([".tsv"]) + dumps([".tsv"], ("Collection date", "Accession ID", "Location"))
    found = scan_text_dumps(spark, paths)
    assert found.rdd.getNumPartitions() >= 2 * (100 // size)
    assert rows_of(found.select("accession_id", "location", "collection_date")) == sorted(2 * CELLS, key=repr)


def test_unknown_endings_are_rejected(spark):
    for scan in (scan_text_dumps, scan_raw_metadata):
        with pytest.raises(ValueError, match="notes.docx"):
            scan(spark, ["/dumps/a.tsv", "/dumps/notes.docx"])
