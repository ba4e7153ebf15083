"""The partitioned snapshot store and reports that follow its merges."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from fixtures import assert_same, data_dir, fx1_frame, rows_of
from pyspark.sql import functions as F

from genosurv.operators import dumps as operators
from genosurv.operators.dumps import latest_versions
from genosurv.plans import dumps, revisions
from genosurv.sources.snapshot_store import SnapshotStore


def dump(spark, date, accessions, **changed):
    rows = fx1_frame(spark).filter(F.col("accession_id").isin(accessions))
    return rows.withColumns({"source_file": F.lit(f"metadata_tsv_{date}.tar.xz"), **{c: F.lit(v) for c, v in changed.items()}})


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/v*/**/*.parquet", recursive=True)}


def test_merge_rewrites_only_touched_parts(spark):
    path = tempfile.mkdtemp(prefix="snapshot-")
    store = SnapshotStore(spark, path, parts=16)
    first = fx1_frame(spark)
    assert store.merge(first, ["first"])
    before, folders = files(path), store.folders()
    later = dump(spark, "2023_09_04", ["S01"], pango_lineage="XBB.1")
    assert store.merge(later, ["later"])
    assert {f: t for f, t in files(path).items() if f in before} == before
    changed = {p for p, f in store.folders().items() if folders.get(p) != f}
    assert len(changed) == 1 < len(folders)
    assert rows_of(store.read()) == rows_of(latest_versions(first.unionByName(later)))
    assert rows_of(store.read(version=0)) == rows_of(latest_versions(first))
    assert not store.merge(later, ["later"])
    assert SnapshotStore(spark, path, parts=3).merge(dump(spark, "2023_10_02", ["S01", "S02"]), ["last"])
    assert store.read().count() == 10


def test_merge_stores_rows_of_the_dump_only(spark):
    path = tempfile.mkdtemp(prefix="snapshot-")
    store = SnapshotStore(spark, path, parts=1)
    store.merge(fx1_frame(spark), ["first"])
    store.merge(dump(spark, "2023_09_04", ["S01", "S02"]), ["later"])
    stored = [pq.ParquetFile(f) for f in files(path) if "/v000001-" in f]
    assert sum(f.metadata.num_rows for f in stored if "aa_substitutions" in f.schema.names) == 2


def test_rows_of_one_date_are_chosen_across_merges(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapshot-"), parts=2)
    later = [dump(spark, "2023_09_04", ["S01", "S02", "S03"], pango_lineage=x) for x in ("BA.5", "XBB.1", "BA.2")]
    nameless = dump(spark, "2023_09_04", ["S04", "S05"], accession_id=None)
    merges = [fx1_frame(spark), later[0], later[1].unionByName(later[1]), later[2].unionByName(nameless), dump(spark, "2022_12_05", ["S01"])]
    for k, rows in enumerate(merges):
        store.merge(rows, [f"dump {k}"])
        every = rows if k == 0 else every.unionByName(rows)
        assert rows_of(store.read()) == rows_of(latest_versions(every))
    changed = [(r.accession_id, r.pango_lineage, r.change) for r in store.changes(2).collect()]
    assert sorted(changed) == [(a, x, n) for a in ("S01", "S02", "S03") for x, n in (("BA.5", -1), ("XBB.1", 1))]
    assert store.changes(4).count() == 0


def test_stopped_merge_is_done_again(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="snapshot-")
    store = SnapshotStore(spark, path, parts=4)
    store.merge(fx1_frame(spark), ["first"])
    later = dump(spark, "2023_09_04", ["S01"], pango_lineage="XBB.1")
    # A merge that wrote its parts and stopped before its log entry.
    latest_versions(later).write.parquet(f"{path}/v000001-stopped/_part=0")
    assert [e.version for e in store.log()] == [0]
    store.merge(later, ["later"])
    assert rows_of(store.read().filter("accession_id = 'S01'").select("pango_lineage")) == [("XBB.1",)]


@pytest.mark.parametrize(("tables", "sent"), [("sf0.001", 100_000), ("odd", 100_000), ("odd", 0)])
def test_revisions_match_reports_counted_afresh(spark, monkeypatch, tables, sent):
    monkeypatch.setattr(operators, "BROADCAST_ROWS", sent)
    found = revisions.prevalence_revisions(spark, data_dir(tables), parts=5)
    assert_same(found, revisions.PREVALENCE_REVISIONS_SQL, data_dir(tables))


def test_report_follows_every_dump(spark, small):
    output = tempfile.mkdtemp(prefix="report-")
    store, report = SnapshotStore(spark, f"{output}/snapshot", 3), revisions.PrevalenceReport(f"{output}/report", ["EG.5*", "XBB*"])
    rows = dumps.all_dumps(spark, small)
    for date in ("2023_07", "2023_08", "2023_09"):
        dumps.merge_dumps(store, rows.filter(F.col("source_file").contains(date)))
        report.update(store)
    assert report.current(spark).count() > 0
    dumps.merge_dumps(store, rows)
    report.update(store)
    expected = rows_of(dumps.region_prevalence_current(spark, small))
    assert rows_of(report.current(spark)) == expected
    dumps.merge_dumps(store, rows)
    report.update(store)
    assert rows_of(report.current(spark)) == expected
