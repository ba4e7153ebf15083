"""Text scans and sinks, typed ingestion, and the resumable snapshot upsert."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from fixtures import fx1_frame
from genosurv.plans.dumps import upsert_snapshot
from genosurv.operators.dumps import latest_versions
from genosurv.sources.metadata import METADATA_COLUMNS, ingest_metadata, scan_delimited, snake_case
from genosurv.sources.sinks import read_current, read_delimited, write_csv, write_parquet, write_tsv

HEADERS = ["Accession ID", "Virus name", "Location", "Collection date", "Pango lineage", "Is complete?",
           "Sequence length", "N-Content", "Extra column"]


def test_snake_case():
    assert [snake_case(h) for h in HEADERS] == [
        "accession_id", "virus_name", "location", "collection_date", "pango_lineage", "is_complete",
        "sequence_length", "n_content", "extra_column"]


def _write(path, lines, opener=open):
    with opener(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_scan_plain_gzip_and_reordered(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    # invented dump rows, one with a doubled quote and missing-value tokens
    rows = [
        ["S1", "hCoV-19/Russia/SPE-IRC-1/2022", "Europe / Russia / Saint Petersburg", "2022-01-01", "BA.1",
         "True", "29871", "0.01", "x"],
        ["S2", '"say ""hi"""', "Europe / Russia / Moscow", "NA", "", "False", "", "N/A", " y "],
    ]
    _write(f"{folder}/a.tsv", ["\t".join(HEADERS)] + ["\t".join(r) for r in rows])
    _write(f"{folder}/b.tsv.gz", ["\t".join(HEADERS)] + ["\t".join(r) for r in rows], gzip.open)
    order = [8, 3, 0, 1, 2, 4, 5, 6, 7]
    _write(f"{folder}/c.tsv", ["\t".join(HEADERS[i] for i in order)]
           + ["\t".join(r[i] for i in order) for r in rows])
    a = scan_delimited(spark, f"{folder}/a.tsv")
    b = scan_delimited(spark, f"{folder}/b.tsv.gz")
    c = scan_delimited(spark, f"{folder}/c.tsv").select(*a.columns)
    for df in (a, b, c):
        got = sorted(tuple(r) for r in df.collect())
        assert got[1] == ("S2", 'say "hi"', "Europe / Russia / Moscow", "NA", None, "False", None, "N/A", " y ")
        assert got[0][0] == "S1"


def test_tsv_round_trip_keeps_nulls_empties_and_controls(spark):
    out = tempfile.mkdtemp(prefix="sink-") + "/t"
    rows = [("a\tb", "", None, "line\nbreak", ' "q" ', "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string")
    version = write_tsv(df, out, compression="gzip")
    assert any(n.endswith(".gz") for n in os.listdir(version))
    back = read_delimited(spark, version, df.schema)
    assert [tuple(r) for r in back.collect()] == rows
    out2 = tempfile.mkdtemp(prefix="sink-") + "/c"
    write_csv(df, out2)
    assert [tuple(r) for r in read_current(spark, out2, df.schema, sep=",").collect()] == rows


def test_text_files_stay_small_enough_for_one_task(spark, monkeypatch):
    from genosurv.sources import sinks

    monkeypatch.setattr(sinks, "FILE_ROWS", 10)
    rows = spark.range(35).coalesce(1)
    version = write_tsv(rows, tempfile.mkdtemp(prefix="sink-") + "/t")
    assert len([n for n in os.listdir(version) if n.startswith("part-")]) == 4
    assert sorted(r.id for r in read_delimited(spark, version, rows.schema).collect()) == list(range(35))


def test_rewrite_publishes_a_new_version_and_keeps_the_old(spark):
    out = tempfile.mkdtemp(prefix="sink-") + "/p"
    first = write_parquet(spark.createDataFrame([(1,)], "x int"), out)
    second = write_parquet(spark.createDataFrame([(2,)], "x int"), out)
    assert first != second and os.path.isdir(first)
    assert [r.x for r in read_current(spark, out).collect()] == [2]


def test_ingest_splits_rows_exactly(spark):
    base = fx1_frame(spark)
    bad = base.limit(3).withColumn("is_complete", F.lit("yes")).withColumn("sequence_length", F.lit("29,871"))
    raw = base.unionByName(bad)
    folder = tempfile.mkdtemp(prefix="ingest-")
    first = ingest_metadata(raw, f"{folder}/typed", f"{folder}/bad")
    again = ingest_metadata(raw, f"{folder}/typed", f"{folder}/bad")
    assert {k: again[k] for k in ("read", "kept", "quarantined")} == {"read": 13, "kept": 10, "quarantined": 3}
    assert {k: first[k] for k in ("read", "kept", "quarantined")} == {"read": 13, "kept": 10, "quarantined": 3}
    assert first["typed"] != again["typed"]
    q = spark.read.parquet(again["quarantine"]).collect()
    assert {r["bad_column"] for r in q} == {"sequence_length"} and {r["bad_value"] for r in q} == {"29,871"}


def _dump(spark, rows):
    schema = ", ".join(f"{c} string" for c in METADATA_COLUMNS)
    full = []
    for acc, sub, lin, src in rows:
        r = {c: None for c in METADATA_COLUMNS}
        r.update(accession_id=acc, submission_date=sub, virus_name="v-" + acc, pango_lineage=lin, source_file=src)
        full.append(tuple(r[c] for c in METADATA_COLUMNS))
    return spark.createDataFrame(full, schema)


def test_upsert_resumes_and_ignores_merged_dumps(spark):
    base = _dump(spark, [("A", "2023-01-01", "BA.1", "m_2023_07_03"), ("B", "2023-01-01", "BA.2", "m_2023_07_03"),
                         ("B", "2023-01-02", "BA.2.1", "m_2023_07_03")])
    upd = _dump(spark, [("A", "2023-08-01", "BA.5", "m_2023_08_07"), ("C", "2023-08-01", "XBB", "m_2023_08_07"),
                        ("A", "2023-09-01", "BQ.1", "m_2023_09_04"), ("A", "2023-09-02", "BQ.1.1", "m_2023_09_04")])
    store = tempfile.mkdtemp(prefix="upsert-")
    first_only = upsert_snapshot(spark, base, upd.filter(F.col("source_file") == "m_2023_08_07"), store)
    assert sorted((r.accession_id, r.pango_lineage) for r in first_only.collect()) == [
        ("A", "BA.5"), ("B", "BA.2.1"), ("C", "XBB")]
    resumed = upsert_snapshot(spark, base, upd, store)
    again = upsert_snapshot(spark, base, upd, store)
    expected = sorted(tuple(r) for r in latest_versions(base.unionByName(upd)).collect())
    assert sorted(tuple(r) for r in resumed.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected
    assert spark.read.parquet(f"{store}/_log").count() == 3


def test_any_dump_name_and_tar_type_keeps_rows_and_names(spark):
    import tarfile

    from genosurv.sources.metadata import quarantined_metadata, scan_metadata, scan_raw_metadata

    folder = tempfile.mkdtemp(prefix="dumps-")
    # invented dump rows; the second cannot be typed
    lines = ["\t".join(HEADERS), "\t".join(["S1", "v", "l", "2022-01-01", "BA.1", "True", "10", "0.1", "x"]),
             "\t".join(["S2", "v", "l", "2022-01-01", "BA.1", "yes", "10", "0.1", "y"])]
    _write(f"{folder}/metadata.tsv", lines)
    paths = [f"{folder}/дамп a#1.tar.gz", f"{folder}/b 2.tar.xz", f"{folder}/c.tar"]
    for path, mode in zip(paths, ("w:gz", "w:xz", "w")):
        with tarfile.open(path, mode) as tar:
            tar.add(f"{folder}/metadata.tsv", "in/metadata.tsv")
    everything = [*paths, f"{folder}/metadata.tsv"]
    rows = scan_metadata(spark, everything).collect()
    assert sorted((r.accession_id, r.source_file) for r in rows) == sorted(("S1", p.rsplit("/", 1)[-1]) for p in everything)
    assert {r.extra_column for r in rows if r.source_file == "metadata.tsv"} == {"x"}
    assert quarantined_metadata(scan_raw_metadata(spark, everything)).count() == 4


def test_older_dump_arriving_late_changes_nothing_newer(spark):
    from genosurv.operators.dumps import upsert_dump

    def dump(date, lineage):
        return fx1_frame(spark).limit(1).withColumns({"source_file": F.lit(f"metadata_tsv_{date}.tar.xz"), "pango_lineage": F.lit(lineage)})

    stored = upsert_dump(dump("2023_07_03", "A"), dump("2023_09_04", "C"))
    assert [r.pango_lineage for r in upsert_dump(stored, dump("2023_08_07", "B")).collect()] == ["C"]
