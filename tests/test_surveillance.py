"""Nowcasts, alarms, the choice for trees and submission packages."""

import json
import os
import tempfile

import numpy as np
import pytest
from fixtures import assert_same, data_dir, rows_of
from pyspark.sql import functions as F

from genosurv.operators.alarms import rising_groups
from genosurv.operators.nowcast import nowcast, nowcast_errors
from genosurv.plans import submissions, surveillance
from genosurv.sources.fasta import scan_fasta
from genosurv.sources.metadata import METADATA_COLUMNS

CASES = {
    "nowcast": (surveillance.sequencing_nowcast, surveillance.SEQUENCING_NOWCAST_SQL),
    "alarms": (surveillance.lineage_alarms, surveillance.LINEAGE_ALARMS_SQL),
    "subset": (surveillance.phylogeny_subset, surveillance.PHYLOGENY_SUBSET_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_reports_match_reference_sql(spark, name, tables):
    job, reference = CASES[name]
    assert_same(job(spark, data_dir(tables)), reference, data_dir(tables))


def delayed(spark, as_of, waits):
    """Invented rows: ``waits`` has the submission week of each, by collection week; week 0 begins on 2022-01-03."""
    rows = [(w, s) for w, sent in waits.items() for s in sent]
    days = [F.date_add(F.lit("2022-01-03").cast("date"), F.col(c) * 7 + 2).cast("string") for c in "ws"]
    df = spark.createDataFrame(rows, "w int, s int").select(days[0].alias("collection_date"), days[1].alias("submission_date"), F.col("w").cast("string").alias("collection_week"))
    return df.select("*", F.lit("SPE").alias("region"), F.lit(as_of).cast("date").alias("as_of"))


def test_recent_weeks_grow_as_older_ones_did(spark):
    """Two sequences come at once and two a week later, so the last week will double."""
    waits = {0: [0, 0, 1, 1], 1: [1, 1, 2, 2], 2: [2, 2, 3, 3], 3: [3, 3, 4]}
    now = nowcast(delayed(spark, "2022-01-31", waits))
    assert rows_of(now.select("collection_week", "sequences", "expected")) == [("0", 4, 4.0), ("1", 4, 4.0), ("2", 4, 4.0), ("3", 2, 4.0)]
    later = nowcast(delayed(spark, "2022-02-07", waits | {3: [3, 3, 4, 4]}))
    assert rows_of(nowcast_errors(now.unionByName(later)).drop("as_of")) == [(4, 16, 0.0, 2)]


def test_estimates_of_earlier_dumps_are_compared(spark):
    errors = surveillance.sequencing_nowcast_errors(spark, data_dir("sf0.01")).collect()
    assert len(errors) == 3 and all(r.cells > 0 and r.expected_error >= 0 for r in errors)


def test_planted_rise_is_flagged_within_three_weeks():
    random, delays, false = np.random.default_rng(2), [], 0
    for _ in range(200):
        totals = np.full(60, 100.0)
        share = np.where(np.arange(60) < 40, 0.05, 0.05 * 1.6 ** (np.arange(60) - 39)).clip(max=0.9)
        alarms = [week for _, week, _, _ in rising_groups(random.binomial(100, share)[None, :].astype(float), totals)]
        false += sum(w < 40 for w in alarms)
        delays.append(min(w for w in alarms if w >= 40) - 40)
    assert max(delays) <= 3
    assert false / (200 * 39) < 0.01


def write(text):
    path = os.path.join(tempfile.mkdtemp(prefix="fasta-"), "records.fasta")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_records_that_cross_splits_are_read_once(spark):
    records = {f"name {i} > x": "ACGT" * (i % 50) for i in range(500)}
    lines = lambda s: "\n".join(s[k : k + 7] for k in range(0, len(s), 7))
    path = write("".join(f">{h}\n{lines(s)}\n" for h, s in records.items()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "777")
    try:
        rows = scan_fasta(spark, path)
        assert rows.rdd.getNumPartitions() > 20
        assert rows_of(rows) == sorted(records.items(), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_ends_and_blank_records(spark):
    assert rows_of(scan_fasta(spark, write(">a\r\nAC\r\nGT\r\n\r\n>b\r\n>\r\n>c\r\nA"))) == [("a", "ACGT"), ("b", ""), ("c", "A")]


def test_package_pairs_exact_names(spark):
    blank = dict.fromkeys(METADATA_COLUMNS)
    rows = [("1", "x/1"), ("1", "x/1"), ("2", "x/1"), ("3", "X/1"), ("4", "x/1 "), ("5", None)]
    metadata = spark.createDataFrame([tuple((blank | {"accession_id": a, "virus_name": n}).values()) for a, n in rows], ", ".join(f"{c} string" for c in METADATA_COLUMNS))
    output = tempfile.mkdtemp(prefix="package-")
    package = submissions.combine_submission_package(metadata, write(">x/1\nAC\nGT\n>other\nA\n"), output)
    assert rows_of(package) == [("1", "x/1", None, None, "ACGT"), ("2", "x/1", None, None, "ACGT")]
    files = [os.path.join(d, f) for d, _, names in os.walk(output) for f in names if f.endswith(".json")]
    objects = [json.loads(line) for path in files for line in open(path, encoding="utf-8")]
    assert {"accession_id": "1", "virus_name": "x/1", "location": None, "collection_date": None, "sequence": "ACGT"} in objects


def test_package_moves_no_columns_that_it_leaves_out(spark):
    from genosurv.operators.submission import combine_package

    rows = [("x/1", "a", None), ("x/1", "a", ""), ("x/1", "a", ""), ("x/1", "b", "1:c"), ("y/1", "a", None)]
    metadata = spark.createDataFrame(rows, "virus_name string, host string, clade string")
    records = spark.createDataFrame([("x/1", "ACGT")], "header string, sequence string")
    package = combine_package(metadata, records, ["virus_name"])
    assert rows_of(package) == 3 * [("x/1", "ACGT")]
    moved = [line for line in package._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line or "Aggregate" in line]
    assert moved and not any("host" in line or "clade" in line for line in moved)
