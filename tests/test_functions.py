import datetime
import fnmatch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import FX1_ENRICHED, fx1_frame
from genosurv.functions import cells, dates, lineage, mutations
from genosurv.functions.text import collapse_whitespace, null_missing
from genosurv.operators.enrichment import enrich
from genosurv.operators.frequency import percent_half_even


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def column(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r["r"] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_enrichment_of_golden_rows(spark):
    out = enrich(fx1_frame(spark)).select(
        "accession_id", "region", "own_lab", "collection_month", "collection_week",
        "lineage_cut", "lineage_group", "variant_name").collect()
    got = {r[0]: tuple(r[1:]) for r in out}
    assert got == FX1_ENRICHED


def test_iso_week_edges(spark):
    got = column(spark, dates.collection_week,
                 ["2020-12-31", "2024-12-30", "2022-1-5", "2022-01-05 10:00", "2022-02-30", "2022-13-01", None])
    assert got == ["2020-W53", "2025-W01", None, None, None, None, None]


def test_collection_month_is_unvalidated(spark):
    got = column(spark, dates.collection_month, ["2022-02-30", "2022-13-01", "2022", "x2021-05-07"])
    assert got == ["2022-02", "2022-13", None, "2021-05"]


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=datetime.date(1990, 1, 1), max_value=datetime.date(2040, 12, 31)))
def test_iso_week_agrees_with_python(spark, d):
    year, week, _ = d.isocalendar()
    assert one(spark, dates.collection_week, d.isoformat()) == f"{year}-W{week:02d}"


def test_precision(spark):
    got = column(spark, dates.date_precision, ["2022-01-05", "2022-01", "2022-13", "2022", "2022-02-30", None])
    assert got == ["day", "month", "invalid", "year", "invalid", "missing"]


def test_variant_name(spark):
    got = column(spark, lineage.variant_name, ["VOC Omicron GRA", "Former VOC Delta", "VOI", "VOC Омикрон x", None])
    assert got == ["Omicron", "VOC", None, "Омикрон", None]


def test_missing_tokens(spark):
    got = column(spark, null_missing, ["NA", "None", "none", " NA", "", "BA.1"])
    assert got == [None, None, "none", " NA", None, "BA.1"]


LINEAGES = ["BA.1", "BA.10", "BA.1.1", "BA.1.1.529", "AY.122", "AY.42", "AY.4.2", "XBB.1.5", "XBB.1.9.1",
            "XBB.1.16", "B.1.617.2", "B.1.1.7", "Unassigned", "BA.2.75", "a.b", "[x]", "B?1"]
GLOBS = ["BA.1", "BA.1.*", "BA.1*", "AY.?2*", "XBB.1.[59]*", "XBB.1.[!5]*", "*", "?", "B.1.*.2", "[x]",
         "[[]x]", "B[?]1", "[!A-C]*", "[", "Z*", "*.1.*"]


@pytest.mark.parametrize("glob", GLOBS)
def test_glob_agrees_with_fnmatch(spark, glob):
    got = column(spark, lambda c: lineage.matches_any(c, [glob]), LINEAGES + [None])
    expected = [fnmatch.fnmatchcase(v, glob) for v in LINEAGES] + [False]
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="AB.1*?[]!-", min_size=1, max_size=6), st.text(alphabet="AB.1[]!-", max_size=6))
def test_glob_property(spark, glob, value):
    assert one(spark, lambda c: lineage.matches_any(c, [glob]), value) == fnmatch.fnmatchcase(value, glob)


def test_plain_globs_use_pushable_predicates(spark):
    df = spark.createDataFrame([("BA.1",)], "pango_lineage string")
    plan = df.filter(lineage.matches_any(F.col("pango_lineage"), ["BA.5", "BQ.1*"]))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "StartsWith" in plan and "RLike" not in plan


def test_lineage_group_first_rule_wins(spark):
    got = column(spark, lineage.lineage_group, ["BA.1", "BA.1.1", "BA.10", "BA.5", "BA.5.2.1", "XBB", "XBB.1",
                                                "XBBA", "BQ.1.1", "BQ.11", "B.1.617.2", "AY.4", "AY", None])
    assert got == ["BA.1.*", "BA.1.*", "BA.10", "BA.5.*", "BA.5.*", "XBB.*", "XBB.*", "XBBA", "BQ.1.*",
                   "BQ.11", "B.1.617.2 + AY.*", "B.1.617.2 + AY.*", "AY", None]


def test_percent_half_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 200), (5, 8), (2, 3), (0, 5), (1, 0)], "c long, t long")
    got = [r[0] for r in df.select(percent_half_even(F.col("c"), F.col("t"))).collect()]
    assert got == [12, 38, 0, 62, 67, 0, None]


def test_whitespace(spark):
    got = column(spark, collapse_whitespace, [" a \tb ", "x\n\ny\u001fz", None, "　"])
    assert got == ["a b", "x y z", "", ""]


def test_excel_date_repair(spark):
    inputs = ["1900-02-14", "1905-06-07", "5001", "44562", "49999", "+44562", "5000", "50000", "1985",
              "44562.0", "1901-01-05", "99999999999", "", "1899-12-31", "45 лет", "03.02.2022", "1900-02-30"]
    expected = ["46", "1985", "1913-09-09", "2022-01-01", "2036-11-20", "2022-01-01", "5000", "50000", "1985",
                "44562.0", "1901-01-05", "99999999999", "", "1899-12-31", "45 лет", "03.02.2022", "1900-02-30"]
    assert column(spark, cells.repair_excel_date, inputs) == expected


def test_cell_text(spark):
    schema = "v struct<text string, number double, stamp timestamp_ntz>"
    rows = [(("  x ", None, None),), ((None, 44562.0, None),), ((None, 45.5, None),),
            ((None, None, datetime.datetime(2022, 2, 3, 10, 0)),), ((None, None, None),), (None,)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(cells.cell_text(F.col("v"))).collect()]
    assert got == ["  x ", "44562", "45.5", "2022-02-03", "", ""]


def test_tokens(spark):
    df = spark.createDataFrame([("(Spike_H69del, Spike_ins214EPE,NSP12_P323L,XSpike_N1A)",), (None,), ("()",)],
                               "v string")
    rows = df.select(F.inline(mutations.parsed_tokens(F.col("v"), "Spike"))).collect()
    assert [tuple(r) for r in rows] == [("Spike", "H", 69, "del"), ("Spike", "ins", 214, "EPE")]
    spikes = df.select(F.explode(mutations.gene_tokens(F.col("v")))).collect()
    assert [r[0] for r in spikes] == ["Spike_H69del", "Spike_ins214EPE", "Spike_N1A"]


def test_changes_of_one_gene_are_those_of_its_tokens(spark):
    lists = ["(Spike_H69del, Spike_ins0214EPE,Spike_N000A,XSpike_N1A,NSP12_P323L)", "A_B1Spike_N5Y,X_Spike_N7Y Spike_Spike_K8R;Spike_9A", "E_T9I5Spike_D1G_Spike_D614G", "()", None]
    df = spark.createDataFrame([(v,) for v in lists], "v string").withColumn("id", F.monotonically_increasing_id())
    whole = df.select("id", F.inline(mutations.parsed_tokens(F.col("v"), "Spike"))).select("id", "pos", "seq")
    found = df.select("id", F.explode(mutations.gene_changes(F.col("v"), "Spike")).alias("c")).select("id", *mutations.change_parts(F.col("c")))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect())) != []


def test_numbers_have_no_exponent(spark):
    from genosurv.functions.cells import number_text

    cases = {44562.0: "44562", 0.0005: "0.0005", 12345678.5: "12345678.5", 1e19: "1" + "0" * 19, -2.5e-7: "-0.00000025", 0.0: "0", 38.5: "38.5", 1.25e8: "125000000"}
    df = spark.createDataFrame([(k,) for k in cases], "n double")
    assert {r.n: r.t for r in df.select("n", number_text(F.col("n")).alias("t")).collect()} == cases
