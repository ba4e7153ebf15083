"""Analyses of the ten invented golden sequences, with hand-derived results."""

import pytest
from pyspark.sql import functions as F

from fixtures import fx1_frame
from genosurv.operators.enrichment import enrich
from genosurv.operators.frequency import frequency_table
from genosurv.operators.mutations import mutation_profile, mutation_timeline
from genosurv.operators.prevalence import lineage_share, region_prevalence
from genosurv.sources.metadata import clean_metadata


@pytest.fixture(scope="module")
def fx1(spark):
    return enrich(clean_metadata(fx1_frame(spark))).cache()


def rows(df, *cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_frequency_table_counts_null_in_total(fx1):
    got = rows(frequency_table(fx1, "lineage_group"), "value", "count", "total", "frequency", "cum_frequency", "rank")
    assert got == sorted([
        ("BA.1.*", 3, 10, 0.3, 0.3, 1), ("B.1.617.2 + AY.*", 2, 10, 0.2, 0.5, 2), ("BA.10", 1, 10, 0.1, 0.6, 3),
        ("BA.5.*", 1, 10, 0.1, 0.7, 4), ("Unassigned", 1, 10, 0.1, 0.8, 5), ("XBB.*", 1, 10, 0.1, 0.9, 6),
    ])


def test_region_prevalence_month(fx1):
    got = rows(region_prevalence(fx1, ["BA.1", "BA.1.*"], "month"), "region", "bucket", "volume", "count", "pct")
    assert got == [("Crimea", "2022-02", 1, 0, 0), ("MOW", "2022-01", 2, 0, 0), ("MOW", "2022-02", 1, 0, 0),
                   ("SPE", "2022-01", 3, 2, 67), ("SPE", "2022-02", 1, 1, 100)]


def test_region_prevalence_needs_globs(fx1):
    with pytest.raises(ValueError):
        region_prevalence(fx1, [], "month")


def test_lineage_share_cutoff_on_the_edge(fx1):
    got = rows(lineage_share(fx1, 0.2, "month"), "bucket", "lineage", "count", "share")
    assert got == sorted([("2022-01", "BA.1.*", 2, 0.4), ("2022-01", "B.1.617.2 + AY.*", 2, 0.4),
                          ("2022-01", "Другое", 1, 0.2), ("2022-02", "BA.1.*", 1, 0.25),
                          ("2022-02", "Другое", 3, 0.75)])


def test_mutation_profile(fx1):
    got = rows(mutation_profile(fx1, ["BA.1*", "AY.*", "BA.1*"]), "pattern", "pos", "seq", "count", "proportion")
    assert got == sorted([("BA.1*", 69, "del", 1, 0.25), ("BA.1*", 501, "T", 1, 0.25), ("BA.1*", 501, "Y", 2, 0.5),
                          ("BA.1*", 614, "G", 2, 0.5), ("AY.*", 452, "R", 1, 1.0), ("AY.*", 614, "G", 1, 1.0)])


def test_mutation_timeline(fx1):
    got = rows(mutation_timeline(fx1, (), 0.3, "month"), "bucket", "mutation", "total", "count", "frequency", "pos")
    assert got == sorted([("2022-01", "Spike_N501Y", 5, 1, 0.2, 501), ("2022-01", "Spike_D614G", 5, 3, 0.6, 614),
                          ("2022-02", "Spike_N501Y", 4, 2, 0.5, 501), ("2022-02", "Spike_D614G", 4, 3, 0.75, 614)])


def test_results_do_not_depend_on_partitioning(fx1):
    a = rows(lineage_share(fx1, 0.2, "month"), "bucket", "lineage", "count", "share")
    b = rows(lineage_share(fx1.repartition(7), 0.2, "month"), "bucket", "lineage", "count", "share")
    assert a == b


def test_shares_sum_to_one(fx1):
    sums = lineage_share(fx1, 0.01, "week").groupBy("bucket").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)


def test_project_columns(fx1):
    from genosurv.operators.filters import project_columns

    out = project_columns(fx1, ["accession_id", "region", "own_lab"], drop=["own_lab"])
    assert out.columns == ["accession_id", "region"]
