"""Haplotypes, linked substitutions, lineage growth and test positivity on small invented rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import fx1_frame
from genosurv.operators.enrichment import enrich
from genosurv.operators.growth import lineage_growth, logistic_slope
from genosurv.operators.linkage import haplotypes, linked_pairs
from genosurv.plans.registries import positivity
from genosurv.sources.metadata import clean_metadata


def test_haplotypes_ignore_order_and_repeats(spark):
    df = enrich(clean_metadata(fx1_frame(spark)))
    twin = df.filter("accession_id = 'S09'").withColumn("aa_substitutions", F.lit("(Spike_N501Y, Spike_D614G,Spike_N501Y)"))
    found = {r.haplotype: tuple(r)[1:] for r in haplotypes(df.unionByName(twin)).collect()}
    assert found["Spike_N501Y,Spike_D614G"] == (3, 1, 2, "2021-W52", "2022-W06")
    assert found["Spike_D614G"] == (1, 1, 0, None, None)
    assert found["Spike_N501T,Spike_N501Y"] == (1, 1, 1, "2022-W06", "2022-W06")
    assert sum(v[0] for v in found.values()) == 9


def test_linked_pairs(spark):
    found = {(r.mutation_a, r.mutation_b): tuple(r)[2:] for r in linked_pairs(clean_metadata(fx1_frame(spark)), 0.2).collect()}
    assert found == {("Spike_D614G", "Spike_L452R"): (6, 2, 1, 1 / 7), ("Spike_D614G", "Spike_N501Y"): (6, 3, 2, 2 / 7)}
    with pytest.raises(ValueError):
        linked_pairs(fx1_frame(spark), 0)


def test_slope_of_exact_odds():
    weeks = np.arange(3.0)
    # Odds of 1:4, 1:1 and 4:1 grow fourfold a week.
    assert logistic_slope(weeks, np.array([20.0, 50, 80]), np.array([100.0] * 3)) == pytest.approx(np.log(4))
    assert logistic_slope(weeks, np.array([0.0, 0, 5]), np.array([9.0] * 3)) is None
    assert logistic_slope(weeks, np.array([9.0] * 3), np.array([9.0] * 3)) is None
    assert logistic_slope(weeks[:1], np.array([3.0]), np.array([9.0])) is None


def test_growth_over_new_year(spark):
    counts = {"2021-12-20": (1, 4), "2021-12-27": (2, 2), "2022-01-08": (4, 1), "2021-01-01": (50, 0), "2022-01": (9, 9)}
    rows = [(d, g) for d, (a, b) in counts.items() for g, n in (("up", a), (None, b)) for _ in range(n)]
    rows += [("2022-01-05", "new")]
    found = {r.lineage_group: tuple(r)[1:] for r in lineage_growth(spark.createDataFrame(rows, "collection_date string, lineage_group string")).collect()}
    assert set(found) == {"up", "new"} and found["new"] == (1, None)
    assert found["up"][0] == 7 and 0.8 < found["up"][1] < 1.4


def test_positivity(spark):
    rows = [("gz", "2022-01-03", "SARS-CoV-2 +"), ("gz", "09.01.2022", "ОТР +"), ("gz", "2022-01-04", "Положительно -"),
            ("gz", "2022-02-30", "в работе"), ("gz", "31.02.2022", None), ("gz", None, "")]
    found = {r.week: tuple(r)[2:] for r in positivity(spark.createDataFrame(rows, "source_id string, sample_date string, result string")).collect()}
    assert found == {"2022-W01": (3, 2, 1, 2 / 3), "unparsed": (3, 0, 0, None)}
