"""Approximate reports against exact brute-force answers, and the lineage
share matrix against the long-form shares."""

import pytest
from fixtures import data_dir
from pyspark.sql import functions as F

from genosurv.functions.dates import strict_date
from genosurv.plans import dumps, lineages, mutations, prevalence
from genosurv.plans.common import enriched_sequences


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_distinct_accessions_within_five_percent(spark, tables):
    got = {r["region"]: r["distinct_accessions"] for r in dumps.approx_distinct_accessions_by_region(spark, tables).collect()}
    exact_df = dumps.all_dumps(spark, tables)
    from genosurv.operators.enrichment import with_place_and_time
    from genosurv.sources.metadata import clean_metadata
    exact = {r[0]: r[1] for r in with_place_and_time(clean_metadata(exact_df)).filter(F.col("region").isNotNull())
             .groupBy("region").agg(F.countDistinct("accession_id")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_tokens_within_five_percent(spark, tables):
    got = {r[0]: r[1] for r in mutations.approx_distinct_mutations_by_month(spark, tables).collect()}
    from genosurv.functions.mutations import all_tokens
    df = enriched_sequences(spark, tables).filter(F.col("collection_month").isNotNull())
    exact = {r[0]: r[1] for r in df.select("collection_month", F.explode(all_tokens(F.col("aa_substitutions"))).alias("t"))
             .groupBy("collection_month").agg(F.countDistinct("t")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_lag_quantiles_within_one_percent_rank(spark, tables):
    got = {r["region"]: r for r in prevalence.approx_submission_lag_quantiles(spark, tables).collect()}
    df = enriched_sequences(spark, tables)
    c, s = strict_date(F.col("collection_date")), strict_date(F.col("submission_date"))
    lags = {}
    for r in df.filter(c.isNotNull() & s.isNotNull() & F.col("region").isNotNull()) \
            .select("region", F.datediff(s, c).alias("lag")).collect():
        lags.setdefault(r["region"], []).append(r["lag"])
    assert set(got) == set(lags)
    for region, values in lags.items():
        n = len(values)
        assert got[region]["rows"] == n
        for q, v in ((0.5, got[region]["p50_lag"]), (0.9, got[region]["p90_lag"])):
            below = sum(x < v for x in values) / n
            at_or_below = sum(x <= v for x in values) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_share_matrix_matches_long_shares(spark, tables):
    matrix = lineages.lineage_share_matrix(spark, tables)
    long = {(r["bucket"], r["lineage"]): r["share"] for r in lineages.lineage_share(spark, tables).collect()}
    labels = [c for c in matrix.columns if c != "bucket"]
    assert set(labels) == {k[1] for k in long}
    for row in matrix.collect():
        for label in labels:
            assert row[label] == pytest.approx(long.get((row["bucket"], label), 0.0))
    assert matrix.count() == len({k[0] for k in long})
