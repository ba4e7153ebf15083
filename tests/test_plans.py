"""Physical plans: reports stay in the JVM, push filters into the Parquet
scan and read only the columns they use."""

import pytest

from genosurv.plans import derivation, dumps, lineages, mutations, prevalence, registries

REPORTS = [
    prevalence.region_prevalence, prevalence.sequencing_volume, prevalence.submission_lag_by_region_month,
    derivation.enrich_metadata, derivation.lineage_labels, derivation.date_precision_report,
    lineages.lineage_share, lineages.lineage_frequency, lineages.lineage_frequency_by_region,
    mutations.mutation_profile, mutations.mutation_timeline, mutations.gene_mutation_counts,
    mutations.lineage_defining_mutations, dumps.latest_metadata_snapshot, dumps.reissued_metadata_changes,
    dumps.duplicate_accessions, registries.harmonize_registry_gz.__wrapped__
    if hasattr(registries.harmonize_registry_gz, "__wrapped__") else registries.registry_date_repairs,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_reports(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_filters_reach_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(derivation.filter_lineage_job(spark, small, globs=["BA.5", "BQ.1*"]))
        pushed = text[text.index("PushedFilters"):].split("ReadSchema")[0]
        assert "StringStartsWith(pango_lineage,BQ.1)" in pushed and "EqualTo(pango_lineage,BA.5)" in pushed
        text = plan_text(derivation.filter_location_job(spark, small, patterns=["Moscow"]))
        assert "StringContains(location,Moscow)" in text[text.index("PushedFilters"):]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_reports_read_only_their_columns(spark, small):
    text = plan_text(prevalence.sequencing_volume(spark, small))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "aa_substitutions" not in schema and "pango_lineage" not in schema
    assert "virus_name" in schema and "collection_date" in schema


def test_extraction_has_no_shuffle(spark, small):
    from genosurv.plans.common import SEQUENCES
    from genosurv.operators.filters import filter_metadata
    from genosurv.session import table
    from genosurv.sources.metadata import typed_metadata

    df = filter_metadata(typed_metadata(table(spark, small, SEQUENCES)), ["Moscow"], ["BA.5*"])
    assert "Exchange" not in plan_text(df)


def test_prevalence_has_one_shuffle(spark, small):
    text = plan_text(prevalence.region_prevalence(spark, small))
    assert text.count("Exchange hashpartitioning") == 1
