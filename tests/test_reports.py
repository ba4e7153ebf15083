"""Each report job equals its reference SQL on the small tables and on the
table copy with nulls, repeated rows and repeated keys."""

import pytest

from fixtures import assert_same
from genosurv.plans import derivation as d
from genosurv.plans import dumps as u
from genosurv.plans import extraction as x
from genosurv.plans import lineages as l
from genosurv.plans import mutations as m
from genosurv.plans import prevalence as p
from genosurv.plans import registries as r

CASES = {
    "region_prevalence": (p.region_prevalence, p.REGION_PREVALENCE_SQL),
    "region_prevalence_clipped": (p.region_prevalence_clipped, p.REGION_PREVALENCE_CLIPPED_SQL),
    "region_prevalence_own_lab": (p.region_prevalence_own_lab, p.REGION_PREVALENCE_OWN_LAB_SQL),
    "region_prevalence_daily": (p.region_prevalence_daily, p.REGION_PREVALENCE_DAILY_SQL),
    "region_prevalence_matrix": (p.region_prevalence_matrix, p.REGION_PREVALENCE_MATRIX_SQL),
    "sequencing_volume": (p.sequencing_volume, p.SEQUENCING_VOLUME_SQL),
    "region_volume_by_year": (p.region_volume_by_year, p.REGION_VOLUME_BY_YEAR_SQL),
    "own_lab_share": (p.own_lab_share, p.OWN_LAB_SHARE_SQL),
    "submission_lag_by_region_month": (p.submission_lag_by_region_month, p.SUBMISSION_LAG_BY_REGION_MONTH_SQL),
    "enrich_metadata": (d.enrich_metadata, d.ENRICH_METADATA_SQL),
    "lineage_labels": (d.lineage_labels, d.LINEAGE_LABELS_SQL),
    "filter_location": (d.filter_location_job, d.FILTER_LOCATION_SQL),
    "filter_lineage": (d.filter_lineage_job, d.FILTER_LINEAGE_SQL),
    "filter_time_range": (d.filter_time_range_job, d.FILTER_TIME_RANGE_SQL),
    "own_lab_sequences": (d.own_lab_sequences, d.OWN_LAB_SEQUENCES_SQL),
    "date_precision_report": (d.date_precision_report, d.DATE_PRECISION_REPORT_SQL),
    "unresolved_regions": (d.unresolved_regions, d.UNRESOLVED_REGIONS_SQL),
    "lineage_first_seen": (d.lineage_first_seen, d.LINEAGE_FIRST_SEEN_SQL),
    "lineage_share": (l.lineage_share, l.LINEAGE_SHARE_SQL),
    "lineage_share_period": (l.lineage_share_period, l.LINEAGE_SHARE_PERIOD_SQL),
    "lineage_share_by_region": (l.lineage_share_by_region, l.LINEAGE_SHARE_BY_REGION_SQL),
    "lineage_other_breakdown": (l.lineage_other_breakdown, l.LINEAGE_OTHER_BREAKDOWN_SQL),
    "lineage_relabelled_rows": (l.lineage_relabelled_rows, l.LINEAGE_RELABELLED_ROWS_SQL),
    "lineage_frequency": (l.lineage_frequency, l.LINEAGE_FREQUENCY_SQL),
    "lineage_cut_frequency": (l.lineage_cut_frequency, l.LINEAGE_CUT_FREQUENCY_SQL),
    "lineage_frequency_by_region": (l.lineage_frequency_by_region, l.LINEAGE_FREQUENCY_BY_REGION_SQL),
    "variant_frequency_by_month": (l.variant_frequency_by_month, l.VARIANT_FREQUENCY_BY_MONTH_SQL),
    "frequent_lineages": (l.frequent_lineages, l.FREQUENT_LINEAGES_SQL),
    "glob_sequence_counts": (l.glob_sequence_counts, l.GLOB_SEQUENCE_COUNTS_SQL),
    "mutation_tokens": (m.mutation_tokens, m.MUTATION_TOKENS_SQL),
    "spike_tokens": (m.spike_tokens, m.SPIKE_TOKENS_SQL),
    "gene_mutation_counts": (m.gene_mutation_counts, m.GENE_MUTATION_COUNTS_SQL),
    "spike_token_frequency": (m.spike_token_frequency, m.SPIKE_TOKEN_FREQUENCY_SQL),
    "spike_positions_ordered": (m.spike_positions_ordered, m.SPIKE_POSITIONS_ORDERED_SQL),
    "mutation_profile": (m.mutation_profile, m.MUTATION_PROFILE_SQL),
    "mutation_profile_by_lineage_cut": (m.mutation_profile_by_lineage_cut, m.MUTATION_PROFILE_BY_LINEAGE_CUT_SQL),
    "lineage_defining_mutations": (m.lineage_defining_mutations, m.LINEAGE_DEFINING_MUTATIONS_SQL),
    "mutation_profile_by_region": (m.mutation_profile_by_region, m.MUTATION_PROFILE_BY_REGION_SQL),
    "mutation_timeline": (m.mutation_timeline, m.MUTATION_TIMELINE_SQL),
    "mutation_timeline_lineage": (m.mutation_timeline_lineage, m.MUTATION_TIMELINE_LINEAGE_SQL),
    "mutation_timeline_by_region": (m.mutation_timeline_by_region, m.MUTATION_TIMELINE_BY_REGION_SQL),
    "latest_metadata_snapshot": (u.latest_metadata_snapshot, u.LATEST_METADATA_SNAPSHOT_SQL),
    "upsert_metadata_snapshot": (u.upsert_metadata_snapshot, u.UPSERT_METADATA_SNAPSHOT_SQL),
    "new_accessions_per_dump": (u.new_accessions_per_dump, u.NEW_ACCESSIONS_PER_DUMP_SQL),
    "lineage_reassignments": (u.lineage_reassignments, u.LINEAGE_REASSIGNMENTS_SQL),
    "reissued_metadata_changes": (u.reissued_metadata_changes, u.REISSUED_METADATA_CHANGES_SQL),
    "duplicate_accessions": (u.duplicate_accessions, u.DUPLICATE_ACCESSIONS_SQL),
    "late_submissions": (u.late_submissions, u.LATE_SUBMISSIONS_SQL),
    "region_prevalence_current": (u.region_prevalence_current, u.REGION_PREVALENCE_CURRENT_SQL),
    "ingest_metadata_dump": (x.ingest_metadata_dump, x.INGEST_METADATA_DUMP_SQL),
    "quarantine_bad_metadata_rows": (x.quarantine_bad_metadata_rows, x.QUARANTINE_BAD_METADATA_ROWS_SQL),
    "extract_metadata": (x.extract_metadata, x.EXTRACT_METADATA_SQL),
    "extract_enriched_metadata": (x.extract_enriched_metadata, x.EXTRACT_ENRICHED_METADATA_SQL),
    "metadata_quality_by_month": (x.metadata_quality_by_month, x.METADATA_QUALITY_BY_MONTH_SQL),
    "registry_cell_text": (r.registry_cell_text, r.REGISTRY_CELL_TEXT_SQL),
    "registry_whitespace": (r.registry_whitespace, r.REGISTRY_WHITESPACE_SQL),
    "repair_excel_dates": (r.repair_excel_dates, r.REPAIR_EXCEL_DATES_SQL),
    "harmonize_registry_gz": (r.harmonize_registry_gz, r.HARMONIZE_REGISTRY_GZ_SQL),
    "harmonize_registry_pcr_21_22": (r.harmonize_registry_pcr_21_22, r.HARMONIZE_REGISTRY_PCR_21_22_SQL),
    "harmonize_registry_pcr_22_23": (r.harmonize_registry_pcr_22_23, r.HARMONIZE_REGISTRY_PCR_22_23_SQL),
    "harmonize_registries": (r.harmonize_registries, r.HARMONIZE_REGISTRIES_SQL),
    "registry_date_repairs": (r.registry_date_repairs, r.REGISTRY_DATE_REPAIRS_SQL),
    "registry_samples_by_month": (r.registry_samples_by_month, r.REGISTRY_SAMPLES_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    job, reference = CASES[name]
    assert_same(job(spark, small), reference, small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    job, reference = CASES[name]
    assert_same(job(spark, odd), reference, odd)
