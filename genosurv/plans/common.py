"""Shared inputs of the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genosurv.operators.enrichment import enrich
from genosurv.session import table
from genosurv.sources.metadata import clean_metadata

SEQUENCES = "seq_metadata"
UPDATES = "seq_metadata_updates"
REGISTRIES = ("registry_gz", "registry_pcr_21_22", "registry_pcr_22_23")


def sequences(spark: SparkSession, tables: str, name: str = SEQUENCES) -> DataFrame:
    """All dump rows with missing tokens NULL (nothing typed, nothing dropped)."""
    return clean_metadata(table(spark, tables, name))


def enriched_sequences(spark: SparkSession, tables: str, name: str = SEQUENCES) -> DataFrame:
    """All dump rows with the seven derived surveillance columns."""
    return enrich(sequences(spark, tables, name))
