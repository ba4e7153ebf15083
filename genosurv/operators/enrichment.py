"""Derived surveillance columns appended to sequence rows.

All derivations are row-local Catalyst expressions, so enrichment adds no
shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.functions import dates, lineage, places

ENRICHED_COLUMNS = (
    "region", "own_lab", "collection_month", "collection_week",
    "lineage_cut", "lineage_group", "variant_name",
)


def with_place_and_time(df: DataFrame, marker: str = places.OWN_LAB_MARKER) -> DataFrame:
    """Append ``region``, ``own_lab``, ``collection_month`` and ``collection_week``."""
    return df.withColumns({
        "region": places.region_code(F.col("virus_name"), F.col("location")),
        "own_lab": places.own_lab_flag(F.col("virus_name"), marker),
        "collection_month": dates.collection_month(F.col("collection_date")),
        "collection_week": dates.collection_week(F.col("collection_date")),
    })


def with_lineage_labels(df: DataFrame, rules=lineage.LINEAGE_GROUP_RULES) -> DataFrame:
    """Append ``lineage_cut``, ``lineage_group`` and ``variant_name``."""
    return df.withColumns({
        "lineage_cut": lineage.lineage_cut(F.col("pango_lineage")),
        "lineage_group": lineage.lineage_group(F.col("pango_lineage"), rules),
        "variant_name": lineage.variant_name(F.col("variant")),
    })


def enrich(df: DataFrame, marker: str = places.OWN_LAB_MARKER) -> DataFrame:
    """Append all seven derived columns, in the order of ``ENRICHED_COLUMNS``."""
    return with_lineage_labels(with_place_and_time(df, marker))
