"""Per-row derivations and selections over the sequence dump.

These jobs are narrow transformations: a scan of the needed columns, row
expressions and filters, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.functions.dates import date_precision
from genosurv.functions.places import location_country
from genosurv.operators.enrichment import with_lineage_labels, with_place_and_time
from genosurv.operators.filters import filter_lineage, filter_location, filter_own_lab, filter_time_range
from genosurv.plans import sql
from genosurv.plans.common import SEQUENCES, enriched_sequences, sequences
from genosurv.session import table
from genosurv.sources.metadata import clean_metadata


def enrich_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Region code, own-lab flag, collection month and ISO week of every row."""
    return with_place_and_time(sequences(spark, tables)).select(
        "accession_id", "region", "own_lab", "collection_month", "collection_week")


def lineage_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Shortened lineage, lineage group and short variant name of every row."""
    return with_lineage_labels(sequences(spark, tables)).select(
        "accession_id", "lineage_cut", "lineage_group", "variant_name")


def filter_location_job(spark: SparkSession, tables: str,
                        patterns: Sequence[str] = ("Crimea", "Moscow")) -> DataFrame:
    """Sequences whose location contains any of the place names."""
    raw = table(spark, tables, SEQUENCES)
    return clean_metadata(filter_location(raw, patterns)).select("accession_id", "virus_name", "location")


def filter_lineage_job(spark: SparkSession, tables: str,
                       globs: Sequence[str] = ("BA.1", "BA.1.*", "AY.?2*", "XBB.1.[59]*")) -> DataFrame:
    """Sequences whose whole lineage matches any of the globs."""
    raw = table(spark, tables, SEQUENCES)
    return clean_metadata(filter_lineage(raw, globs)).select("accession_id", "pango_lineage")


def filter_time_range_job(spark: SparkSession, tables: str, step: str = "week",
                          start: str | None = "2022-W10", end: str | None = "2022-W20") -> DataFrame:
    """Sequences whose collection week lies between the bounds, compared as text."""
    df = filter_time_range(with_place_and_time(sequences(spark, tables)), step, start, end)
    return df.select("accession_id", "collection_week")


def own_lab_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences produced by the institute's own laboratory."""
    df = filter_own_lab(with_place_and_time(sequences(spark, tables)))
    return df.select("accession_id", "virus_name", "region", "collection_month")


def date_precision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per region and collection-date precision (day, month, year, invalid, missing)."""
    df = with_place_and_time(sequences(spark, tables))
    return df.groupBy("region", date_precision(F.col("collection_date")).alias("precision")).agg(
        F.count(F.lit(1)).alias("rows"))


def unresolved_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences with no derivable region, per country named in the location."""
    df = with_place_and_time(sequences(spark, tables)).filter(F.col("region").isNull())
    return df.groupBy(location_country(F.col("location")).alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("own_lab"), F.lit(1))).alias("own_lab_rows"),
    )


def lineage_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First ISO week and row count of each lineage group in each region."""
    keyed = F.col("region").isNotNull() & F.col("lineage_group").isNotNull()
    counts = enriched_sequences(spark, tables).groupBy("region", "lineage_group").agg(
        F.min("collection_week").alias("first_week"), F.count("collection_week").alias("sequences"),
        F.count(F.when(keyed, F.col("collection_week"))).alias("_rows"))
    return counts.filter(F.col("_rows") > 0).drop("_rows")


_E = sql.SEQUENCES_ENRICHED

ENRICH_METADATA_SQL = f"SELECT accession_id, region, own_lab, collection_month, collection_week FROM ({_E})"

LINEAGE_LABELS_SQL = f"SELECT accession_id, lineage_cut, lineage_group, variant_name FROM ({_E})"

FILTER_LOCATION_SQL = f"""SELECT accession_id, virus_name, location FROM ({sql.SEQUENCES_CLEAN})
WHERE contains(location, 'Crimea') OR contains(location, 'Moscow')"""

FILTER_LINEAGE_SQL = f"""SELECT accession_id, pango_lineage FROM ({sql.SEQUENCES_CLEAN})
WHERE {sql.globs_sql('pango_lineage', ['BA.1', 'BA.1.*', 'AY.?2*', 'XBB.1.[59]*'])}"""

FILTER_TIME_RANGE_SQL = f"""SELECT accession_id, collection_week FROM ({_E})
WHERE collection_week >= '2022-W10' AND collection_week <= '2022-W20'"""

OWN_LAB_SEQUENCES_SQL = f"SELECT accession_id, virus_name, region, collection_month FROM ({_E}) WHERE own_lab"

DATE_PRECISION_REPORT_SQL = f"""SELECT region, CASE
    WHEN collection_date IS NULL THEN 'missing'
    WHEN {sql.DAY_SQL('collection_date')} IS NOT NULL THEN 'day'
    WHEN regexp_full_match(collection_date, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'month'
    WHEN regexp_full_match(collection_date, '[0-9]{{4}}') THEN 'year'
    ELSE 'invalid' END AS precision, CAST(count(*) AS BIGINT) AS rows
FROM ({_E}) GROUP BY 1, 2"""

UNRESOLVED_REGIONS_SQL = f"""SELECT CASE WHEN len(string_split(location, '/')) >= 3
    THEN trim(string_split(location, '/')[2]) END AS country,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN own_lab THEN 1 END) AS BIGINT) AS own_lab_rows
FROM ({_E}) WHERE region IS NULL GROUP BY 1"""

LINEAGE_FIRST_SEEN_SQL = f"""SELECT region, lineage_group, min(collection_week) AS first_week,
  CAST(count(*) AS BIGINT) AS sequences
FROM ({_E}) WHERE region IS NOT NULL AND lineage_group IS NOT NULL AND collection_week IS NOT NULL
GROUP BY 1, 2"""
