"""Typed ingestion, quarantine and extraction of the metadata dump.

Ingestion and extraction are single-stage jobs: scan, validate, cast,
filter and write, with no shuffle. Row counts are gathered with
``DataFrame.observe`` during the write instead of extra passes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genosurv.operators.enrichment import ENRICHED_COLUMNS, enrich
from genosurv.operators.filters import filter_metadata
from genosurv.plans import sql
from genosurv.plans.common import SEQUENCES
from genosurv.session import run_dir, table
from genosurv.sources.metadata import (
    METADATA_COLUMNS, TYPED_COLUMNS, ingest_metadata, quarantined_metadata, scan_raw_metadata, typed_metadata,
)
from genosurv.sources.sinks import read_delimited, write_parquet, write_tsv

log = logging.getLogger(__name__)


def ingest_metadata_dump(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Type the dump, set aside untypable rows and write both tables.

    ``output`` receives ``typed/`` and ``quarantine/``; a rerun publishes
    new versions of both. Returns the typed table as written.
    """
    out = output or run_dir(spark, "ingest_metadata_dump")
    counts = ingest_metadata(table(spark, tables, SEQUENCES), f"{out}/typed", f"{out}/quarantine")
    log.info("metadata ingest: %(read)d rows read, %(kept)d kept, %(quarantined)d quarantined", counts)
    return spark.read.parquet(counts["typed"])


def ingest_raw_dumps(spark: SparkSession, paths: Sequence[str], output: str | None = None) -> DataFrame:
    """Ingest text dumps, plain or archived and with differing headers, into one typed table.

    Works as ``ingest_metadata_dump``; unknown columns stay as text.
    """
    out = output or run_dir(spark, "ingest_raw_dumps")
    counts = ingest_metadata(scan_raw_metadata(spark, paths), f"{out}/typed", f"{out}/quarantine")
    log.info("raw dumps: %(read)d rows read, %(kept)d kept, %(quarantined)d quarantined", counts)
    return spark.read.parquet(counts["typed"])


def quarantine_bad_metadata_rows(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Dump rows that cannot be typed, with the first failing column and its text."""
    out = output or run_dir(spark, "quarantine_bad_metadata_rows")
    return spark.read.parquet(write_parquet(quarantined_metadata(table(spark, tables, SEQUENCES)), out))


def extract(spark: SparkSession, raw: DataFrame, output: str, locations: Sequence[str] = (),
            globs: Sequence[str] = (), enriched: bool = False, compression: str | None = None) -> DataFrame:
    """Typed rows matching the places and lineages, optionally enriched,
    written as tab-separated files with a header and read back.

    The place and lineage filters run on the raw scan, where Spark pushes
    them into the Parquet reader; typing and enrichment are row-local, so
    their order with the filter does not change the result. Rows read (a
    count from the scan) and rows kept (observed during the write) are
    logged.
    """
    kept = Observation("rows_kept")
    rows = typed_metadata(filter_metadata(raw, locations, globs))
    if enriched:
        rows = enrich(rows)
    columns = list(METADATA_COLUMNS) + (list(ENRICHED_COLUMNS) if enriched else [])
    rows = rows.select(*columns).observe(kept, F.count(F.lit(1)).alias("rows"))
    schema: StructType = rows.schema
    version = write_tsv(rows, output, compression)
    log.info("metadata extract: %d rows read, %d kept", raw.count(), kept.get["rows"])
    return read_delimited(spark, version, schema)


def extract_metadata(spark: SparkSession, tables: str, locations: Sequence[str] = ("Moscow", "Saint Petersburg"),
                     globs: Sequence[str] = ("BA.5*", "BQ.1*"), compression: str | None = "gzip",
                     output: str | None = None) -> DataFrame:
    """Dump rows for the chosen places and lineages, written as TSV."""
    out = output or run_dir(spark, "extract_metadata")
    return extract(spark, table(spark, tables, SEQUENCES), out, locations, globs, False, compression)


def extract_enriched_metadata(spark: SparkSession, tables: str, locations: Sequence[str] = ("Russia",),
                              output: str | None = None) -> DataFrame:
    """Russian dump rows with the seven derived columns, written as TSV."""
    out = output or run_dir(spark, "extract_enriched_metadata")
    return extract(spark, table(spark, tables, SEQUENCES), out, locations, (), True)


def metadata_quality_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Completeness, coverage flags, mean length and mean N content per collection month."""
    df = enrich(typed_metadata(table(spark, tables, SEQUENCES))).filter(F.col("collection_month").isNotNull())
    return df.groupBy("collection_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_complete"), F.lit(1))).alias("complete"),
        F.count(F.when(F.col("is_high_coverage"), F.lit(1))).alias("high_coverage"),
        F.count(F.when(F.col("is_low_coverage"), F.lit(1))).alias("low_coverage"),
        F.avg("sequence_length").alias("mean_length"),
        F.avg(F.col("n_content").cast("double")).alias("mean_n_content"),
    )


_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _rule_sql(name: str, kind: str) -> str:
    if kind == "bigint":
        return f"regexp_full_match({name}, '[0-9]+')"
    if kind == "boolean":
        return f"{name} IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')"
    return f"regexp_full_match({name}, '{_DECIMAL}')"


def _cast_sql(name: str, kind: str) -> str:
    if kind == "boolean":
        return f"lower({name}) = 'true' AS {name}"
    return f"CAST({name} AS {'BIGINT' if kind == 'bigint' else 'FLOAT'}) AS {name}"


_BAD = "CASE " + " ".join(
    f"WHEN {n} IS NOT NULL AND NOT {_rule_sql(n, k)} THEN '{n}'" for n, k in TYPED_COLUMNS) + " END"
_TYPED_NAMES = {n for n, _ in TYPED_COLUMNS}
_TYPED_SELECT = ", ".join(
    _cast_sql(c, dict(TYPED_COLUMNS)[c]) if c in _TYPED_NAMES else c for c in METADATA_COLUMNS)



def typed_metadata_sql(table: str) -> str:
    """Typed rows of a raw dump table, quarantined rows left out."""
    return f"""SELECT {_TYPED_SELECT} FROM (SELECT *, {_BAD} AS bad_column FROM ({sql.clean_select(table)}))
WHERE bad_column IS NULL"""


TYPED_METADATA_SQL = typed_metadata_sql("seq_metadata")

INGEST_METADATA_DUMP_SQL = TYPED_METADATA_SQL

QUARANTINE_BAD_METADATA_ROWS_SQL = f"""SELECT accession_id, source_file, bad_column, CASE """ + " ".join(
    f"WHEN bad_column = '{n}' THEN {n}" for n, _ in TYPED_COLUMNS) + f""" END AS bad_value
FROM (SELECT *, {_BAD} AS bad_column FROM ({sql.SEQUENCES_CLEAN})) WHERE bad_column IS NOT NULL"""

EXTRACT_METADATA_SQL = f"""SELECT * FROM ({TYPED_METADATA_SQL})
WHERE (contains(location, 'Moscow') OR contains(location, 'Saint Petersburg'))
  AND {sql.globs_sql('pango_lineage', ['BA.5*', 'BQ.1*'])}"""

EXTRACT_ENRICHED_METADATA_SQL = f"""SELECT * FROM ({sql.enriched_select(TYPED_METADATA_SQL)})
WHERE contains(location, 'Russia')"""

METADATA_QUALITY_BY_MONTH_SQL = f"""SELECT collection_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN is_complete THEN 1 END) AS BIGINT) AS complete,
  CAST(count(CASE WHEN is_high_coverage THEN 1 END) AS BIGINT) AS high_coverage,
  CAST(count(CASE WHEN is_low_coverage THEN 1 END) AS BIGINT) AS low_coverage,
  avg(sequence_length) AS mean_length, avg(CAST(n_content AS DOUBLE)) AS mean_n_content
FROM ({sql.enriched_select(TYPED_METADATA_SQL)}) WHERE collection_month IS NOT NULL GROUP BY 1"""
