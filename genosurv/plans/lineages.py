"""Lineage mix, frequency tables and lumping reports.

Every job reduces the rows to per-group counts with one partial aggregate;
cutoffs, lumping, shares and running sums are computed on those counts.
The set of kept lineage groups has at most ``1 / cutoff`` members, so it
is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.functions import lineage
from genosurv.operators.filters import require_globs
from genosurv.operators.frequency import (
    frequency_table, frequent_values, grouped_frequency_table,
)
from genosurv.operators.growth import lineage_growth as growth
from genosurv.operators.prevalence import (
    lineage_counts, lineage_share as share, lineage_share_from_counts, other_breakdown, pivot_time_lineage,
    relabel_lineages,
)
from genosurv.plans import sql
from genosurv.plans.common import enriched_sequences, sequences
from genosurv.plans.dumps import latest_metadata_snapshot
from genosurv.operators.enrichment import with_lineage_labels
from genosurv.session import run_dir
from genosurv.sources.metadata import clean_metadata
from genosurv.sources.sinks import read_delimited, write_csv


def lineage_growth(spark: SparkSession, tables: str, weeks: int = 12) -> DataFrame:
    """Which lineage groups gain ground in the current snapshot's latest weeks."""
    return growth(with_lineage_labels(clean_metadata(latest_metadata_snapshot(spark, tables))), weeks)


def lineage_share(spark: SparkSession, tables: str, cutoff: float = 0.01, step: str = "week") -> DataFrame:
    """Weekly share of each lineage group, rare groups lumped as 'Другое'."""
    return share(enriched_sequences(spark, tables), cutoff, step)


def lineage_share_period(spark: SparkSession, tables: str, cutoff: float = 0.05, step: str = "month",
                         start: str = "2022-01", end: str = "2022-12") -> DataFrame:
    """Monthly lineage-group mix over one period, the cutoff taken over that period."""
    return share(enriched_sequences(spark, tables), cutoff, step, start, end)


def lineage_share_by_region(spark: SparkSession, tables: str, cutoff: float = 0.01,
                            step: str = "month") -> DataFrame:
    """Monthly lineage-group mix within each region; the cutoff is global."""
    counts = lineage_counts(enriched_sequences(spark, tables), step, by=("region",))
    out = lineage_share_from_counts(counts, cutoff, by=("region",))
    return out.withColumnRenamed("bucket", "collection_month")


def lineage_share_matrix(spark: SparkSession, tables: str, cutoff: float = 0.01, step: str = "week") -> DataFrame:
    """Week x lineage-label matrix of shares, absent cells 0, for reporting.

    Column names are the kept lineage labels plus 'Другое'. The labels are
    read on the driver, which is safe because there are at most
    ``1 / cutoff + 1`` of them.
    """
    shares = share(enriched_sequences(spark, tables), cutoff, step)
    labels = sorted(r["lineage"] for r in shares.select("lineage").distinct().collect())
    return pivot_time_lineage(shares, labels)


def lineage_other_breakdown(spark: SparkSession, tables: str, cutoff: float = 0.01) -> DataFrame:
    """Original lineage groups lumped into 'Другое', largest first."""
    lumped = other_breakdown(enriched_sequences(spark, tables), cutoff)
    order = Window.orderBy(F.desc("count"), F.asc("lineage_group"))
    return lumped.withColumn("rank", F.row_number().over(order))


def lineage_relabelled_rows(spark: SparkSession, tables: str, cutoff: float = 0.01,
                            output: str | None = None) -> DataFrame:
    """Every sequence with its lineage group and lumped chart label, written
    as comma-separated files with a header and read back."""
    df = relabel_lineages(enriched_sequences(spark, tables), cutoff).select(
        "accession_id", "collection_week", "lineage_group", "lineage_prepared")
    path = output or run_dir(spark, "lineage_relabelled_rows")
    return read_delimited(spark, write_csv(df, path), df.schema, sep=",")


def lineage_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency table of lineage groups over all sequences."""
    return frequency_table(with_lineage_labels(sequences(spark, tables)), "lineage_group")


def lineage_cut_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency table of shortened lineage names over all sequences."""
    return frequency_table(with_lineage_labels(sequences(spark, tables)), "lineage_cut")


def lineage_frequency_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency table of lineage groups within each region."""
    return grouped_frequency_table(enriched_sequences(spark, tables), "lineage_group", ["region"])


def variant_frequency_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency table of short variant names within each collection month."""
    return grouped_frequency_table(enriched_sequences(spark, tables), "variant_name", ["collection_month"])


def frequent_lineages(spark: SparkSession, tables: str, cutoff: float = 0.02) -> DataFrame:
    """Raw lineage names making up at least ``cutoff`` of all sequences."""
    return frequent_values(sequences(spark, tables), "pango_lineage", cutoff)


def glob_sequence_counts(spark: SparkSession, tables: str,
                         globs: Sequence[str] = ("BA.1*", "BA.5*", "BA.*", "XBB*", "Z*")) -> DataFrame:
    """Sequences matching each glob, a sequence counting under every glob it
    matches. One global aggregate with one conditional count per glob."""
    globs = require_globs(globs)
    c = F.col("pango_lineage")
    counts = sequences(spark, tables).agg(*[
        F.count(F.when(lineage.matches_any(c, [g]), F.lit(1))).alias(f"g{i}") for i, g in enumerate(globs)
    ])
    pairs = F.array(*[F.struct(F.lit(g).alias("pattern"), F.col(f"g{i}").alias("sequences"))
                      for i, g in enumerate(globs)])
    return counts.select(F.inline(pairs))


_E = sql.SEQUENCES_ENRICHED
_Q = "'Другое'"


def _share_sql(where: str, cutoff: float, bucket: str, by: str = "") -> str:
    by_comma = by + ", " if by else ""
    by_filter = f" AND {by} IS NOT NULL" if by else ""
    return f"""WITH e AS (SELECT * FROM ({_E}) WHERE {where}),
n AS (SELECT count(*) AS n FROM e),
kept AS (SELECT lineage_group FROM e, n WHERE lineage_group IS NOT NULL
         GROUP BY lineage_group, n.n HAVING count(*) / n.n >= {cutoff}),
l AS (SELECT e.*, CASE WHEN k.lineage_group IS NOT NULL THEN e.lineage_group ELSE {_Q} END AS label
      FROM e LEFT JOIN kept k ON e.lineage_group = k.lineage_group),
c AS (SELECT {by_comma}{bucket} AS bucket, label AS lineage, count(*) AS count FROM l
      WHERE {bucket} IS NOT NULL{by_filter} GROUP BY ALL)
SELECT {by_comma}bucket, lineage, CAST(count AS BIGINT) AS count,
  count / sum(count) OVER (PARTITION BY {by_comma}bucket) AS share FROM c"""


LINEAGE_SHARE_SQL = _share_sql("TRUE", 0.01, "collection_week")

LINEAGE_SHARE_PERIOD_SQL = _share_sql(
    "collection_month >= '2022-01' AND collection_month <= '2022-12'", 0.05, "collection_month")

LINEAGE_SHARE_BY_REGION_SQL = (
    "SELECT region, bucket AS collection_month, lineage, count, share FROM ("
    + _share_sql("TRUE", 0.01, "collection_month", "region") + ")")

LINEAGE_OTHER_BREAKDOWN_SQL = f"""WITH e AS ({_E}), n AS (SELECT count(*) AS n FROM e),
g AS (SELECT lineage_group, count(*) AS count FROM e GROUP BY 1)
SELECT lineage_group, CAST(count AS BIGINT) AS count,
  CAST(row_number() OVER (ORDER BY count DESC, lineage_group) AS INTEGER) AS rank
FROM g, n WHERE lineage_group IS NOT NULL AND count / n.n < 0.01"""

LINEAGE_RELABELLED_ROWS_SQL = f"""WITH e AS ({_E}), n AS (SELECT count(*) AS n FROM e),
kept AS (SELECT lineage_group FROM e, n WHERE lineage_group IS NOT NULL
         GROUP BY lineage_group, n.n HAVING count(*) / n.n >= 0.01)
SELECT e.accession_id, e.collection_week, e.lineage_group,
  CASE WHEN k.lineage_group IS NOT NULL THEN e.lineage_group ELSE {_Q} END AS lineage_prepared
FROM e LEFT JOIN kept k ON e.lineage_group = k.lineage_group"""


def _frequency_sql(column: str) -> str:
    return f"""WITH e AS ({_E}), c AS (SELECT {column} AS value, count(*) AS count FROM e GROUP BY 1),
t AS (SELECT sum(count) AS total FROM c)
SELECT value, CAST(count AS BIGINT) AS count, CAST(total AS BIGINT) AS total, count / total AS frequency,
  sum(count) OVER (ORDER BY count DESC, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total
    AS cum_frequency,
  CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c, t WHERE value IS NOT NULL"""


LINEAGE_FREQUENCY_SQL = _frequency_sql("lineage_group")
LINEAGE_CUT_FREQUENCY_SQL = _frequency_sql("lineage_cut")


def _grouped_frequency_sql(column: str, by: str) -> str:
    return f"""WITH e AS ({_E}),
c AS (SELECT {by}, {column} AS value, count(*) AS count FROM e WHERE {by} IS NOT NULL GROUP BY 1, 2),
t AS (SELECT {by}, sum(count) AS total, count(value) AS values FROM c GROUP BY 1),
v AS (SELECT c.*, t.total FROM c JOIN t USING ({by}) WHERE c.value IS NOT NULL OR t.values = 0)
SELECT {by}, value, CAST(total AS BIGINT) AS total,
  CAST(CASE WHEN value IS NOT NULL THEN count END AS BIGINT) AS count,
  CASE WHEN value IS NOT NULL THEN count / total END AS frequency,
  CASE WHEN value IS NOT NULL THEN sum(count) OVER (PARTITION BY {by} ORDER BY count DESC, value
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total END AS cum_frequency
FROM v"""


LINEAGE_FREQUENCY_BY_REGION_SQL = _grouped_frequency_sql("lineage_group", "region")
VARIANT_FREQUENCY_BY_MONTH_SQL = _grouped_frequency_sql("variant_name", "collection_month")

FREQUENT_LINEAGES_SQL = f"""WITH e AS ({sql.SEQUENCES_CLEAN}), n AS (SELECT count(*) AS n FROM e)
SELECT pango_lineage, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS frequency
FROM e, n WHERE pango_lineage IS NOT NULL GROUP BY pango_lineage HAVING count(*) / max(n.n) >= 0.02"""

GLOB_SEQUENCE_COUNTS_SQL = f"""WITH e AS ({sql.SEQUENCES_CLEAN}),
g(pattern) AS (VALUES ('BA.1*'), ('BA.5*'), ('BA.*'), ('XBB*'), ('Z*'))
SELECT g.pattern, CAST(count(e.accession_id) AS BIGINT) AS sequences
FROM g LEFT JOIN e ON e.pango_lineage GLOB g.pattern GROUP BY g.pattern"""
