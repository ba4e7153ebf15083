"""Regional prevalence and sequencing-volume reports.

Each job reads the given tables and returns a DataFrame; the plan is a
Parquet scan of the few columns used, row-local derivations, one partial
aggregate, one shuffle on (region, bucket) and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.functions.dates import strict_date
from genosurv.operators.prevalence import region_prevalence as prevalence
from genosurv.plans import sql
from genosurv.plans.common import enriched_sequences
from genosurv.session import run_dir
from genosurv.sources.sinks import write_parquet


def _keyed():
    return F.col("region").isNotNull() & F.col("collection_month").isNotNull()


def _present(grouped, condition, *aggs) -> DataFrame:
    """Aggregate only groups with a row meeting ``condition``.

    Used where the condition is on derived group keys: a filter before the
    aggregate would make Catalyst derive the keys twice (once in the filter,
    once in the projection), while this count runs on the derived values.
    """
    return grouped.agg(F.count(F.when(condition, F.lit(1))).alias("_rows"), *aggs) \
        .filter(F.col("_rows") > 0).drop("_rows")


def region_prevalence(spark: SparkSession, tables: str, globs: Sequence[str] = ("XBB", "XBB.*"),
                      step: str = "week") -> DataFrame:
    """Weekly share of each region's sequences that belong to the chosen lineages."""
    return prevalence(enriched_sequences(spark, tables), globs, step)


def region_prevalence_clipped(spark: SparkSession, tables: str,
                              globs: Sequence[str] = ("XBB", "XBB.*"), step: str = "week") -> DataFrame:
    """Weekly regional prevalence from the first week the lineages reach a
    rounded share above zero anywhere."""
    return prevalence(enriched_sequences(spark, tables), globs, step, clip=True)


def region_prevalence_own_lab(spark: SparkSession, tables: str,
                              globs: Sequence[str] = ("BA.5*", "BQ.1*"), step: str = "month",
                              start: str = "2022-01", end: str = "2022-12") -> DataFrame:
    """Monthly regional prevalence in 2022 among the institute's own sequences."""
    return prevalence(enriched_sequences(spark, tables), globs, step, start, end, own_lab_only=True)


def region_prevalence_daily(spark: SparkSession, tables: str, globs: Sequence[str] = ("BA.2*",),
                            step: str = "day", start: str = "2022-01", end: str = "2022-03-31") -> DataFrame:
    """Regional prevalence by raw collection-date text; partial dates are their own buckets."""
    return prevalence(enriched_sequences(spark, tables), globs, step, start, end)


def region_prevalence_matrix(spark: SparkSession, tables: str,
                             globs: Sequence[str] = ("BA.5*", "BQ.1*"), year: str = "2022",
                             output: str | None = None) -> DataFrame:
    """Region x month matrix of whole-percent prevalence for one year, absent
    cells as 0, written as a Parquet table for reporting.

    The months are known in advance, so the pivot is a single conditional
    aggregate per region: one shuffle, partial aggregation absorbing hot
    regions, and a fixed schema.
    """
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    cells = prevalence(enriched_sequences(spark, tables), globs, "month", months[0], months[-1])
    matrix = cells.groupBy("region").agg(*[
        F.coalesce(F.max(F.when(F.col("bucket") == m, F.col("pct"))), F.lit(0)).alias("m" + m.replace("-", "_"))
        for m in months
    ])
    path = output or run_dir(spark, "region_prevalence_matrix")
    return spark.read.parquet(write_parquet(matrix, path))


def sequencing_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences and own-lab sequences per region and collection month."""
    return _present(
        enriched_sequences(spark, tables).groupBy("region", "collection_month"), _keyed(),
        F.count("accession_id").alias("sequences"),
        F.count(F.when(F.col("own_lab"), F.col("accession_id"))).alias("own_lab_sequences"),
    )


def region_volume_by_year(spark: SparkSession, tables: str,
                          years: Sequence[str] = ("2020", "2021", "2022", "2023")) -> DataFrame:
    """Region x collection-year matrix of sequence counts, 0 where none."""
    year = F.substring("collection_month", 1, 4)
    return _present(enriched_sequences(spark, tables).groupBy("region"), _keyed(), *[
        F.count(F.when(year == y, F.lit(1))).alias(y) for y in years
    ])


def own_lab_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each region's monthly sequences produced by the own laboratory."""
    counts = _present(enriched_sequences(spark, tables).groupBy("region", "collection_month"), _keyed(),
                      F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("own_lab"), F.lit(1))).alias("own_lab"))
    return counts.withColumn("share", F.col("own_lab") / F.col("total"))


def _lags(spark: SparkSession, tables: str) -> DataFrame:
    df = enriched_sequences(spark, tables)
    c, s = strict_date(F.col("collection_date")), strict_date(F.col("submission_date"))
    return (
        df.filter(c.isNotNull() & s.isNotNull() & F.col("region").isNotNull())
        .select("region", "collection_month", F.datediff(s, c).alias("lag"))
    )


def submission_lag_by_region_month(spark: SparkSession, tables: str, late_days: int = 90) -> DataFrame:
    """Collection-to-submission delay per region and collection month.

    The median is the exact lower median (smallest lag with at least half
    the rows at or below it). Its aggregation buffer is a histogram of lag
    values, bounded by the number of distinct day counts rather than by the
    rows of a hot region.
    """
    return (
        _lags(spark, tables).groupBy("region", "collection_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
            F.max("lag").cast("int").alias("max_lag"),
            (F.count(F.when(F.col("lag") > late_days, F.lit(1))) / F.count(F.lit(1))).alias("late_share"),
        )
    )


def approx_submission_lag_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of submission delay per region
    (rank error about ``1 / accuracy``), from a mergeable sketch."""
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (
        _lags(spark, tables).groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("region", "rows", F.col("_q")[0].cast("int").alias("p50_lag"),
                F.col("_q")[1].cast("int").alias("p90_lag"))
    )


def _prevalence_sql(source: str, globs, bucket: str, where: str = "TRUE") -> str:
    return f"""WITH e AS ({source})
SELECT region, {bucket} AS bucket,
  CAST(count(accession_id) AS BIGINT) AS volume,
  CAST(count(CASE WHEN {sql.globs_sql('pango_lineage', globs)} THEN accession_id END) AS BIGINT) AS count,
  {sql.percent_sql("count(CASE WHEN " + sql.globs_sql('pango_lineage', globs) + " THEN accession_id END)", "count(accession_id)")} AS pct
FROM e WHERE region IS NOT NULL AND {bucket} IS NOT NULL AND {where}
GROUP BY region, {bucket}"""


REGION_PREVALENCE_SQL = _prevalence_sql(sql.SEQUENCES_ENRICHED, ["XBB", "XBB.*"], "collection_week")

REGION_PREVALENCE_CLIPPED_SQL = f"""WITH cells AS ({REGION_PREVALENCE_SQL})
SELECT * FROM cells WHERE bucket >= (SELECT min(bucket) FROM cells WHERE pct > 0)"""

REGION_PREVALENCE_OWN_LAB_SQL = _prevalence_sql(
    sql.SEQUENCES_ENRICHED, ["BA.5*", "BQ.1*"], "collection_month",
    "collection_month BETWEEN '2022-01' AND '2022-12' AND own_lab")

REGION_PREVALENCE_DAILY_SQL = _prevalence_sql(
    sql.SEQUENCES_ENRICHED, ["BA.2*"], "collection_date",
    "collection_date >= '2022-01' AND collection_date <= '2022-03-31'")

REGION_PREVALENCE_MATRIX_SQL = f"""WITH cells AS ({_prevalence_sql(
    sql.SEQUENCES_ENRICHED, ["BA.5*", "BQ.1*"], "collection_month",
    "collection_month BETWEEN '2022-01' AND '2022-12'")})
SELECT region, """ + ", ".join(
    f"CAST(coalesce(max(CASE WHEN bucket = '2022-{m:02d}' THEN pct END), 0) AS INTEGER) AS m2022_{m:02d}"
    for m in range(1, 13)) + " FROM cells GROUP BY region"

SEQUENCING_VOLUME_SQL = f"""WITH e AS ({sql.SEQUENCES_ENRICHED})
SELECT region, collection_month, CAST(count(accession_id) AS BIGINT) AS sequences,
  CAST(count(CASE WHEN own_lab THEN accession_id END) AS BIGINT) AS own_lab_sequences
FROM e WHERE region IS NOT NULL AND collection_month IS NOT NULL GROUP BY 1, 2"""

REGION_VOLUME_BY_YEAR_SQL = f"""WITH e AS ({sql.SEQUENCES_ENRICHED})
SELECT region, """ + ", ".join(
    f"CAST(count(CASE WHEN substr(collection_month, 1, 4) = '{y}' THEN 1 END) AS BIGINT) AS \"{y}\""
    for y in ("2020", "2021", "2022", "2023")) + """
FROM e WHERE region IS NOT NULL AND collection_month IS NOT NULL GROUP BY region"""

OWN_LAB_SHARE_SQL = f"""WITH e AS ({sql.SEQUENCES_ENRICHED})
SELECT region, collection_month, CAST(count(*) AS BIGINT) AS total,
  CAST(count(CASE WHEN own_lab THEN 1 END) AS BIGINT) AS own_lab,
  count(CASE WHEN own_lab THEN 1 END) / count(*) AS share
FROM e WHERE region IS NOT NULL AND collection_month IS NOT NULL GROUP BY 1, 2"""

SUBMISSION_LAG_BY_REGION_MONTH_SQL = f"""WITH e AS ({sql.SEQUENCES_ENRICHED}),
l AS (SELECT region, collection_month,
        CAST(datediff('day', {sql.DAY_SQL('collection_date')}, {sql.DAY_SQL('submission_date')}) AS INTEGER) AS lag
      FROM e WHERE region IS NOT NULL AND {sql.DAY_SQL('collection_date')} IS NOT NULL
        AND {sql.DAY_SQL('submission_date')} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY region, collection_month ORDER BY lag) AS k,
        count(*) OVER (PARTITION BY region, collection_month) AS n FROM l)
SELECT region, collection_month, CAST(max(n) AS BIGINT) AS rows,
  CAST(min(CASE WHEN 2 * k >= n THEN lag END) AS INTEGER) AS median_lag,
  CAST(max(lag) AS INTEGER) AS max_lag,
  count(CASE WHEN lag > 90 THEN 1 END) / count(*) AS late_share
FROM r GROUP BY region, collection_month"""
