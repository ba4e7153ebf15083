"""Early signals of the current snapshot: nowcasts, alarms, and a balanced choice of sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.operators import alarms, nowcast
from genosurv.operators.dumps import versions_as_of
from genosurv.operators.enrichment import enrich, with_place_and_time
from genosurv.plans import extraction, sql
from genosurv.plans.dumps import LATEST_METADATA_SNAPSHOT_SQL, all_dumps, latest_metadata_snapshot
from genosurv.session import run_dir, stored
from genosurv.sources.metadata import clean_metadata, typed_metadata
from genosurv.sources.sinks import write_parquet


def nowcasts(spark: SparkSession, tables: str) -> DataFrame:
    """Store the estimates that each dump would have given, in one pass over all dumps."""
    return stored(nowcast.nowcast(with_place_and_time(clean_metadata(versions_as_of(all_dumps(spark, tables))))), "nowcasts")


def sequencing_nowcast(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """How many sequences each region's weeks will reach once late submissions arrive.

    The errors of the estimates as of earlier dumps are written to ``output``.
    """
    every = nowcasts(spark, tables)
    write_parquet(nowcast.nowcast_errors(every), output or run_dir(spark, "nowcast_errors"))
    newest = F.broadcast(every.agg(F.max("as_of").alias("newest")))
    return every.crossJoin(newest).filter("as_of = newest").select("region", "collection_week", "sequences", "expected")


def sequencing_nowcast_errors(spark: SparkSession, tables: str) -> DataFrame:
    """How far the estimates as of each earlier dump were off, beside the plain counts of that time."""
    return nowcast.nowcast_errors(nowcasts(spark, tables))


def lineage_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Weeks in which a lineage group rises in a region faster than its recent share there explains."""
    return alarms.lineage_alarms(enrich(clean_metadata(latest_metadata_snapshot(spark, tables))))


def phylogeny_subset(spark: SparkSession, tables: str, most: int = 5) -> DataFrame:
    """The best ``most`` complete sequences of each region, month and lineage group, for a balanced tree.

    Sequences with the least undetermined content come first, then the longest.
    """
    keys = ["region", "collection_month", "lineage_group"]
    rows = enrich(typed_metadata(latest_metadata_snapshot(spark, tables))).dropna(subset=keys)
    good = rows.filter(F.col("is_complete") & ~F.coalesce("is_low_coverage", F.lit(False)))
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("n_content"), F.desc_nulls_last("sequence_length"), "accession_id")
    return good.select("accession_id", *keys, F.row_number().over(order).alias("place")).filter(F.col("place") <= most)


_CURRENT = f"({LATEST_METADATA_SNAPSHOT_SQL})"
_ENRICHED = sql.enriched_select(sql.clean_select(_CURRENT))
_SENT, _COLLECTED = sql.DAY_SQL("submission_date"), sql.DAY_SQL("collection_date")

SEQUENCING_NOWCAST_SQL = f"""WITH l AS (SELECT CAST(date_trunc('week', max(CAST(strptime(
    regexp_extract(source_file, '([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})', 1), '%Y_%m_%d') AS DATE))) AS DATE) - 7 AS l
  FROM (SELECT source_file FROM seq_metadata UNION ALL SELECT source_file FROM seq_metadata_updates)),
b AS (SELECT region, collection_week, datediff('day', w, l) // 7 AS age, datediff('day', w, s) // 7 AS delay FROM (
        SELECT region, collection_week, CAST(date_trunc('week', {_COLLECTED}) AS DATE) AS w,
          CAST(date_trunc('week', {_SENT}) AS DATE) AS s
        FROM ({_ENRICHED}) WHERE region IS NOT NULL AND {_SENT} >= {_COLLECTED}), l WHERE s <= l),
f AS (SELECT d, coalesce(count(CASE WHEN delay <= d THEN 1 END) / nullif(count(CASE WHEN delay < d THEN 1 END), 0), 1) AS f
      FROM b, (SELECT unnest(range(1, (SELECT max(delay) + 1 FROM b))) AS d) WHERE age >= d GROUP BY d)
SELECT region, collection_week, CAST(count(*) AS BIGINT) AS sequences,
  count(*) * coalesce((SELECT product(f) FROM f WHERE d > age), 1) AS expected
FROM b GROUP BY region, collection_week, age"""

LINEAGE_ALARMS_SQL = f"""WITH RECURSIVE e AS (SELECT * FROM ({_ENRICHED}) WHERE region IS NOT NULL AND collection_week IS NOT NULL),
r AS (SELECT region, collection_week, count(*) AS total, row_number() OVER (PARTITION BY region ORDER BY collection_week) AS k FROM e GROUP BY 1, 2),
c AS (SELECT region, lineage_group, collection_week, count(*) AS n FROM e GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT region, lineage_group FROM c WHERE lineage_group IS NOT NULL),
s AS (SELECT g.region, g.lineage_group, r.collection_week, r.k, r.total, coalesce(c.n, 0) AS n FROM g JOIN r USING (region) LEFT JOIN c USING (region, lineage_group, collection_week)),
x AS (SELECT *, total * sum(n) OVER w / sum(total) OVER w AS expected FROM s
      WINDOW w AS (PARTITION BY region, lineage_group ORDER BY k ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)),
a AS (SELECT region, lineage_group, k, CAST(0 AS DOUBLE) AS score FROM x WHERE k = 1
      UNION ALL
      SELECT x.region, x.lineage_group, x.k, greatest(0, CASE WHEN a.score > 4 THEN 0 ELSE a.score END + (x.n - x.expected) / sqrt(x.expected + 1) - 0.5)
      FROM a JOIN x ON x.region = a.region AND x.lineage_group = a.lineage_group AND x.k = a.k + 1)
SELECT region, lineage_group, collection_week, CAST(n AS BIGINT) AS count, CAST(expected AS DOUBLE) AS expected, score
FROM a JOIN x USING (region, lineage_group, k) WHERE score > 4"""

PHYLOGENY_SUBSET_SQL = f"""SELECT accession_id, region, collection_month, lineage_group, CAST(place AS INTEGER) AS place FROM (
  SELECT *, row_number() OVER (PARTITION BY region, collection_month, lineage_group
    ORDER BY n_content NULLS LAST, sequence_length DESC NULLS LAST, accession_id) AS place
  FROM ({sql.enriched_select(extraction.typed_metadata_sql(_CURRENT))})
  WHERE is_complete AND is_low_coverage IS DISTINCT FROM true
    AND region IS NOT NULL AND collection_month IS NOT NULL AND lineage_group IS NOT NULL) WHERE place <= 5"""
