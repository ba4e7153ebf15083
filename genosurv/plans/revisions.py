"""Reports that follow the revisions of successive dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.functions import lineage
from genosurv.functions.dates import dump_date, time_bucket
from genosurv.operators.enrichment import with_place_and_time
from genosurv.operators.frequency import percent_half_even
from genosurv.plans import sql
from genosurv.plans.dumps import all_dumps, merge_dumps
from genosurv.session import exists, run_dir
from genosurv.sources.metadata import METADATA_COLUMNS, clean_metadata
from genosurv.sources.snapshot_store import SnapshotStore

CHANGES = "version int, dump_date date, region string, bucket string, volume long, count long"


class PrevalenceReport:
    """A stored regional prevalence report that is kept in step with a snapshot store.

    For every merge it stores by how much each cell changed. A re-issued accession
    is taken from the cell of its old version and added to that of its new one, so
    the snapshot is never counted again. A merge that the report has already is
    passed over.
    """

    def __init__(self, path: str, globs: Sequence[str], step: str = "week"):
        self.path, self._globs, self._step = f"{path.rstrip('/')}/changes", list(globs), step

    def update(self, store: SnapshotStore) -> None:
        """Add the merges that the report doesn't have yet."""
        done = {r.version for r in self._log(store.spark).select("version").distinct().collect()}
        files = {}
        for entry in store.log():
            files.setdefault(entry.version, []).append(entry.source_file)
        for version in sorted(files.keys() - done):
            date = dump_date(F.lit(files[version][0])).alias("dump_date")
            cells = self._changed(store.changes(version)).select(F.lit(version).alias("version"), date, "region", "bucket", "volume", "count")
            mark = store.spark.range(1).select(F.lit(version).alias("version"), date)  # also for a merge without changes
            every = cells.unionByName(mark, allowMissingColumns=True)
            every.coalesce(1).write.mode("append").parquet(self.path)

    def _log(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CHANGES).parquet(self.path) if exists(spark, self.path) else spark.createDataFrame([], CHANGES)

    def _changed(self, changes: DataFrame) -> DataFrame:
        rows = with_place_and_time(clean_metadata(changes))
        bucket = F.col(time_bucket(self._step)).alias("bucket")
        counted = F.when(lineage.matches_any(F.col("pango_lineage"), self._globs), F.col("change")).otherwise(0)
        sums = rows.groupBy("region", bucket).agg(F.sum("change").alias("volume"), F.sum(counted).alias("count"))
        return sums.filter("region IS NOT NULL AND bucket IS NOT NULL AND (volume <> 0 OR count <> 0)")

    def current(self, spark: SparkSession) -> DataFrame:
        """The report as it stands: ``region``, ``bucket``, ``volume``, ``count`` and ``pct``."""
        cells = self._log(spark).filter("region IS NOT NULL").groupBy("region", "bucket").agg(F.sum("volume").alias("volume"), F.sum("count").alias("count"))
        return cells.filter("volume > 0").select("*", _pct("volume", "count").alias("pct"))

    def revisions(self, spark: SparkSession) -> DataFrame:
        """Each cell that a dump after the first one changed, before and after it."""
        until = Window.partitionBy("region", "bucket").orderBy("version")
        rows = self._log(spark).filter("region IS NOT NULL")
        after = rows.select("*", *(F.sum(c).over(until).alias(f"{c}_after") for c in ("volume", "count")))
        both = after.filter("version > 0").withColumns({f"{c}_before": F.col(f"{c}_after") - F.col(c) for c in ("volume", "count")})
        pct = [_pct(f"volume_{x}", f"count_{x}").alias(f"pct_{x}") for x in ("before", "after")]
        return both.select("dump_date", "region", "bucket", "volume_before", "volume_after", "count_before", "count_after", *pct)


def _pct(volume: str, count: str) -> Column:
    return F.when(F.col(volume) > 0, percent_half_even(F.col(count), F.nullif(F.col(volume), F.lit(0))))


def prevalence_revisions(spark: SparkSession, tables: str, globs: Sequence[str] = ("EG.5*", "XBB*"), step: str = "week",
                         output: str | None = None, parts: int | None = None) -> DataFrame:
    """What each later dump changed in the weekly regional prevalence report.

    The snapshot and the report are kept under ``output``; a rerun merges only
    dumps that are new.
    """
    output = output or run_dir(spark, "prevalence_revisions")
    store = SnapshotStore(spark, f"{output}/snapshot", parts)
    merge_dumps(store, all_dumps(spark, tables))
    report = PrevalenceReport(f"{output}/report", globs, step)
    report.update(store)
    return report.revisions(spark)


_DATE = "CAST(strptime(regexp_extract(source_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)"
_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in ("a.d", "submission_date", "virus_name", *METADATA_COLUMNS))
_MATCH = sql.globs_sql("pango_lineage", ["EG.5*", "XBB*"])

PREVALENCE_REVISIONS_SQL = f"""WITH a AS (SELECT *, {_DATE} AS d FROM (FROM seq_metadata UNION ALL FROM seq_metadata_updates)),
dates AS (SELECT DISTINCT d AS as_of FROM a),
s AS (SELECT * FROM (SELECT as_of, a.*, row_number() OVER (PARTITION BY as_of, accession_id ORDER BY {_TIE}) AS k FROM a JOIN dates ON d <= as_of) WHERE k = 1),
e AS ({sql.enriched_select(sql.clean_select("s").replace("SELECT", "SELECT as_of,", 1))}),
c AS (SELECT as_of, region, collection_week AS bucket, count(*) AS volume, count(CASE WHEN {_MATCH} THEN 1 END) AS n
      FROM e WHERE region IS NOT NULL AND collection_week IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT *, lag(as_of) OVER (ORDER BY as_of) AS earlier FROM dates),
k AS (SELECT g.as_of, g.earlier, region, bucket FROM g JOIN c ON c.as_of IN (g.as_of, g.earlier) WHERE g.earlier IS NOT NULL GROUP BY ALL)
SELECT k.as_of AS dump_date, k.region, k.bucket, coalesce(b.volume, 0) AS volume_before, coalesce(a.volume, 0) AS volume_after,
  coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after,
  {sql.percent_sql("b.n", "b.volume")} AS pct_before, {sql.percent_sql("a.n", "a.volume")} AS pct_after
FROM k LEFT JOIN c a ON a.as_of = k.as_of AND a.region = k.region AND a.bucket = k.bucket
LEFT JOIN c b ON b.as_of = k.earlier AND b.region = k.region AND b.bucket = k.bucket
WHERE coalesce(a.volume, 0) <> coalesce(b.volume, 0) OR coalesce(a.n, 0) <> coalesce(b.n, 0)"""
