"""Reports over the history of dumps: current snapshot, upserts and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.functions.dates import dump_date, strict_date
from genosurv.operators.dumps import (
    changed_columns, choose_per_dump, first_seen, latest_versions, with_dump_date,
)
from genosurv.operators.enrichment import enrich, with_place_and_time
from genosurv.operators.prevalence import region_prevalence as prevalence
from genosurv.plans import sql
from genosurv.plans.common import SEQUENCES, UPDATES, sequences
from genosurv.session import run_dir, table
from genosurv.sources.metadata import METADATA_COLUMNS, clean_metadata
from genosurv.sources.snapshot_store import SnapshotStore

COMPARED_COLUMNS = tuple(c for c in METADATA_COLUMNS if c not in ("accession_id", "source_file"))


def all_dumps(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the full dump and of all later dumps, as raw text."""
    return table(spark, tables, SEQUENCES).unionByName(table(spark, tables, UPDATES))


def latest_metadata_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each accession's row from the latest dump that contains it, as raw text."""
    return latest_versions(all_dumps(spark, tables))


def merge_dumps(store: SnapshotStore, rows: DataFrame) -> None:
    """Merge dumps into a store in the order of their dates; those merged earlier are passed over."""
    dumps = rows.select("source_file").distinct().withColumn("dump_date", dump_date(F.col("source_file")))
    dates = dumps.groupBy("dump_date").agg(F.sort_array(F.collect_set("source_file")).alias("files")).orderBy("dump_date").collect()
    for date in dates:
        store.merge(rows.filter(F.col("source_file").isin(date.files)), date.files)


def upsert_snapshot(spark: SparkSession, base: DataFrame, updates: DataFrame, store: str, parts: int | None = None) -> DataFrame:
    """Maintain a stored one-row-per-accession table under ``store``.

    The table starts from ``base``; then every dump of ``updates`` not yet merged
    is merged in order of its date (see ``genosurv.sources.snapshot_store``).
    Returns the current table.
    """
    snapshot = SnapshotStore(spark, store, parts)
    if not snapshot.log():
        snapshot.merge(base, sorted(r.source_file for r in base.select("source_file").distinct().collect()))
    merge_dumps(snapshot, updates)
    return snapshot.read()


def upsert_metadata_snapshot(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Merge each later dump into a stored current-sequences table."""
    store = store or run_dir(spark, "metadata_snapshot")
    return upsert_snapshot(spark, table(spark, tables, SEQUENCES), table(spark, tables, UPDATES), store)


def new_accessions_per_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Per later dump: rows, new accessions and re-issued accessions.

    One aggregate per accession gives its first dump date and the set of
    later dumps holding it (bounded by the number of dumps), so there is no
    join on accession and a hot accession is reduced map-side.
    """
    base = with_dump_date(table(spark, tables, SEQUENCES)).select(
        "accession_id", "dump_date", F.lit(None).cast("struct<dump_date:date,source_file:string>").alias("_later"))
    updates = with_dump_date(table(spark, tables, UPDATES))
    later = updates.select("accession_id", "dump_date",
                           F.struct("dump_date", "source_file").alias("_later"))
    per_acc = base.unionByName(later).groupBy("accession_id").agg(
        F.min("dump_date").alias("first_dump_date"), F.collect_set("_later").alias("_dumps"))
    kinds = (
        per_acc.select("first_dump_date", F.explode("_dumps").alias("d"))
        .groupBy(F.col("d.source_file").alias("source_file"))
        .agg(F.count(F.when(F.col("first_dump_date") >= F.col("d.dump_date"), F.lit(1))).alias("new_accessions"),
             F.count(F.when(F.col("first_dump_date") < F.col("d.dump_date"), F.lit(1))).alias("reissued_accessions"))
    )
    rows = updates.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(kinds, "source_file").select("source_file", "rows", "new_accessions", "reissued_accessions")


def lineage_reassignments(spark: SparkSession, tables: str) -> DataFrame:
    """Accessions whose lineage differs between their first and latest dump."""
    chosen = choose_per_dump(clean_metadata(all_dumps(spark, tables)))
    key = F.struct("dump_date", "source_file", "pango_lineage")
    per_acc = chosen.groupBy("accession_id").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("dumps"))
    return (
        per_acc.filter((F.col("dumps") >= 2)
                       & ~F.col("first.pango_lineage").eqNullSafe(F.col("last.pango_lineage")))
        .select("accession_id",
                F.col("first.pango_lineage").alias("first_lineage"),
                F.col("last.pango_lineage").alias("last_lineage"),
                F.col("first.source_file").alias("first_dump"),
                F.col("last.source_file").alias("last_dump"))
    )


def reissued_metadata_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Per later dump and column: re-issued accessions whose value changed
    since their previous version.

    The window runs over the chosen versions of one accession, at most one
    per dump, so a group is bounded by the number of dumps.
    """
    chosen = choose_per_dump(all_dumps(spark, tables))
    w = Window.partitionBy("accession_id").orderBy("dump_date", "source_file")
    prev = chosen.select(
        "*", *[F.lag(c).over(w).alias("prev_" + c) for c in COMPARED_COLUMNS],
        F.lag("source_file").over(w).alias("prev_source_file"))
    later = table(spark, tables, UPDATES).select("source_file").distinct()
    changes = (
        prev.filter(F.col("prev_source_file").isNotNull())
        .join(F.broadcast(later), "source_file", "left_semi")
        .select("source_file", F.explode(changed_columns(prev, "prev_", COMPARED_COLUMNS)).alias("column"))
    )
    return changes.groupBy("source_file", "column").agg(F.count(F.lit(1)).alias("accessions"))


def duplicate_accessions(spark: SparkSession, tables: str) -> DataFrame:
    """Accessions occurring more than once in one dump, with how many rows differ.

    Repeated keys are found first from the two key columns alone (a partial
    aggregate); only the rows of those keys, a small share of the dump, are
    then shuffled whole to count their distinct versions.
    """
    rows = all_dumps(spark, tables)
    keys = ["source_file", "accession_id"]
    repeated = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
    )
    versions = (
        rows.join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*METADATA_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return repeated.join(versions, keys).select(*keys, "rows", "distinct_rows")


def late_submissions(spark: SparkSession, tables: str, late_days: int = 90) -> DataFrame:
    """Sequences first delivered by a later dump more than ``late_days`` after collection."""
    updates = with_dump_date(table(spark, tables, UPDATES))
    firsts = first_seen(all_dumps(spark, tables))
    collected = strict_date(F.col("collection_date"))
    candidates = (
        updates.filter(collected.isNotNull())
        .select("accession_id", "source_file", "collection_date", "dump_date").distinct()
    )
    # Exact repeats are removed before the join; a very frequent accession
    # left after that is split by adaptive execution's skew-join handling.
    return (
        candidates
        .join(firsts, "accession_id")
        .filter(F.col("first_dump_date") >= F.col("dump_date"))
        .select("accession_id", "source_file", "collection_date",
                F.datediff(F.col("dump_date"), collected).alias("lag_days"))
        .filter(F.col("lag_days") > late_days)
        .distinct()
    )


def approx_distinct_accessions_by_region(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accessions per region across all dumps (HyperLogLog++)."""
    df = with_place_and_time(clean_metadata(all_dumps(spark, tables))).filter(F.col("region").isNotNull())
    return df.groupBy("region").agg(F.approx_count_distinct("accession_id", rsd).alias("distinct_accessions"))


def region_prevalence_current(spark: SparkSession, tables: str,
                              globs: Sequence[str] = ("EG.5*", "XBB*"), step: str = "week") -> DataFrame:
    """Weekly regional prevalence over the current snapshot of all dumps."""
    current = enrich(clean_metadata(latest_metadata_snapshot(spark, tables)))
    return prevalence(current, globs, step)


_ALL = "SELECT * FROM seq_metadata UNION ALL SELECT * FROM seq_metadata_updates"
_DUMP_DATE = "CAST(strptime(regexp_extract(source_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d') AS DATE)"
_COLS = ", ".join(METADATA_COLUMNS)
_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in ("submission_date", "virus_name") + tuple(
    c for c in METADATA_COLUMNS if c not in ("submission_date", "virus_name")))

LATEST_METADATA_SNAPSHOT_SQL = f"""SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY accession_id ORDER BY {_DUMP_DATE} DESC, {_TIE}) AS k
  FROM ({_ALL})) WHERE k = 1"""

UPSERT_METADATA_SNAPSHOT_SQL = LATEST_METADATA_SNAPSHOT_SQL

_FIRST = f"SELECT accession_id, min({_DUMP_DATE}) AS first_date FROM ({_ALL}) GROUP BY 1"

NEW_ACCESSIONS_PER_DUMP_SQL = f"""WITH u AS (SELECT *, {_DUMP_DATE} AS d FROM seq_metadata_updates),
f AS ({_FIRST}),
ids AS (SELECT DISTINCT source_file, d, accession_id FROM u)
SELECT source_file, CAST((SELECT count(*) FROM u WHERE u.source_file = ids.source_file) AS BIGINT) AS rows,
  CAST(count(CASE WHEN f.first_date >= ids.d THEN 1 END) AS BIGINT) AS new_accessions,
  CAST(count(CASE WHEN f.first_date < ids.d THEN 1 END) AS BIGINT) AS reissued_accessions
FROM ids JOIN f USING (accession_id) GROUP BY source_file"""

_CHOSEN = f"""SELECT * FROM (SELECT *, {_DUMP_DATE} AS d, row_number() OVER (PARTITION BY accession_id, source_file
    ORDER BY {_TIE}) AS k FROM ({{src}})) WHERE k = 1"""

LINEAGE_REASSIGNMENTS_SQL = f"""WITH c AS ({_CHOSEN.replace("{src}", sql.clean_select('(' + _ALL + ')'))}),
r AS (SELECT accession_id, count(*) AS n,
        arg_min(struct_pack(l := pango_lineage), d).l AS first_lineage,
        arg_max(struct_pack(l := pango_lineage), d).l AS last_lineage,
        arg_min(source_file, d) AS first_dump, arg_max(source_file, d) AS last_dump
      FROM c GROUP BY accession_id)
SELECT accession_id, first_lineage, last_lineage, first_dump, last_dump FROM r
WHERE n >= 2 AND first_lineage IS DISTINCT FROM last_lineage"""

_LAGS = ",\n  ".join(
    f"lag({c}) OVER (PARTITION BY accession_id ORDER BY d) AS prev_{c}" for c in COMPARED_COLUMNS)
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in COMPARED_COLUMNS)

REISSUED_METADATA_CHANGES_SQL = f"""WITH c AS ({_CHOSEN.replace("{src}", _ALL)}),
p AS (SELECT c.*, {_LAGS},
  lag(source_file) OVER (PARTITION BY accession_id ORDER BY d) AS prev_file FROM c),
ch AS (SELECT source_file, unnest([{_CHANGED}]) AS col FROM p
       WHERE prev_file IS NOT NULL AND source_file IN (SELECT source_file FROM seq_metadata_updates))
SELECT source_file, col AS "column", CAST(count(*) AS BIGINT) AS accessions
FROM ch WHERE col IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_ACCESSIONS_SQL = f"""SELECT source_file, accession_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT ({_COLS})) AS BIGINT) AS distinct_rows
FROM ({_ALL}) GROUP BY source_file, accession_id HAVING count(*) >= 2"""

LATE_SUBMISSIONS_SQL = f"""WITH u AS (SELECT *, {_DUMP_DATE} AS d, {sql.DAY_SQL('collection_date')} AS c
    FROM seq_metadata_updates), f AS ({_FIRST})
SELECT DISTINCT accession_id, source_file, collection_date, CAST(datediff('day', c, d) AS INTEGER) AS lag_days
FROM u JOIN f USING (accession_id)
WHERE c IS NOT NULL AND f.first_date >= u.d AND datediff('day', c, d) > 90"""

REGION_PREVALENCE_CURRENT_SQL = f"""WITH e AS ({sql.enriched_select(sql.clean_select('(' + LATEST_METADATA_SNAPSHOT_SQL + ')'))})
SELECT region, collection_week AS bucket, CAST(count(accession_id) AS BIGINT) AS volume,
  CAST(count(CASE WHEN {sql.globs_sql('pango_lineage', ['EG.5*', 'XBB*'])} THEN 1 END) AS BIGINT) AS count,
  {sql.percent_sql("count(CASE WHEN " + sql.globs_sql('pango_lineage', ['EG.5*', 'XBB*']) + " THEN 1 END)",
                   "count(accession_id)")} AS pct
FROM e WHERE region IS NOT NULL AND collection_week IS NOT NULL GROUP BY 1, 2"""
