"""Structured Streaming jobs over dump files arriving in a landing folder.

Every job reads new Parquet files of raw dump rows as a stream and writes,
per micro-batch, into a folder named after the batch id, replacing that
folder. Spark's checkpoint records which files each batch id covers, and a
batch id that did not commit is re-run on restart with the same files, so
its folder is rewritten rather than appended to: no row is lost or counted
twice across stops.

Aggregating jobs keep no state store. Each batch writes its partial counts;
the current result is the sum of all partials, finished by the same code as
the batch reports. Late rows (collected long ago) simply add to their own
bucket, and nothing is dropped for lateness.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType, FloatType, LongType, StringType, StructField, StructType,
)

from genosurv.operators.enrichment import enrich
from genosurv.session import exists
from genosurv.operators.frequency import OTHER_LABEL
from genosurv.operators.prevalence import (
    lineage_counts, lineage_share_from_counts, prevalence_cells, prevalence_counts,
)
from genosurv.sources.metadata import (
    METADATA_COLUMNS, TYPED_COLUMNS, cast_metadata, check_metadata, clean_metadata, null_missing_tokens,
)

_TYPES = {"string": StringType(), "bigint": LongType(), "long": LongType(), "boolean": BooleanType(),
          "float": FloatType()}


def _schema(pairs) -> StructType:
    return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])


RAW_SCHEMA = _schema((c, "string") for c in METADATA_COLUMNS)
TYPED_SCHEMA = _schema((c, dict(TYPED_COLUMNS).get(c, "string")) for c in METADATA_COLUMNS)
QUARANTINE_SCHEMA = _schema([("accession_id", "string"), ("source_file", "string"), ("bad_column", "string"),
                             ("bad_value", "string")])
BATCH_COLUMN = "batch_id"


def read_dump_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw dump rows from Parquet files arriving under ``landing``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_metadata_ingest(stream: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append typed rows and quarantined rows as they arrive, exactly once.

    Each batch is checked once and persisted, so both outputs come from the
    same rows; the batch's folders are replaced on a re-run.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_metadata(null_missing_tokens(batch)).persist()
        try:
            good = cast_metadata(checked.filter(F.col("bad_column").isNull())).select(*METADATA_COLUMNS)
            bad = checked.filter(F.col("bad_column").isNotNull()).select(
                "accession_id", "source_file", "bad_column", "bad_value")
            typed_folder, bad_folder = _batch_folder(typed_path, batch_id), _batch_folder(quarantine_path, batch_id)
            good.write.mode("errorifexists").parquet(typed_folder)
            bad.write.mode("errorifexists").parquet(bad_folder)
            _log_batch(batch.sparkSession, typed_path, batch_id, typed_folder, bad_folder)
        finally:
            checked.unpersist()

    return _run(stream, handle, checkpoint, available_now, "metadata_ingest")


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/{BATCH_COLUMN}={batch_id:010d}-{uuid.uuid4().hex[:8]}"


def _log_batch(spark: SparkSession, out: str, batch_id: int, folder: str, second: str | None = None) -> None:
    spark.createDataFrame([(batch_id, folder, second)], "batch_id long, folder string, second string") \
        .coalesce(1).write.mode("append").parquet(f"{out}/_batches")


def _logged(spark: SparkSession, out: str, after: int = -1) -> list[tuple[int, str, str | None]]:
    """One logged (batch id, folder, second folder) per batch id above
    ``after``; bounded by the number of batches."""
    if not exists(spark, f"{out}/_batches"):
        return []
    log = spark.read.parquet(f"{out}/_batches")
    chosen = (
        log.filter(F.col("batch_id") > after)
        .groupBy("batch_id").agg(F.min(F.struct("folder", "second")).alias("c")).collect()
    )
    return sorted((r["batch_id"], r["c"]["folder"], r["c"]["second"]) for r in chosen)


def read_batches(spark: SparkSession, path: str, schema: StructType, second: bool = False,
                 after: int = -1) -> DataFrame:
    """Rows of every logged batch under ``path`` with an id above ``after``
    (empty before the first batch); ``second`` reads the companion output
    logged with it."""
    folders = [s if second else f for _, f, s in _logged(spark, path, after)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _latest_compaction(spark: SparkSession, out: str) -> tuple[int, str | None]:
    if not exists(spark, f"{out}/_compactions"):
        return -1, None
    log = spark.read.parquet(f"{out}/_compactions")
    row = log.orderBy(F.desc("upto"), F.asc("folder")).first()
    return (row["upto"], row["folder"]) if row else (-1, None)


def start_partial_counts(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], out: str,
                         checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to its own folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(out, batch_id)
        partial(batch).write.mode("errorifexists").parquet(folder)
        _log_batch(batch.sparkSession, out, batch_id, folder)

    return _run(stream, handle, checkpoint, available_now, name)


def _all_partials(spark: SparkSession, out: str, schema: StructType) -> tuple[DataFrame, int]:
    upto, folder = _latest_compaction(spark, out)
    parts = read_batches(spark, out, schema, after=upto)
    if folder:
        parts = spark.read.schema(schema).parquet(folder).unionByName(parts)
    logged = _logged(spark, out, upto)
    return parts, (logged[-1][0] if logged else upto)


def summed(spark: SparkSession, out: str, schema: StructType, keys: Sequence[str],
           measures: Sequence[str]) -> DataFrame:
    """Sum partial counts per key: the latest compaction plus the batches after it."""
    parts, _ = _all_partials(spark, out, schema)
    return parts.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def compact(spark: SparkSession, out: str, schema: StructType, keys: Sequence[str],
            measures: Sequence[str]) -> str | None:
    """Fold the logged batches into one summed folder and log it as the
    compaction up to the last batch id. Safe while the stream runs: later
    batches are read beside it, and nothing is deleted. Returns the folder,
    or None when there is nothing new."""
    previous, _ = _latest_compaction(spark, out)
    parts, upto = _all_partials(spark, out, schema)
    if upto <= previous:
        return None
    folder = f"{out}/compacted-{upto:010d}-{uuid.uuid4().hex[:8]}"
    parts.groupBy(*keys).agg(*[F.sum(m).cast(schema[m].dataType).alias(m) for m in measures]) \
        .select(*schema.names).write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(upto, folder)], "upto long, folder string").coalesce(1) \
        .write.mode("append").parquet(f"{out}/_compactions")
    return folder


def volume_partial(batch: DataFrame) -> DataFrame:
    """Sequences and own-lab sequences per (region, collection_month) of a batch."""
    df = enrich(clean_metadata(batch)).filter(F.col("region").isNotNull() & F.col("collection_month").isNotNull())
    return df.groupBy("region", "collection_month").agg(
        F.count("accession_id").alias("sequences"),
        F.count(F.when(F.col("own_lab"), F.col("accession_id"))).alias("own_lab_sequences"))


VOLUME_SCHEMA = _schema([("region", "string"), ("collection_month", "string"), ("sequences", "long"),
                         ("own_lab_sequences", "long")])
PREVALENCE_SCHEMA = _schema([("region", "string"), ("bucket", "string"), ("volume", "long"), ("count", "long")])
LINEAGE_SCHEMA = _schema([("bucket", "string"), ("lineage_group", "string"), ("count", "long")])


def prevalence_partial(globs: Sequence[str], step: str = "week") -> Callable[[DataFrame], DataFrame]:
    """Per-batch (region, bucket, volume, count) for the globs."""
    return lambda batch: prevalence_counts(enrich(clean_metadata(batch)), globs, step)


def lineage_partial(step: str = "week") -> Callable[[DataFrame], DataFrame]:
    """Per-batch rows per (bucket, lineage_group), NULLs kept for the cutoff."""
    return lambda batch: lineage_counts(enrich(clean_metadata(batch)), step)


# Partial-count layouts of the running reports: schema, keys and summed measures.
VOLUME_PARTS = (VOLUME_SCHEMA, ["region", "collection_month"], ["sequences", "own_lab_sequences"])
PREVALENCE_PARTS = (PREVALENCE_SCHEMA, ["region", "bucket"], ["volume", "count"])
LINEAGE_PARTS = (LINEAGE_SCHEMA, ["bucket", "lineage_group"], ["count"])


def compact_stream(spark: SparkSession, work: str, parts=VOLUME_PARTS) -> str | None:
    """Compact the partial counts of a running report kept under ``work``."""
    schema, keys, measures = parts
    return compact(spark, f"{work}/partials", schema, keys, measures)


def current_volume(spark: SparkSession, out: str) -> DataFrame:
    """Sequencing volume over all batches so far."""
    return summed(spark, out, VOLUME_SCHEMA, ["region", "collection_month"], ["sequences", "own_lab_sequences"])


def current_prevalence(spark: SparkSession, out: str) -> DataFrame:
    """Regional prevalence over all batches so far."""
    return prevalence_cells(summed(spark, out, PREVALENCE_SCHEMA, ["region", "bucket"], ["volume", "count"]))


def current_lineage_share(spark: SparkSession, out: str, cutoff: float = 0.01,
                          other: str = OTHER_LABEL) -> DataFrame:
    """Lineage shares over all batches so far; the cutoff sees all rows."""
    counts = summed(spark, out, LINEAGE_SCHEMA, ["bucket", "lineage_group"], ["count"])
    return lineage_share_from_counts(counts, cutoff, (), other)


def ingest_stream(spark: SparkSession, landing: str, work: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest all files now in ``landing`` into ``work/typed`` and
    ``work/quarantine``; a rerun with the same ``work`` resumes where the
    last one stopped. Returns the typed table."""
    stream = read_dump_stream(spark, landing, max_files_per_trigger)
    start_metadata_ingest(stream, f"{work}/typed", f"{work}/quarantine", f"{work}/_checkpoint").awaitTermination()
    return read_batches(spark, f"{work}/typed", TYPED_SCHEMA)


def ingested_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Quarantined rows of ``ingest_stream`` so far."""
    return read_batches(spark, f"{work}/typed", QUARANTINE_SCHEMA, second=True)


def _counts_stream(spark: SparkSession, landing: str, work: str, partial, name: str,
                   max_files_per_trigger: int | None) -> None:
    stream = read_dump_stream(spark, landing, max_files_per_trigger)
    start_partial_counts(stream, partial, f"{work}/partials", f"{work}/_checkpoint", name).awaitTermination()


def volume_stream(spark: SparkSession, landing: str, work: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the running sequencing volume with the files now in ``landing``."""
    _counts_stream(spark, landing, work, volume_partial, "sequencing_volume", max_files_per_trigger)
    return current_volume(spark, f"{work}/partials")


def prevalence_stream(spark: SparkSession, landing: str, work: str, globs: Sequence[str], step: str = "week",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the running regional prevalence with the files now in ``landing``."""
    _counts_stream(spark, landing, work, prevalence_partial(globs, step), "region_prevalence",
                   max_files_per_trigger)
    return current_prevalence(spark, f"{work}/partials")


def lineage_share_stream(spark: SparkSession, landing: str, work: str, cutoff: float = 0.01, step: str = "week",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the running lineage shares with the files now in ``landing``."""
    _counts_stream(spark, landing, work, lineage_partial(step), "lineage_share", max_files_per_trigger)
    return current_lineage_share(spark, f"{work}/partials", cutoff)
