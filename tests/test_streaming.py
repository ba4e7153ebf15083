"""Streaming jobs over arriving files: results equal the batch jobs, also
when the stream stops and resumes with more files."""

import tempfile

from pyspark.sql import functions as F

from fixtures import fx1_frame
from genosurv.operators.enrichment import enrich
from genosurv.operators.prevalence import lineage_share, region_prevalence
from genosurv.sources.metadata import clean_metadata, typed_metadata
from genosurv.streaming import metadata_stream as ms


def _arrivals(spark):
    """The golden rows twice (repeated rows), one row with a bad flag, in four files."""
    base = fx1_frame(spark)
    bad = base.limit(1).withColumn("is_complete", F.lit("yes"))
    rows = base.unionByName(base).unionByName(bad).withColumn("_f", F.monotonically_increasing_id() % 4)
    return rows, [rows.filter(F.col("_f") == i).drop("_f") for i in range(4)]


def _land(parts, landing, which):
    for i in which:
        parts[i].coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_without_loss_or_duplicates(spark):
    everything, parts = _arrivals(spark)
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="work-")
    _land(parts, landing, [0, 1])
    ms.ingest_stream(spark, landing, work, max_files_per_trigger=1)
    _land(parts, landing, [2, 3])
    typed = ms.ingest_stream(spark, landing, work, max_files_per_trigger=1)
    again = ms.ingest_stream(spark, landing, work, max_files_per_trigger=1)
    expected = _rows(typed_metadata(everything.drop("_f")))
    assert _rows(typed) == expected and _rows(again) == expected
    bad = ms.ingested_quarantine(spark, work)
    assert bad.count() == 1


def test_running_counts_equal_batch_reports(spark):
    everything, parts = _arrivals(spark)
    everything = everything.drop("_f")
    landing = tempfile.mkdtemp(prefix="land-")
    vol, prev, share = (tempfile.mkdtemp(prefix=p) for p in ("vol-", "prev-", "share-"))
    _land(parts, landing, [0, 1, 2])
    ms.volume_stream(spark, landing, vol, 1)
    ms.prevalence_stream(spark, landing, prev, ["BA.1*"], "week", 1)
    ms.lineage_share_stream(spark, landing, share, 0.2, "week", 1)
    _land(parts, landing, [3])
    enriched = enrich(clean_metadata(everything))
    got_prev = ms.prevalence_stream(spark, landing, prev, ["BA.1*"], "week", 1)
    assert _rows(got_prev) == _rows(region_prevalence(enriched, ["BA.1*"], "week"))
    got_share = ms.lineage_share_stream(spark, landing, share, 0.2, "week", 1)
    assert _rows(got_share.select("bucket", "lineage", "count")) == _rows(
        lineage_share(enriched, 0.2, "week").select("bucket", "lineage", "count"))
    got_vol = ms.volume_stream(spark, landing, vol, 1)
    expected = enriched.filter(F.col("region").isNotNull() & F.col("collection_month").isNotNull()) \
        .groupBy("region", "collection_month").agg(F.count("accession_id").alias("sequences"),
                                                    F.count(F.when(F.col("own_lab"), 1)).alias("own"))
    assert _rows(got_vol) == _rows(expected)


def test_compaction_keeps_running_counts_exact(spark):
    everything, parts = _arrivals(spark)
    everything = everything.drop("_f")
    landing, work = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="vol-")
    _land(parts, landing, [0, 1])
    ms.prevalence_stream(spark, landing, work, ["BA.1*"], "week", 1)
    assert ms.compact_stream(spark, work, ms.PREVALENCE_PARTS) is not None
    assert ms.compact_stream(spark, work, ms.PREVALENCE_PARTS) is None
    _land(parts, landing, [2, 3])
    got = ms.prevalence_stream(spark, landing, work, ["BA.1*"], "week", 1)
    expected = region_prevalence(enrich(clean_metadata(everything)), ["BA.1*"], "week")
    assert _rows(got) == _rows(expected)
    ms.compact_stream(spark, work, ms.PREVALENCE_PARTS)
    assert _rows(ms.current_prevalence(spark, f"{work}/partials")) == _rows(expected)
