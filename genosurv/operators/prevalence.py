"""Regional lineage prevalence and lineage mix over time.

Both reports are computed in two steps: a partial aggregate of the sequence
rows into one row per (region, bucket) or (bucket, lineage group), and a
finishing step on that small table. The finishing steps also accept counts
summed from many incremental batches, which the streaming jobs use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.functions import lineage
from genosurv.functions.dates import time_bucket
from genosurv.operators.filters import filter_own_lab, filter_time_range, require_globs
from genosurv.operators.frequency import OTHER_LABEL, lump_labels, percent_half_even, share_within


def prevalence_counts(df: DataFrame, globs: Sequence[str], step: str = "week") -> DataFrame:
    """Per (region, bucket), both non-NULL: ``volume`` (rows with an accession)
    and ``count`` (those whose lineage matches a glob)."""
    globs = require_globs(globs)
    bucket = F.col(time_bucket(step))
    match = lineage.matches_any(F.col("pango_lineage"), globs)
    keyed = F.col("region").isNotNull() & bucket.isNotNull()
    # NULL keys are removed after the aggregate by a row count, rather than
    # by a filter before it, which Catalyst would answer by deriving region
    # and bucket a second time inside the filter.
    return (
        df.groupBy(F.col("region"), bucket.alias("bucket"))
        .agg(
            F.count(F.when(keyed, F.lit(1))).alias("_rows"),
            F.count(F.col("accession_id")).alias("volume"),
            F.count(F.when(match, F.col("accession_id"))).alias("count"),
        )
        .filter(F.col("_rows") > 0)
        .drop("_rows")
    )


def prevalence_cells(counts: DataFrame) -> DataFrame:
    """Add the whole percent ``pct`` to (region, bucket, volume, count) rows."""
    return counts.select(
        "region", "bucket",
        F.col("volume").cast("bigint").alias("volume"),
        F.col("count").cast("bigint").alias("count"),
        percent_half_even(F.col("count"), F.col("volume")).alias("pct"),
    )


def clip_to_first_seen(cells: DataFrame) -> DataFrame:
    """Drop buckets before the first one in which any cell has ``pct > 0``;
    empty when no cell does. The first bucket is a one-row broadcast."""
    first = cells.agg(F.min(F.when(F.col("pct") > 0, F.col("bucket"))).alias("_first"))
    return (
        cells.crossJoin(F.broadcast(first))
        .filter(F.coalesce(F.col("bucket") >= F.col("_first"), F.lit(False)))  # keeps the filter here, so both sides read one aggregate
        .drop("_first")
    )


def region_prevalence(df: DataFrame, globs: Sequence[str], step: str = "week",
                      start: str | None = None, end: str | None = None,
                      clip: bool = False, own_lab_only: bool = False) -> DataFrame:
    """Share of each region's sequences per bucket that belong to the globs.

    Time bounds and the own-lab restriction limit both volume and count; the
    globs limit only the count. Returns ``region, bucket, volume, count, pct``.
    """
    df = filter_time_range(df, step, start, end)
    if own_lab_only:
        df = filter_own_lab(df)
    cells = prevalence_cells(prevalence_counts(df, globs, step))
    return clip_to_first_seen(cells) if clip else cells


def lineage_counts(df: DataFrame, step: str = "week", by: Sequence[str] = ()) -> DataFrame:
    """Rows per (by..., bucket, lineage_group), NULL bucket and group kept."""
    bucket = F.col(time_bucket(step))
    return df.groupBy(*by, bucket.alias("bucket"), "lineage_group").agg(
        F.count(F.lit(1)).alias("count"))


def lineage_share_from_counts(counts: DataFrame, cutoff: float = 0.01, by: Sequence[str] = (),
                              other: str = OTHER_LABEL) -> DataFrame:
    """Lump rare groups and take each label's share of its bucket.

    The cutoff is taken over all counted rows (NULL groups and buckets
    included); NULL groups are lumped too; NULL buckets are then dropped.
    Returns ``by..., bucket, lineage, count, share``.
    """
    by = list(by)
    labelled = lump_labels(counts, "lineage_group", "count", cutoff, "lineage", other)
    keyed = None
    for k in by + ["bucket"]:
        c = F.col(k).isNotNull()
        keyed = c if keyed is None else keyed & c
    # NULL keys are dropped by a count after the aggregate: a filter on the
    # keys would be pushed into the shared counts and stop their reuse.
    summed = (
        labelled.groupBy(*by, "bucket", "lineage")
        .agg(F.sum("count").cast("bigint").alias("count"), F.count(F.when(keyed, F.lit(1))).alias("_rows"))
        .filter(F.col("_rows") > 0).drop("_rows")
    )
    return share_within(summed, by + ["bucket"]).select(*by, "bucket", "lineage", "count", "share")


def lineage_share(df: DataFrame, cutoff: float = 0.01, step: str = "week",
                  start: str | None = None, end: str | None = None,
                  other: str = OTHER_LABEL) -> DataFrame:
    """Share of each lineage group per bucket, rare groups lumped as ``other``.

    The cutoff applies to the whole filtered period, not to each bucket.
    """
    df = filter_time_range(df, step, start, end)
    return lineage_share_from_counts(lineage_counts(df, step), cutoff, (), other)


def relabel_lineages(df: DataFrame, cutoff: float = 0.01, other: str = OTHER_LABEL,
                     label: str = "lineage_prepared") -> DataFrame:
    """Every row with its lumped chart label in ``label``."""
    counts = df.groupBy("lineage_group").agg(F.count(F.lit(1)).alias("count"))
    labels = lump_labels(counts, "lineage_group", "count", cutoff, label, other)
    kept = labels.filter(F.col(label) == F.col("lineage_group")).select("lineage_group", F.lit(True).alias("_kept"))
    return (
        df.join(F.broadcast(kept), on="lineage_group", how="left")
        .withColumn(label, F.when(F.col("_kept"), F.col("lineage_group")).otherwise(F.lit(other)))
        .drop("_kept")
    )


def other_breakdown(df: DataFrame, cutoff: float = 0.01, other: str = OTHER_LABEL) -> DataFrame:
    """Original groups lumped into ``other`` (NULL left out), with row counts."""
    counts = df.groupBy("lineage_group").agg(F.count(F.lit(1)).alias("count"))
    labels = lump_labels(counts, "lineage_group", "count", cutoff, "lineage", other)
    return (
        labels.filter((F.col("lineage") == F.lit(other)) & F.col("lineage_group").isNotNull())
        .select("lineage_group", F.col("count").cast("bigint").alias("count"))
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pivot_region_time(cells: DataFrame, buckets: Sequence[str], value: str = "pct") -> DataFrame:
    """Region x bucket matrix of ``value``; absent cells are 0, so 'not
    sequenced' looks like 'not found'. The bucket list fixes the columns."""
    wide = cells.groupBy("region").pivot("bucket", list(buckets)).agg(F.first(value))
    return wide.select("region", *[F.coalesce(F.col(_quoted(b)), F.lit(0)).alias(b) for b in buckets])


def pivot_time_lineage(shares: DataFrame, labels: Sequence[str], value: str = "share") -> DataFrame:
    """Bucket x lineage-label matrix of ``value``; absent cells are 0. Column
    names are data values such as ``BA.1.*``, quoted where referenced."""
    wide = shares.groupBy("bucket").pivot("lineage", list(labels)).agg(F.first(value))
    return wide.select("bucket", *[F.coalesce(F.col(_quoted(x)), F.lit(0.0)).alias(x) for x in labels])
