"""Counts, frequency tables, cutoffs and lumping of rare values.

Every operator here first reduces the sequence rows to one row per group
with a partial (map-side) aggregate, so a dominant value or region costs one
row per task before the shuffle. Totals, cutoffs and running sums are then
computed on those small aggregates.

Totals follow the surveillance convention: they include rows whose value is
NULL, so frequencies of the non-NULL values may sum to less than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Label of lineage groups lumped together because they are rarer than the cutoff.
OTHER_LABEL = "Другое"


def percent_half_even(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half to even, as an int, computed in
    exact integer arithmetic (1 of 8 -> 12, 3 of 8 -> 38, 1 of 200 -> 0).
    A zero or NULL total gives NULL."""
    num = count.cast("bigint") * F.lit(100)
    den = total.cast("bigint")
    q = F.floor(num / den).cast("bigint")
    r = num - q * den
    up = (r * 2 > den) | ((r * 2 == den) & (q % 2 == 1))
    return F.when(den > 0, (q + F.when(up, 1).otherwise(0)).cast("int"))


def count_by(df: DataFrame, keys: Sequence[str], column: str | None = None,
             name: str = "count") -> DataFrame:
    """Rows (or non-NULL ``column`` values) per group; NULL keys are dropped."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    if cond is not None:
        df = df.filter(cond)
    measure = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


def total_rows(df: DataFrame, name: str = "total") -> DataFrame:
    """One-row frame with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def frequent_values(df: DataFrame, column: str, cutoff: float) -> DataFrame:
    """Values with count / total >= cutoff, where total counts every row.

    Returns ``column``, ``count`` and ``frequency``.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = total_rows(df)
    return (
        counts.filter(F.col(column).isNotNull()).crossJoin(F.broadcast(total))
        .withColumn("frequency", F.col("count") / F.col("total"))
        .filter(F.col("frequency") >= F.lit(cutoff))
        .select(column, "count", "frequency")
    )


def lump_labels(counts: DataFrame, value: str, count: str, cutoff: float,
                label: str = "lineage", other: str = OTHER_LABEL) -> DataFrame:
    """Add ``label``: the value when its share of all counted rows reaches
    ``cutoff``, else ``other`` (NULL values included).

    The value totals are a window over the aggregate partitioned by value
    (a hot value has one row per other key there), and the grand total is a
    one-row aggregate of the same counts, so the input is aggregated once.
    """
    total = counts.agg(F.sum(count).alias("_total"))
    kept = F.col(value).isNotNull() & (F.col("_n") / F.col("_total") >= F.lit(cutoff))
    return (
        counts.withColumn("_n", F.sum(count).over(Window.partitionBy(value)))
        .crossJoin(F.broadcast(total))
        .withColumn(label, F.when(kept, F.col(value)).otherwise(F.lit(other)))
        .drop("_n", "_total")
    )


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Frequency table of ``column`` over all rows.

    One row per non-NULL value: ``value, count, total, frequency,
    cum_frequency, rank``; order is count descending, then value ascending.
    The total, running sum and rank are one window stage over the table of
    distinct values, whose size is bounded by the vocabulary of the column,
    not by the number of rows. The NULL value (counted in the total) sorts
    after every other value and is dropped last.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.col("value").isNull(), F.desc("count"), F.asc("value"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return (
        counts.select(
            "value", "count",
            F.sum("count").over(everything).alias("total"),
            F.sum("count").over(running).alias("_running"),
            F.row_number().over(order).alias("rank"),
        )
        .filter(F.col("value").isNotNull())
        .select("value", "count", "total", (F.col("count") / F.col("total")).alias("frequency"),
                (F.col("_running") / F.col("total")).alias("cum_frequency"), "rank")
    )


def grouped_frequency_table(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Frequency table of ``column`` within each group of ``by``.

    Rows with a NULL group key are dropped. Per group, ``total`` counts all
    its rows (NULL values included); one row per non-NULL value carries
    ``count``, ``frequency`` and ``cum_frequency`` (running sum in order count
    descending, value ascending). A group whose values are all NULL keeps one
    row with its total and NULL elsewhere.
    """
    by = list(by)
    keyed = df
    for k in by:
        keyed = keyed.filter(F.col(k).isNotNull())
    counts = keyed.groupBy(*by, F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    group = Window.partitionBy(*by)
    counts = (
        counts.withColumn("total", F.sum("count").over(group))
        .withColumn("_non_null", F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).over(group))
        .filter(F.col("value").isNotNull() | F.col("_non_null").isNull())
    )
    order = group.orderBy(F.desc("count"), F.asc("value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.col("value").isNotNull()
    return counts.select(
        *by, "value", "total",
        F.when(present, F.col("count")).alias("count"),
        F.when(present, F.col("count") / F.col("total")).alias("frequency"),
        F.when(present, F.sum("count").over(order) / F.col("total")).alias("cum_frequency"),
    )


def share_within(df: DataFrame, by: Sequence[str], count: str = "count", name: str = "share") -> DataFrame:
    """Each row's share of its group's count (a normalised stack)."""
    return df.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(*by)))
