"""Estimates of how many sequences recent weeks will reach once late submissions arrive.

Samples reach a dump weeks after they were collected. How much each further week
of delay used to add to older weeks gives the factors by which recent weeks will
still grow. Only counts by week and delay are needed, so the sequences are
reduced to them in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genosurv.functions.dates import strict_date


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def nowcast(df: DataFrame) -> DataFrame:
    """``as_of``, ``region``, ``collection_week``, its ``sequences`` and how many are ``expected`` in the end.

    ``df`` has enriched rows with the date ``as_of`` at which each was current;
    several dates are estimated side by side. Rows count if they have a region,
    exact dates, and a submission neither before collection nor after the last
    week that had ended before ``as_of``.
    """
    collected, submitted = strict_date(F.col("collection_date")), strict_date(F.col("submission_date"))
    rows = df.filter(F.col("region").isNotNull() & (submitted >= collected)).select(
        "as_of", "region", "collection_week", _monday(collected).alias("week"), _monday(submitted).alias("sent"), (F.date_sub(_monday(F.col("as_of")), 7)).alias("last"))
    weeks = lambda a, b: F.floor(F.datediff(a, b) / 7).cast("int")
    cells = (
        rows.filter("sent <= last")
        .groupBy("as_of", "region", "collection_week", weeks("last", "week").alias("age"), weeks("sent", "week").alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A week counts towards a delay's factor if it is old enough to have had it. Rows that had arrived
    # sooner are those of a shorter delay, less all rows of younger weeks, as none waits longer than its age.
    weeks_apart = cells.select("as_of", F.explode(F.array(
        F.struct(F.col("delay").alias("weeks"), F.col("n").alias("added"), F.col("n").alias("sooner")),
        F.struct(F.col("age").alias("weeks"), F.lit(0).cast("long").alias("added"), (-F.col("n")).alias("sooner")))).alias("x"))
    sums = weeks_apart.groupBy("as_of", "x.weeks").agg(F.sum("x.added").alias("added"), F.sum("x.sooner").alias("sooner"))
    before = Window.partitionBy("as_of").orderBy("weeks").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("sooner", F.sum("sooner").over(before))
    growth = F.when((F.col("weeks") > 0) & (F.col("sooner") > 0), 1 + F.col("added") / F.col("sooner")).otherwise(1.0)
    factors = sums.groupBy("as_of").agg(F.sort_array(F.collect_list(F.struct("weeks", growth.alias("growth")))).alias("factors"))

    found = cells.groupBy("as_of", "region", "collection_week", "age").agg(F.sum("n").alias("sequences"))
    later = F.filter("factors", lambda f: f["weeks"] > F.col("age"))
    factor = F.aggregate(later, F.lit(1.0), lambda done, f: done * f["growth"])
    return found.join(F.broadcast(factors), "as_of").select("as_of", "region", "collection_week", "sequences", (F.col("sequences") * factor).alias("expected"))


def nowcast_errors(estimates: DataFrame) -> DataFrame:
    """How far estimates of earlier dates were off, against the counts as of the latest one.

    For each date: the ``cells`` that it estimated, their ``latest`` sequences,
    and the sums of absolute errors of the estimates (``expected_error``) and of
    the plain counts of that date (``count_error``).
    """
    newest = F.broadcast(estimates.agg(F.max("as_of").alias("newest")))
    dated = estimates.crossJoin(newest)
    latest = dated.filter("as_of = newest").select("region", "collection_week", F.col("sequences").alias("latest"))
    compared = dated.filter("as_of < newest").join(latest, ["region", "collection_week"], "left").fillna(0, ["latest"])
    return compared.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("latest").alias("latest"),
        F.sum(F.abs(F.col("expected") - F.col("latest"))).alias("expected_error"),
        F.sum(F.abs(F.col("sequences") - F.col("latest"))).alias("count_error"))
