"""Growth of lineage groups: how their odds change from week to week."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.functions.dates import strict_date


def logistic_slope(weeks: np.ndarray, members: np.ndarray, totals: np.ndarray) -> float | None:
    """Slope of the maximum-likelihood logistic curve through weekly counts.

    None where no single finite slope is best: members and others must overlap
    in time, otherwise a steeper curve always fits better.
    """
    inside, outside = weeks[members > 0], weeks[totals > members]
    if not len(inside) or not len(outside) or inside.max() <= outside.min() or outside.max() <= inside.min():
        return None
    x = np.stack([np.ones(len(weeks)), weeks - np.average(weeks, weights=totals)], 1)

    def likelihood(w: np.ndarray) -> float:
        return float(members @ (x @ w) - totals @ np.logaddexp(0, x @ w))

    share = members.sum() / totals.sum()
    at = np.array([np.log(share / (1 - share)), 0.0])
    for _ in range(200):
        chance = 1 / (1 + np.exp(-(x @ at)))
        spread = x.T @ (x * (totals * chance * (1 - chance))[:, None])
        step = np.linalg.solve(spread, x.T @ (members - totals * chance))
        if np.abs(step).max() < 1e-10:
            break
        while likelihood(at + step) < likelihood(at) - 1e-9 * totals.sum() and np.abs(step).max() > 1e-12:
            step /= 2
        at = at + step
    return float(at[1])


def lineage_growth(df: DataFrame, weeks: int = 12) -> DataFrame:
    """Weekly growth of each lineage group's log odds over the latest ``weeks``.

    Rows without a full collection date are left out; rows without a group count
    among the others. Returns ``lineage_group``, ``sequences`` and ``growth``.
    Rows are reduced to weekly counts first; a fit sees ``weeks`` numbers.
    """
    monday = F.date_trunc("week", strict_date(F.col("collection_date"))).cast("date")
    week = F.floor(F.datediff(monday, F.lit("1970-01-05").cast("date")) / 7).cast("int")
    counts = df.select(week.alias("week"), "lineage_group").filter(F.col("week").isNotNull()).groupBy("week", "lineage_group").count()
    last = counts.agg(F.max("week").alias("last"))
    recent = counts.crossJoin(F.broadcast(last)).filter(F.col("week") > F.col("last") - F.lit(weeks))
    totals = recent.groupBy("week").agg(F.sum("count").alias("total")).agg(
        F.collect_list(F.struct("week", "total")).alias("totals"))
    groups = recent.filter(F.col("lineage_group").isNotNull()).groupBy("lineage_group").agg(
        F.sum("count").alias("sequences"), F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("own"))
    aligned = groups.crossJoin(F.broadcast(totals)).select(
        "lineage_group", "sequences", F.col("totals.week").alias("weeks"), F.col("totals.total").alias("totals"),
        F.transform("totals.week", lambda w: F.coalesce(F.try_element_at("own", w), F.lit(0))).alias("members"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            slopes = [logistic_slope(*(np.asarray(v, float) for v in r)) for r in zip(rows.weeks, rows.members, rows.totals, strict=True)]
            yield pd.DataFrame({"lineage_group": rows.lineage_group, "sequences": rows.sequences, "growth": pd.array(slopes, "Float64")})

    fitted = aligned.mapInPandas(fit, "lineage_group string, sequences bigint, growth double")
    return fitted.withColumn("growth", F.round("growth", 6))
