"""Early warnings of lineage groups that rise faster than their recent share explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALARMS = "region string, lineage_group string, collection_week string, count long, expected double, score double"


def rising_groups(counts: np.ndarray, totals: np.ndarray, memory: int = 8, slack: float = 0.5, limit: float = 4.0) -> list[tuple[int, int, float, float]]:
    """Row, week, expected count and score of each alarm; ``counts`` has a row for each group and a column for each week.

    A score adds up by how much each week exceeds what the share of the last
    ``memory`` weeks explains, in standard deviations, less ``slack``. It never
    falls below 0 and starts again after an alarm, which is a score above ``limit``.
    """
    score, alarms = np.zeros(len(counts)), []
    for week in range(1, len(totals)):
        recent = slice(max(0, week - memory), week)
        expected = totals[week] * counts[:, recent].sum(axis=1) / totals[recent].sum()
        score = np.maximum(0.0, score + (counts[:, week] - expected) / np.sqrt(expected + 1) - slack)
        for row in np.flatnonzero(score > limit):
            alarms.append((int(row), week, float(expected[row]), float(score[row])))
        score[score > limit] = 0
    return alarms


def lineage_alarms(df: DataFrame, memory: int = 8, slack: float = 0.5, limit: float = 4.0) -> DataFrame:
    """Alarms of each region and lineage group, over the weeks in which the region has sequences.

    ``df`` has enriched rows. Sequences are counted first, so a region's task gets
    one row for each week and group, however many sequences it has. Sequences
    without a group count in the region's totals only.
    """
    keyed = df.filter(F.col("region").isNotNull() & F.col("collection_week").isNotNull())
    counts = keyed.groupBy("region", "collection_week", "lineage_group").agg(F.count(F.lit(1)).alias("count"))

    def watch(rows: pd.DataFrame) -> pd.DataFrame:
        totals = rows.groupby("collection_week")["count"].sum().sort_index()
        groups = rows.dropna(subset="lineage_group").pivot(index="lineage_group", columns="collection_week", values="count")
        groups = groups.reindex(columns=totals.index).fillna(0)
        found = rising_groups(groups.to_numpy(float), totals.to_numpy(float), memory, slack, limit)
        names = [c.split()[0] for c in ALARMS.split(", ")]
        region, cells = rows["region"].iloc[0], groups.to_numpy(int)
        return pd.DataFrame([(region, groups.index[g], totals.index[w], cells[g, w], e, s) for g, w, e, s in found], columns=names)

    return counts.groupBy("region").applyInPandas(watch, ALARMS)
