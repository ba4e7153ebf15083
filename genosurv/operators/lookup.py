"""Joins with a table of unique keys where many rows may share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys up to which their table is sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Parts into which the rows of one key are dealt otherwise.
SALTS = 16


def look_up(rows: DataFrame, known: DataFrame, keys: Sequence[str], how: str = "left", often: str | None = None) -> DataFrame:
    """Join ``rows`` with ``known``, which has each key once.

    A small table is broadcast after a count. Beyond that, rows of a frequent key
    must reach several tasks. Where ``often`` names a flag of ``known`` that is set
    for few keys, those with many rows, these keys are broadcast and the others
    joined by a shuffle. Else the table is copied for each salt; ``rows`` must then
    come from stored data, as a salt follows from a row's place.
    """
    keys = list(keys)
    if known.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(known), keys, how)
    if often is not None:
        common, rare = F.broadcast(known.filter(often)), known.filter(~F.col(often))
        return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(rare, keys, how))
    copies = known.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    dealt = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")
