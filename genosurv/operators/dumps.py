"""Successive metadata dumps: choosing versions, snapshots and change audits.

A dump is identified by its ``source_file``; its date is the ``YYYY_MM_DD``
stamp in that name. Within one dump an accession may occur several times:
the version with the greatest submission date wins, then the greatest
virus name, then the remaining columns, so the choice is deterministic and
exact repeats collapse.

Versions are chosen with ``max`` over a struct whose leading fields are the
ordering keys. That is an ordinary aggregate with a map-side partial step,
so an accession repeated very often is reduced to one row per task before
the shuffle instead of being sorted as one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genosurv.functions.dates import dump_date
from genosurv.sources.metadata import METADATA_COLUMNS

VERSION_KEYS = ("submission_date", "virus_name")


def with_dump_date(df: DataFrame) -> DataFrame:
    """Add ``dump_date`` parsed from ``source_file``."""
    return df.withColumn("dump_date", dump_date(F.col("source_file")))


def _version_struct(columns: Sequence[str], leading: Sequence[str]) -> Column:
    rest = [c for c in columns if c not in leading]
    return F.struct(*[F.col(c) for c in list(leading) + rest])


def choose_per_dump(df: DataFrame, columns: Sequence[str] = METADATA_COLUMNS) -> DataFrame:
    """One version per (accession_id, source_file), with ``dump_date``."""
    v = _version_struct(columns, VERSION_KEYS)
    chosen = df.groupBy("accession_id", "source_file").agg(F.max(v).alias("_v"))
    return with_dump_date(chosen.select(*[F.col("_v")[c].alias(c) for c in columns]))


def latest_versions(df: DataFrame, columns: Sequence[str] = METADATA_COLUMNS, within: Sequence[str] = ()) -> DataFrame:
    """One row per accession: its chosen version from the latest dump containing it.

    Columns in ``within``, which follow from the accession, are grouped by and kept as well.
    """
    dated = with_dump_date(df)
    v = _version_struct(["dump_date", *columns], ("dump_date", *VERSION_KEYS))
    latest = dated.groupBy(*within, "accession_id").agg(F.max(v).alias("_v"))
    return latest.select(*within, *[F.col("_v")[c].alias(c) for c in columns])


def first_seen(df: DataFrame) -> DataFrame:
    """Earliest dump date of each accession across all dumps."""
    return with_dump_date(df).groupBy("accession_id").agg(F.min("dump_date").alias("first_dump_date"))


#: Rows of a dump that are sent to every executor to be merged into a stored table.
BROADCAST_ROWS = 100_000


def upsert_dump(stored: DataFrame, dump: DataFrame, columns: Sequence[str] = METADATA_COLUMNS, within: Sequence[str] = ()) -> DataFrame:
    """Merge one dump into a table; both have one row for each accession.

    The later dump's version wins, also where an older dump arrives last. A small
    dump goes to the stored rows, which then need no shuffle. ``within`` is as in
    ``latest_versions``.
    """
    if dump.count() > BROADCAST_ROWS:
        return latest_versions(stored.unionByName(dump), columns, within)
    v = _version_struct(["dump_date", *columns, *within], ("dump_date", *VERSION_KEYS))
    old, new = (with_dump_date(df).select("accession_id", v.alias(name)) for df, name in ((stored, "_old"), (dump, "_new")))
    kept = old.join(F.broadcast(new), "accession_id", "left").select(F.greatest("_old", "_new").alias("_v"))
    known = old.select("accession_id").join(F.broadcast(new.select("accession_id")), "accession_id", "left_semi")
    added = new.join(known, "accession_id", "left_anti").select(F.col("_new").alias("_v"))
    return kept.unionByName(added).select(*[F.col("_v")[c].alias(c) for c in [*within, *columns]])


def changed_columns(current: DataFrame, previous_prefix: str, columns: Sequence[str]) -> Column:
    """Array of the names of columns whose value differs, NULL-safe, between
    ``c`` and ``<previous_prefix>c``."""
    return F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(previous_prefix + c)), F.lit(c)) for c in columns
    ]))


def versions_as_of(df: DataFrame, columns: Sequence[str] = METADATA_COLUMNS) -> DataFrame:
    """The version of each accession that was current at the date of every dump, with that date as ``as_of``.

    An accession appears from its first dump on. All dates come from one pass:
    each version is repeated for the dumps until the next version replaced it.
    """
    dated = with_dump_date(df)
    v = _version_struct(["dump_date", *columns], ("dump_date", *VERSION_KEYS))
    chosen = dated.groupBy("accession_id", "dump_date").agg(F.max(v).alias("_v"))
    following = F.lead("dump_date").over(Window.partitionBy("accession_id").orderBy("dump_date"))
    dates = dated.agg(F.sort_array(F.collect_set("dump_date")).alias("_dates"))
    current = F.filter("_dates", lambda d: (d >= F.col("dump_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return (
        chosen.withColumn("_next", following).crossJoin(F.broadcast(dates))
        .select(F.explode(current).alias("as_of"), *[F.col("_v")[c].alias(c) for c in columns])
    )
