"""Date parsing and time buckets for collection and submission dates.

Dump dates are free text: full days, bare months or years and impossible
days all occur, so every parse is strict and returns NULL instead of
guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from genosurv.functions.text import first_match

_FULL_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_ONLY = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
_YEAR_ONLY = r"^[0-9]{4}\z"


def strict_date(c: Column) -> Column:
    """The date when the text is exactly a valid ``YYYY-MM-DD`` day, else NULL.

    The regex admits only the full-day shape; the cast then rejects
    impossible days such as ``2022-02-30``.
    """
    return F.when(c.rlike(_FULL_DAY), c.try_cast("date"))


def collection_month(c: Column) -> Column:
    """First ``dddd-dd`` run in the text, unvalidated (``2022-02-30`` -> ``2022-02``)."""
    return first_match(c, r"([0-9]{4}-[0-9]{2})")


def iso_week_label(d: Column) -> Column:
    """ISO week-year and week of a date as ``YYYY-Www``; NULL for NULL."""
    year = F.extract(F.lit("YEAROFWEEK"), d).cast("string")
    week = F.lpad(F.weekofyear(d).cast("string"), 2, "0")
    return F.when(d.isNotNull(), F.concat(year, F.lit("-W"), week))


def collection_week(c: Column) -> Column:
    """ISO week label of a full collection date; partial or invalid dates give NULL."""
    return iso_week_label(strict_date(c))


def date_precision(c: Column) -> Column:
    """How precise a collection date is: day, month, year, missing or invalid."""
    return (
        F.when(c.isNull(), "missing")
        .when(strict_date(c).isNotNull(), "day")
        .when(c.rlike(_MONTH_ONLY), "month")
        .when(c.rlike(_YEAR_ONLY), "year")
        .otherwise("invalid")
    )


def dump_date(source_file: Column) -> Column:
    """The dump date written as ``YYYY_MM_DD`` in an archive name."""
    stamp = F.regexp_extract(source_file, r"([0-9]{4}_[0-9]{2}_[0-9]{2})", 1)
    return F.try_to_date(F.nullif(stamp, F.lit("")), "yyyy_MM_dd")


def time_bucket(step: str) -> str:
    """Name of the bucket column for a step: ``day``, ``week`` or ``month``."""
    try:
        return {"day": "collection_date", "week": "collection_week", "month": "collection_month"}[step]
    except KeyError:
        raise ValueError(f"step must be day, week or month, not {step!r}") from None
