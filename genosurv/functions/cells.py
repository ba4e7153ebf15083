"""Spreadsheet cells: text conversion and repair of dates Excel stored badly.

A decoded cell is ``struct<text string, number double, stamp timestamp_ntz>``
with at most one member set; all members NULL is a blank cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of Excel serial numbers as the registry cleaner counts them.
EXCEL_BASE_DATE = "1899-12-30"
# Years in which a date cell really holds an age in days (1900) or a birth year (1905).
DAY_COUNT_YEARS = (1900, 1905)
# Serial numbers strictly between these bounds are sample dates.
SERIAL_LOW, SERIAL_HIGH = 5000, 50000

_FULL_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLUS_DIGITS = r"^\+?[0-9]+\z"


def number_text(n: Column) -> Column:
    """Whole numbers as plain digits (``44562.0`` -> ``44562``), others as the
    shortest decimal text that reads back to the same double, never with an exponent."""
    text = F.abs(n).cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.replace(F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", ""), F.lit("."), F.lit(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.substring(F.concat(digits, F.repeat(F.lit("0"), exponent)), F.lit(1), exponent + 1)
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit("")))
    plain = F.when(~text.contains("E"), F.regexp_replace(text, r"\.0$", "")).when(exponent < 0, small).otherwise(large)
    return F.concat(F.when(n < 0, F.lit("-")).otherwise(F.lit("")), plain)


def cell_text(cell: Column) -> Column:
    """Text of a decoded cell: text unchanged, numbers as in ``number_text``,
    stamps as their calendar date ``YYYY-MM-DD``; blanks give ``''``."""
    return F.coalesce(
        cell.getField("text"),
        number_text(cell.getField("number")),
        F.date_format(cell.getField("stamp").cast("date"), "yyyy-MM-dd"),
        F.lit(""),
    )


def plain_text(c: Column) -> Column:
    """Text of a plain string or integer column; NULL gives ``''``."""
    return F.coalesce(c.cast("string"), F.lit(""))


def _as_day(t: Column) -> Column:
    return F.when(t.rlike(_FULL_DAY), t.try_cast("date"))


def repair_kind(t: Column) -> Column:
    """Which repair applies to the text: ``days``, ``serial`` or NULL (none)."""
    day = _as_day(t)
    serial = _serial_value(t)
    return (
        F.when(F.year(day).isin(*DAY_COUNT_YEARS), F.lit("days"))
        .when((serial > SERIAL_LOW) & (serial < SERIAL_HIGH), F.lit("serial"))
    )


def _serial_value(t: Column) -> Column:
    digits = F.regexp_replace(t, r"^\+", "")
    return F.when(t.rlike(_PLUS_DIGITS), digits.try_cast("decimal(38,0)"))


def repair_excel_date(t: Column) -> Column:
    """Repair a date-like registry text.

    An exact ``YYYY-MM-DD`` day in 1900 or 1905 becomes its day count after
    the Excel base date (an age or a birth year); an optional ``+`` and ASCII
    digits ``n`` with 5000 < n < 50000 become the base date plus ``n`` days;
    everything else is returned unchanged.
    """
    base = F.lit(EXCEL_BASE_DATE).cast("date")
    day = _as_day(t)
    serial = _serial_value(t)
    return (
        F.when(F.year(day).isin(*DAY_COUNT_YEARS), F.datediff(day, base).cast("string"))
        .when((serial > SERIAL_LOW) & (serial < SERIAL_HIGH),
              F.date_format(F.date_add(base, serial.cast("int")), "yyyy-MM-dd"))
        .otherwise(t)
    )
