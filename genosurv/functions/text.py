"""Text cleaning helpers shared by the dump and registry columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a dump reader treats as missing values (exact match, no trimming).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Unicode whitespace plus the information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def null_missing(c: Column) -> Column:
    """NULL when the cell is one of the missing-value tokens, else the cell."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def present(c: Column) -> Column:
    """True when the raw cell holds a value (not NULL, not a missing token).

    Filters on raw dump columns add this guard instead of reading the
    cleaned column, so they stay exact and Spark can push them into the scan.
    """
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS)


def first_match(c: Column, pattern: str, group: int = 1) -> Column:
    """The group of the first regex match, or NULL when nothing matches."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def collapse_whitespace(c: Column) -> Column:
    """Each run of whitespace becomes one space; the ends are stripped.

    NULL becomes the empty string, as spreadsheet blanks do.
    """
    collapsed = F.regexp_replace(F.coalesce(c, F.lit("")), WHITESPACE_RUN, " ")
    return F.btrim(collapsed, F.lit(" "))
