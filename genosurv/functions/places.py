"""Places and laboratories derived from virus names and locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from genosurv.functions.text import first_match

# Marker inside a virus name of sequences produced by the institute's own laboratory.
OWN_LAB_MARKER = "-IRC-"

_REGEX_META = set(".^$*+?()[]{}|\\")


def region_code(virus_name: Column, location: Column, country: str = "Russia",
                overrides: Sequence[str] = ("Crimea",)) -> Column:
    """Region code of a sequence.

    A location containing an override word (``Crimea``) yields that word;
    otherwise the 1-3 capitals between ``<country>/`` and ``-`` in the virus
    name; otherwise NULL.
    """
    code = first_match(virus_name, rf"\Q{country}/\E([A-Z]{{1,3}})-")
    expr = None
    for word in overrides:
        cond = F.coalesce(location.contains(word), F.lit(False))
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    return code if expr is None else expr.otherwise(code)


def own_lab_flag(virus_name: Column, marker: str = OWN_LAB_MARKER) -> Column:
    """Whether the virus name carries the own-laboratory marker; NULL stays NULL."""
    return virus_name.contains(marker)


def location_country(location: Column) -> Column:
    """Text between the first and second ``/`` of a location, trimmed; NULL when
    the location has fewer than two slashes."""
    parts = F.split(location, "/")
    return F.when(F.size(parts) >= 3, F.regexp_replace(F.get(parts, 1), r"(?U)^\s+|\s+\z", ""))


def place_predicate(location: Column, pattern: str) -> Column:
    """Case-sensitive search for a place: a substring test for plain words,
    a regex search when the pattern has metacharacters."""
    if _REGEX_META & set(pattern):
        return location.rlike(pattern)
    return location.contains(pattern)


def any_place(location: Column, patterns: Sequence[str]) -> Column:
    """OR of the place tests; NULL for a NULL location. As a filter condition
    it can be pushed into the Parquet scan."""
    cond = None
    for p in dict.fromkeys(patterns):
        q = place_predicate(location, p)
        cond = q if cond is None else (cond | q)
    return F.lit(True) if cond is None else cond


def matches_any_place(location: Column, patterns: Sequence[str]) -> Column:
    """True when the location contains any pattern; NULL never matches."""
    if not patterns:
        return F.lit(True)
    return F.coalesce(any_place(location, patterns), F.lit(False))
