"""Row filters on sequence metadata.

Filters build one Catalyst predicate. Plain lineage names and ``prefix*``
globs become equality and prefix tests, which Spark pushes into the
Parquet scan; only real patterns fall back to an anchored regex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.functions import lineage, places
from genosurv.functions.dates import time_bucket
from genosurv.functions.text import present


def filter_location(df: DataFrame, patterns: Sequence[str], column: str = "location") -> DataFrame:
    """Rows whose location contains any pattern (case-sensitive).

    Exact on raw or cleaned rows (missing tokens never match); applied to a
    raw scan, the substring tests reach the Parquet reader.
    """
    if not patterns:
        return df
    c = F.col(column)
    return df.filter(present(c) & places.any_place(c, patterns))


def filter_lineage(df: DataFrame, globs: Sequence[str], column: str = "pango_lineage") -> DataFrame:
    """Rows whose whole lineage matches any shell-style glob; NULL and missing
    tokens never match. Exact on raw or cleaned rows; applied to a raw scan,
    equality and prefix tests reach the Parquet reader."""
    if not globs:
        return df
    c = F.col(column)
    return df.filter(present(c) & lineage.any_glob(c, globs))


def filter_metadata(df: DataFrame, locations: Sequence[str] = (), globs: Sequence[str] = ()) -> DataFrame:
    """Location filter AND lineage filter; an empty list adds no condition."""
    return filter_lineage(filter_location(df, locations), globs)


def filter_time_range(df: DataFrame, step: str = "week", start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Rows whose bucket lies between the inclusive bounds, compared as text.

    ``step`` picks the bucket: ``day`` (raw collection date text), ``week``
    or ``month``. Any bound drops NULL buckets.
    """
    c = F.col(time_bucket(step))
    if start is not None:
        df = df.filter(c >= F.lit(start))
    if end is not None:
        df = df.filter(c <= F.lit(end))
    return df


def project_columns(df: DataFrame, columns: Sequence[str] = (), drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns (all when none are named) and drop helper columns.

    Selecting early lets Spark read only those columns from the scan.
    """
    out = df.select(*columns) if columns else df
    return out.drop(*drop) if drop else out


def filter_own_lab(df: DataFrame) -> DataFrame:
    """Rows produced by the institute's own laboratory."""
    return df.filter(F.col("own_lab"))


def require_globs(globs: Sequence[str]) -> list[str]:
    """Deduplicated globs; an empty list is an error for reports that need one."""
    globs = lineage.unique_globs(globs)
    if not globs:
        raise ValueError("at least one lineage glob is required")
    return globs
