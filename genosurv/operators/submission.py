"""Packages of sequences with their metadata, as sequence databases take them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's text cells, each with its length, so that different rows and NULLs never look alike."""
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def combine_package(metadata: DataFrame, records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add to each distinct metadata row the ``sequence`` whose header is exactly its ``virus_name``.

    Rows without a record and records without a row are left out. Rows are distinct
    by all their columns, but only ``columns`` are returned. Of the others only a
    digest is moved between tasks.
    """
    columns = list(columns or metadata.columns)
    named = records.select(F.col("header").alias("virus_name"), "sequence")
    kept = list(dict.fromkeys(["virus_name", *columns]))
    rows = metadata.select(*kept, row_digest([c for c in metadata.columns if c not in kept]).alias("_others")) if set(metadata.columns) - set(kept) else metadata
    wanted = rows.join(named.select("virus_name").distinct(), "virus_name")  # a semi-join would be moved before the digest
    return wanted.distinct().join(named, "virus_name").select(*columns, "sequence")
