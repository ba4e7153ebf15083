"""FASTA files: records of a header line after ``>`` and any number of sequence lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_fasta(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``header`` and ``sequence`` of every record, its lines joined.

    Files are split between records, not lines, so large ones are read by many
    tasks and a record that crosses a split is read once. Headers are kept as
    they are, but for the line break. Blank records are left out.
    """
    records = spark.read.option("lineSep", "\n>").text(paths)
    record = F.regexp_replace("value", "^>", "")  # a file's first record
    header = F.substring_index(record, "\n", 1)
    rest = F.substring(record, F.length(header) + 1, F.length(record))
    rows = records.select(F.regexp_replace(header, "\r$", "").alias("header"), F.translate(rest, "\r\n", "").alias("sequence"))
    return rows.filter("header <> '' OR sequence <> ''")
