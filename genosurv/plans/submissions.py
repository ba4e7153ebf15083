"""Packages for submission to a sequence database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genosurv.operators.submission import combine_package
from genosurv.session import run_dir
from genosurv.sources.fasta import scan_fasta
from genosurv.sources.sinks import write_json

#: Metadata members of a package's objects; the sequence follows.
PACKAGE_COLUMNS = ("accession_id", "virus_name", "location", "collection_date")


def combine_submission_package(metadata: DataFrame, fasta: str | Sequence[str], output: str | None = None) -> DataFrame:
    """Write the JSON package of all metadata rows that have a sequence in the FASTA files, and read it back."""
    spark: SparkSession = metadata.sparkSession
    package = combine_package(metadata, scan_fasta(spark, fasta), PACKAGE_COLUMNS)
    folder = write_json(package, output or run_dir(spark, "submission_package"))
    return spark.read.schema(package.schema).json(folder)
