"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genosurv.session import run_dir


def stored(rows: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write the rows to a fresh shared folder and read them back, so that a lost executor loses no work."""
    spark = rows.sparkSession
    path = run_dir(spark, job)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, job: str) -> DataFrame:
    """Store whole rows as ``document`` beside a number of their own, ``row``, since ids may be missing or shared."""
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), job, "zstd")
