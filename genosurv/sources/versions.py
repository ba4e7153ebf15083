"""Versioned outputs: replace a table without deleting anything.

Every write of an output goes to a fresh folder inside it and is then
published by appending one row to the output's version log
(``<output>/_versions``). Readers take the latest published version, so a
rerun replaces the output for every reader, a stopped run leaves at most an
unpublished folder that nobody reads, and no earlier file is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from genosurv.session import exists

LOG = "_versions"


def new_version(output: str) -> str:
    """A fresh, never-used folder for the next version of ``output``."""
    return f"{output.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, output: str, version: str, **info: str) -> None:
    """Make ``version`` the current version of ``output`` (an append, never a delete)."""
    row = {"version": version, "published": time.time_ns(), **{k: str(v) for k, v in info.items()}}
    spark.createDataFrame([tuple(row.values())], ", ".join(
        f"{k} {'long' if k == 'published' else 'string'}" for k in row)).coalesce(1) \
        .write.mode("append").parquet(f"{output.rstrip('/')}/{LOG}")


def current_version(spark: SparkSession, output: str) -> str | None:
    """Folder of the latest published version of ``output``, or None."""
    path = f"{output.rstrip('/')}/{LOG}"
    if not exists(spark, path):
        return None
    log = spark.read.parquet(path)
    latest = log.orderBy(log["published"].desc(), log["version"].desc()).select("version").first()
    return latest["version"] if latest else None


def write_version(df: DataFrame, output: str, write) -> str:
    """Write ``df`` with ``write(df, folder)`` into a new version of
    ``output``, publish it and return its folder."""
    version = new_version(output)
    write(df, version)
    publish(df.sparkSession, output, version)
    return version
