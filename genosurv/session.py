"""Session helpers: shared work folder and table locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored tables, stream progress and written reports under
    it, so they survive the loss of any executor. There is no fallback to a
    machine-local folder: set the option on the cluster (or in tests).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder all executors share")
    return path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever filesystem the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/genosurv/{job}/{uuid.uuid4().hex}"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write the rows to a fresh shared folder and read them back, so that a lost executor loses no work."""
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
