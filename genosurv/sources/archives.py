"""Scan the metadata member of many compressed dump archives.

Dumps ship as ``.tar.xz`` archives holding ``metadata.tsv`` among other
members (or as a bare ``.tsv.xz``). Spark's text readers cannot decode xz,
so the scan is a Spark job over a DataFrame of archive paths: each task
opens one archive through PyArrow's filesystem layer (local, HDFS or object
stores), decompresses the member as a stream without unpacking the archive and yields Arrow batches
of text rows. Parallelism comes from the number of archives; the rows are
then repartitioned so later stages are not tied to archive boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from genosurv.sources.files import file_opener
from genosurv.sources.metadata import METADATA_COLUMNS

ARCHIVE_COLUMN = "archive"


def _archive_reader(member: str | None, columns: Sequence[str] | None, batch_rows: int):
    """The per-task reader; without ``columns`` it yields each header's names.
    It closes over plain values and imports only the standard library, pandas
    and PyArrow, so executors need nothing else."""
    cols = None if columns is None else list(columns)
    open_file = file_opener()

    def read(batches):
        import io
        import lzma
        import re
        import tarfile

        import pandas as pd

        def snake(header):
            return re.sub(r"[^0-9a-zA-Z]+", "_", header.strip()).strip("_").lower()

        def member_stream(path):
            name = path.rsplit("/", 1)[-1]
            raw = open_file(path)
            if ".tar" in name or name.endswith((".tgz", ".txz")):
                if not member:
                    raise ValueError(f"{path}: a member name is required to read a tar archive")
                tar = tarfile.open(fileobj=raw, mode="r:*")
                for info in tar:
                    if info.name == member or info.name.endswith("/" + member):
                        return tar.extractfile(info)
                raise ValueError(f"{path}: no member {member!r}")
            if name.endswith(".xz"):
                return lzma.open(raw)
            if name.endswith((".tsv", ".csv")):
                return raw
            raise ValueError(f"{path}: unknown archive suffix")

        for batch in batches:
            for path in batch["path"]:
                text = io.TextIOWrapper(member_stream(path), encoding="utf-8", newline="")
                if cols is None:
                    yield pd.DataFrame({"name": [snake(c) for c in pd.read_csv(text, sep="\t", nrows=0).columns]})
                    continue
                chunks = pd.read_csv(text, sep="\t", dtype=str, keep_default_na=False, na_filter=False,
                                     chunksize=batch_rows, quotechar='"', doublequote=True)
                for chunk in chunks:
                    chunk.columns = [snake(c) for c in chunk.columns]
                    out = pd.DataFrame({c: chunk[c] if c in chunk.columns else None for c in cols})
                    out["archive"] = path
                    yield out

    return read


def scan_archives(spark: SparkSession, paths: DataFrame | Sequence[str], member: str | None = "metadata.tsv",
                  columns: Sequence[str] = METADATA_COLUMNS, batch_rows: int = 100_000,
                  partitions: int | None = None) -> DataFrame:
    """Text rows of the metadata member of every archive.

    ``paths`` is a DataFrame with a ``path`` column (for example
    ``spark.read.format("binaryFile").load(glob).select("path")``, which
    lists files without reading them) or a list of paths. Headers are
    mapped to snake_case and bound by name; ``columns`` fixes the output
    schema (absent columns are NULL, extra ones dropped), followed by the
    archive path. Cells stay text; missing tokens are handled downstream.
    """
    if not isinstance(paths, DataFrame):
        paths = spark.createDataFrame([(p,) for p in paths], "path string")
    paths = paths.select("path").distinct()
    n = paths.count()
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField(ARCHIVE_COLUMN, StringType())])
    one_per_task = paths.repartitionByRange(max(n, 1), "path")
    rows = one_per_task.mapInPandas(_archive_reader(member, columns, batch_rows), schema)
    return rows.repartition(partitions) if partitions else rows


def archive_columns(spark: SparkSession, paths: Sequence[str], member: str | None = "metadata.tsv") -> list[str]:
    """Names of all columns that the archives' headers have; only headers are read."""
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartitionByRange(len(paths), "path")
    names = files.mapInPandas(_archive_reader(member, None, 0), "name string").distinct()
    return sorted(r.name for r in names.collect())


def archive_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths of files matching ``pattern``, listed without reading their content."""
    return spark.read.format("binaryFile").load(pattern).select("path")
