"""Delimited-text and Parquet outputs, and reading them back with a schema.

Text outputs are folders of part files written in parallel by the tasks;
row order is not kept. NULL is written as an empty field and an empty
string as ``""``, so both survive a round trip.

Each write makes a new version of the output folder (see
``genosurv.sources.versions``) and returns the version's folder; a rerun
replaces what readers see without deleting earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from genosurv.sources.versions import current_version, write_version

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Rows of a delimited file at most.
FILE_ROWS = 50_000

# Stand-in the reader returns for unquoted empty fields, which become NULL.
_NULL_MARKER = "\u0001"


def write_delimited(df: DataFrame, output: str, sep: str = "\t", compression: str | None = None) -> str:
    """Write headed delimited text as the new version of ``output``; return its folder.

    A file has ``FILE_ROWS`` rows at most, as one task reads it back.
    """
    def write(frame: DataFrame, folder: str) -> None:
        w = frame.write.mode("errorifexists").options(**_TEXT_OPTIONS, maxRecordsPerFile=FILE_ROWS).option("sep", sep)
        if compression:
            w = w.option("compression", compression)
        w.csv(folder)

    return write_version(df, output, write)


def write_tsv(df: DataFrame, output: str, compression: str | None = None) -> str:
    """Tab-separated output with a header; ``compression='gzip'`` is optional."""
    return write_delimited(df, output, "\t", compression)


def write_csv(df: DataFrame, output: str, compression: str | None = None) -> str:
    """Comma-separated output with a header."""
    return write_delimited(df, output, ",", compression)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Read output of ``write_delimited`` back with its schema.

    Quoted cells may hold line breaks, so files are read whole (one task per
    part file) rather than split. An unquoted empty field is NULL and a
    quoted one (``""``) the empty string: the reader compares both to
    ``nullValue``, so it is given a marker no cell holds.
    """
    return (
        spark.read.schema(schema).options(**_TEXT_OPTIONS)
        .option("nullValue", _NULL_MARKER).option("emptyValue", "")
        .option("sep", sep).option("multiLine", "true").option("mode", "FAILFAST")
        .csv(path)
    )


def write_parquet(df: DataFrame, output: str) -> str:
    """Parquet output as the new version of ``output``; return its folder."""
    return write_version(df, output, lambda frame, folder: frame.write.mode("errorifexists").parquet(folder))


def read_current(spark: SparkSession, output: str, schema: StructType | None = None, sep: str | None = None) -> DataFrame:
    """The current version of an output: Parquet, or delimited text when ``sep`` is given."""
    version = current_version(spark, output)
    if version is None:
        raise FileNotFoundError(f"{output} has no published version")
    if sep is None:
        return spark.read.parquet(version)
    return read_delimited(spark, version, schema, sep)


def write_json(df: DataFrame, output: str, compression: str | None = None) -> str:
    """One JSON object per row and line, NULL members included, as the new version of ``output``."""
    def write(frame: DataFrame, folder: str) -> None:
        frame.write.mode("errorifexists").option("ignoreNullFields", False).json(folder, compression=compression)

    return write_version(df, output, write)
