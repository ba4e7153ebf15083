"""Sequence-metadata dumps: text scans, missing tokens and the typed table.

A dump is read with every cell as text. Missing-value tokens become NULL,
seven columns are validated and cast, and rows whose typed cells fail are
set aside in a quarantine instead of failing the whole load.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.functions.text import null_missing
from genosurv.sources.files import file_opener
from genosurv.sources.records import scan_records

# Dump columns in file order, as snake_case names.
METADATA_COLUMNS = (
    "accession_id", "virus_name", "type", "location", "collection_date",
    "submission_date", "host", "patient_age", "gender", "clade", "pango_lineage",
    "variant", "aa_substitutions", "sequence_length", "is_reference", "is_complete",
    "is_high_coverage", "is_low_coverage", "n_content", "gc_content", "source_file",
)

# Typed columns, in the order their validation is reported.
TYPED_COLUMNS = (
    ("sequence_length", "bigint"),
    ("is_reference", "boolean"),
    ("is_complete", "boolean"),
    ("is_high_coverage", "boolean"),
    ("is_low_coverage", "boolean"),
    ("n_content", "float"),
    ("gc_content", "float"),
)

_TAR = (".tar", ".tgz", ".txz")
_BOOLEAN_TEXT = ("True", "TRUE", "true", "False", "FALSE", "false")
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def snake_case(header: str) -> str:
    """Dump header to column name: ``Is high coverage?`` -> ``is_high_coverage``."""
    name = re.sub(r"[^0-9a-zA-Z]+", "_", header.strip()).strip("_").lower()
    return name


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = "\t",
                   multiline: bool = False, file_column: str | None = None) -> DataFrame:
    """Read headed delimited text files with every cell as a string.

    Quotes are doubled inside quoted cells. Empty cells read as NULL (the
    empty string is a missing token anyway); other missing tokens stay text
    until ``null_missing_tokens``. Headers become
    snake_case names. Gzip files are decompressed by the reader; each file
    must share the header of the first, so read differing files separately
    and combine them with ``unionByName``. With ``multiline``, quoted cells may
    hold line breaks, and one task reads each file. ``file_column`` names a last
    column for the name of each row's file.
    """
    df = spark.read.options(**_cells(sep, multiline), header=True, inferSchema=False).csv(paths)
    names = [snake_case(c) for c in df.columns]
    if file_column is None:
        return df.toDF(*names)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # Spark gives it as part of an address
    return df.select("*", name).toDF(*names, file_column)


def _cells(sep: str, multiline: bool) -> dict[str, str]:
    """How cells are written, as options of Spark's text readers."""
    return {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": str(multiline).lower(), "mode": "PERMISSIVE"}


def scan_multiline(spark: SparkSession, paths: Sequence[str], sep: str, file_column: str) -> DataFrame:
    """``scan_delimited`` for listed files with line breaks inside cells: many tasks share a plain file.

    A gzip file can only be decompressed from its start, so one task reads it.
    """
    packed, plain = [p for p in paths if p.endswith(".gz")], [p for p in paths if not p.endswith(".gz")]
    parts = [scan_delimited(spark, packed, sep, True, file_column)] if packed else []
    if plain:
        names = scan_delimited(spark, plain[0], sep, True).columns
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        # A generator, so that a record is parsed once and not again for every filter on its cells.
        cells = F.inline(F.array(F.from_csv("record", F.lit(schema), _cells(sep, True))))
        rows = scan_records(spark, plain, sep).select(cells, F.substring_index("path", "/", -1))
        parts.insert(0, rows.toDF(*names, file_column))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def null_missing_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn cells equal to a missing-value token into NULL, in every string column."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: null_missing(F.col(c)) for c in names})


def _valid(c: Column, kind: str) -> Column:
    if kind == "bigint":
        return c.rlike(_DIGITS) & c.try_cast("bigint").isNotNull()
    if kind == "boolean":
        return c.isin(*_BOOLEAN_TEXT)
    return c.rlike(_DECIMAL)


def _typed(c: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.lower(c) == F.lit("true")
    return c.try_cast(kind)


def first_bad_column(typed: Sequence[tuple[str, str]] = TYPED_COLUMNS) -> Column:
    """Name of the first typed column whose non-NULL cell fails its rule, or NULL."""
    expr = None
    for name, kind in typed:
        c = F.col(name)
        bad = c.isNotNull() & ~_valid(c, kind)
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def check_metadata(df: DataFrame) -> DataFrame:
    """Add ``bad_column`` (first failing typed column) and ``bad_value``
    (its text) to rows whose missing tokens are already NULL."""
    bad = first_bad_column()
    value = None
    for name, _ in TYPED_COLUMNS:
        value = (F.when(F.col("bad_column") == name, F.col(name)) if value is None
                 else value.when(F.col("bad_column") == name, F.col(name)))
    return df.withColumn("bad_column", bad).withColumn("bad_value", value)


def cast_metadata(df: DataFrame) -> DataFrame:
    """Cast the seven typed columns of rows that passed ``check_metadata``."""
    return df.withColumns({name: _typed(F.col(name), kind) for name, kind in TYPED_COLUMNS})


def typed_metadata(raw: DataFrame) -> DataFrame:
    """Typed rows of a raw text dump: missing tokens NULL, quarantined rows
    left out, all dump columns in file order, then unknown ones as text."""
    checked = check_metadata(null_missing_tokens(raw))
    good = checked.filter(F.col("bad_column").isNull())
    return cast_metadata(good).select(*METADATA_COLUMNS, *extra_columns(raw))


def extra_columns(raw: DataFrame) -> list[str]:
    """Columns that a dump has beyond the known ones; they stay text."""
    return [c for c in raw.columns if c not in METADATA_COLUMNS]


def quarantined_metadata(raw: DataFrame) -> DataFrame:
    """Rows of a raw text dump that fail typing, with the first failing column
    and its original text."""
    checked = check_metadata(null_missing_tokens(raw))
    return checked.filter(F.col("bad_column").isNotNull()).select(
        "accession_id", "source_file", "bad_column", "bad_value")


def clean_metadata(raw: DataFrame) -> DataFrame:
    """All rows of a raw dump with missing tokens NULL and nothing typed; the
    input of every surveillance analysis."""
    return null_missing_tokens(raw)


def ingest_metadata(raw: DataFrame, typed_path: str, quarantine_path: str,
                    compression: str = "snappy") -> dict:
    """Write the typed table and its quarantine as Parquet and return the
    rows read, kept and quarantined, with the folders written.

    Both outputs apply the same deterministic check, so every row lands in
    exactly one of them. Each output gets a new version (see
    ``genosurv.sources.versions``): a rerun, also after a stop, replaces
    what readers see, so rows are never duplicated and nothing is deleted.
    """
    from genosurv.sources.versions import write_version

    typed = cast_metadata(check_metadata(null_missing_tokens(raw)).filter(F.col("bad_column").isNull())).select(*METADATA_COLUMNS, *extra_columns(raw))
    checked = check_metadata(null_missing_tokens(raw))
    bad = checked.filter(F.col("bad_column").isNotNull()).select(
        "accession_id", "source_file", "bad_column", "bad_value")
    def write(frame: DataFrame, folder: str) -> None:
        frame.write.mode("errorifexists").option("compression", compression).parquet(folder)

    typed_version = write_version(typed, typed_path, write)
    bad_version = write_version(bad, quarantine_path, write)
    spark = raw.sparkSession
    kept = spark.read.parquet(typed_version).count()
    quarantined = spark.read.parquet(bad_version).count()
    return {"read": raw.count(), "kept": kept, "quarantined": quarantined,
            "typed": typed_version, "quarantine": bad_version}


def scan_metadata(spark: SparkSession, paths: str | Sequence[str], member: str = "metadata.tsv", multiline: bool = True) -> DataFrame:
    """Typed rows of dump files; untypable rows are left out. ``typed_metadata``
    and ``quarantined_metadata`` over ``scan_raw_metadata`` give both kinds."""
    return typed_metadata(scan_raw_metadata(spark, paths, member, multiline))


def _is_archived(path: str) -> bool:
    """Whether a dump is read by the archive scan; rejects files that are no dumps."""
    name = path.rsplit("/", 1)[-1]
    if not any(s in name for s in (".tsv", ".csv", *_TAR)):
        raise ValueError(f"unknown dump suffix: {path}")
    return name.endswith(".xz") or any(s in name for s in _TAR)


def paths_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Groups of plain or gzip text dumps with equal headers; only the headers are read, by tasks."""
    open_file = file_opener()

    def read(batches):
        import gzip
        import io

        import pandas as pd

        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as raw:
                    text = io.TextIOWrapper(gzip.open(raw) if path.endswith(".gz") else raw, encoding="utf-8", newline="")
                    yield pd.DataFrame({"path": [path], "header": [text.readline().rstrip("\r\n")]})

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartitionByRange(len(paths), "path")
    found = files.mapInPandas(read, "path string, header string").groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return sorted(r.paths for r in found.collect())


def scan_raw_metadata(spark: SparkSession, paths: str | Sequence[str], member: str = "metadata.tsv", multiline: bool = True) -> DataFrame:
    """All rows of dump files as text: ``.tsv``/``.csv`` (plain or gzip) through
    Spark's text reader, tar archives of any compression (holding ``member``)
    and bare ``.xz`` files through the archive scan.

    Dumps are tab-separated whatever their suffix. Headers bind by name, so
    files with reordered columns can be mixed. Columns that are not known are
    kept, and NULL for files without them. ``source_file`` is the file's name
    where the dump does not state one. Quoted cells may hold line breaks, also in
    plain dumps that many tasks share; turn ``multiline`` off for dumps without any.
    """
    from genosurv.sources.archives import archive_columns, scan_archives

    paths = [paths] if isinstance(paths, str) else list(paths)
    archived = [p for p in paths if _is_archived(p)]
    text = [p for p in paths if p not in archived]
    parts = []
    for same in paths_by_header(spark, text) if text else []:
        scanned = scan_multiline(spark, same, "\t", "_file") if multiline else scan_delimited(spark, same, "\t", False, "_file")
        known = [F.col(c) if c in scanned.columns else F.lit(None).cast("string").alias(c) for c in METADATA_COLUMNS]
        named = scanned.select(*known, *extra_columns(scanned))
        parts.append(named.withColumn("source_file", F.coalesce("source_file", "_file")).drop("_file"))
    if archived:
        name = F.substring_index("archive", "/", -1)
        extra = [c for c in archive_columns(spark, archived, member) if c not in METADATA_COLUMNS]
        parts.append(scan_archives(spark, archived, member, [*METADATA_COLUMNS, *extra]).withColumn("source_file", F.coalesce(null_missing(F.col("source_file")), name)).drop("archive"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def scan_text_dumps(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file`` and all known columns of plain and gzip text dumps, exactly as written.

    Nothing is typed or trimmed and missing-value tokens stay; blank cells are ''.
    """
    if wrong := [p for p in paths if not p.endswith((".tsv", ".csv", ".tsv.gz", ".csv.gz"))]:
        raise ValueError(f"not a text dump: {wrong[0]}")
    out = None
    for same in paths_by_header(spark, paths):
        scanned = scan_multiline(spark, same, "\t", "_file")
        cells = [F.coalesce(F.col(c) if c in scanned.columns else F.lit(""), F.lit("")).alias(c) for c in METADATA_COLUMNS]
        rows = scanned.select(F.col("_file").alias("file"), *cells)
        out = rows if out is None else out.unionByName(rows)
    return out
