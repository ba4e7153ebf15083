"""Registry cleaning jobs and registry reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from genosurv.functions.cells import cell_text, plain_text, repair_excel_date
from genosurv.functions.dates import iso_week_label, strict_date
from genosurv.functions.text import collapse_whitespace
from genosurv.operators.registry import (
    TARGET_COLUMNS, RegistryScheme, date_repair_audit, harmonize, prepare,
)
from genosurv.session import run_dir, table
from genosurv.sources.sinks import read_delimited, write_tsv

# Schemes of the three registry sheets: columns read, joined columns and renames.
SCHEMES = {
    "registry_gz": RegistryScheme(
        source_id="gz",
        read=("sample_no", "last", "first", "patronymic", "town", "street", "age", "sampled", "result"),
        concat={"name": ("last", "first", "patronymic"), "address": ("town", "street")},
        rename={"sampled": "sample_date"},
    ),
    "registry_pcr_21_22": RegistryScheme(
        source_id="pcr_21-22",
        read=("lab_no", "full_name", "birth", "address", "taken", "ct", "pcr_result"),
        rename={"lab_no": "sample_no", "full_name": "name", "birth": "age", "taken": "sample_date",
                "pcr_result": "result"},
    ),
    "registry_pcr_22_23": RegistryScheme(
        source_id="pcr_22-23",
        read=("lab_no", "surname", "given_name", "town", "street", "house", "age", "taken", "ct_n", "pcr_result"),
        concat={"name": ("surname", "given_name"), "address": ("town", "street", "house")},
        rename={"lab_no": "sample_no", "taken": "sample_date", "pcr_result": "result", "ct_n": "ct"},
    ),
}

TARGET_SCHEMA = StructType([StructField(c, StringType()) for c in TARGET_COLUMNS])


def registry_cell_text(spark: SparkSession, tables: str) -> DataFrame:
    """Sample number, age and sample date cells of the sample registry as text."""
    df = table(spark, tables, "registry_gz")
    return df.select("workbook", "sheet_row", plain_text(F.col("sample_no")).alias("sample_no"),
                     cell_text(F.col("age")).alias("age"), cell_text(F.col("sampled")).alias("sampled"))


def registry_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Free-text cells of the sample registry with whitespace collapsed."""
    df = table(spark, tables, "registry_gz")
    return df.select("workbook", "sheet_row", *[
        collapse_whitespace(F.col(c)).alias(c) for c in ("last", "first", "town", "street", "diagnosis")])


def repair_excel_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Ages, birth years and sample dates of the sample registry, repaired."""
    df = table(spark, tables, "registry_gz")
    return df.select(
        "workbook", "sheet_row",
        repair_excel_date(collapse_whitespace(cell_text(F.col("age")))).alias("age"),
        repair_excel_date(collapse_whitespace(cell_text(F.col("sampled")))).alias("sample_date"),
    )


def cleaned_registry(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One registry table cleaned into the common schema."""
    return harmonize(table(spark, tables, name), SCHEMES[name])


def _write_registry(spark: SparkSession, df: DataFrame, out: str, source_id: str) -> DataFrame:
    return read_delimited(spark, write_tsv(df, f"{out}/{source_id}.tsv"), TARGET_SCHEMA)


def _harmonize_one(spark: SparkSession, tables: str, name: str, output: str | None) -> DataFrame:
    out = output or run_dir(spark, "harmonize_" + name)
    return _write_registry(spark, cleaned_registry(spark, tables, name), out, SCHEMES[name].source_id)


def harmonize_registry_gz(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The sample registry in the common schema, written as ``gz.tsv``."""
    return _harmonize_one(spark, tables, "registry_gz", output)


def harmonize_registry_pcr_21_22(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The 2021-22 PCR registry in the common schema, written as ``pcr_21-22.tsv``."""
    return _harmonize_one(spark, tables, "registry_pcr_21_22", output)


def harmonize_registry_pcr_22_23(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The 2022-23 PCR registry in the common schema, written as ``pcr_22-23.tsv``."""
    return _harmonize_one(spark, tables, "registry_pcr_22_23", output)


def stacked_registries(spark: SparkSession, tables: str) -> DataFrame:
    """All cleaned registries stacked by column name (lazy, not written)."""
    out = None
    for name in SCHEMES:
        df = cleaned_registry(spark, tables, name)
        out = df if out is None else out.unionByName(df)
    return out


def numbered_registries(spark: SparkSession, tables: str) -> DataFrame:
    """All cleaned registries with the ``workbook`` and ``sheet_row`` of each row, copies of a row once."""
    place = ["workbook", "sheet_row"]
    out = None
    for name, scheme in SCHEMES.items():
        df = harmonize(table(spark, tables, name), scheme, place)
        out = df if out is None else out.unionByName(df)
    return out.dropDuplicates(["source_id", *place])


def harmonize_registries(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write each cleaned registry and the stacked table; return the stacked table.

    The stacked table is read back from the three written outputs, so each
    registry is cleaned once.
    """
    out = output or run_dir(spark, "harmonize_registries")
    parts = [_write_registry(spark, cleaned_registry(spark, tables, n), out, s.source_id)
             for n, s in SCHEMES.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return _write_registry(spark, stacked, out, "registries")


def registry_date_repairs(spark: SparkSession, tables: str) -> DataFrame:
    """Cells changed by the date repair per registry, column and kind of repair."""
    out = None
    for name, scheme in SCHEMES.items():
        audit = date_repair_audit(prepare(table(spark, tables, name), scheme))
        out = audit if out is None else out.unionByName(audit)
    return out.groupBy("source_id", "column", "kind").agg(F.sum("rows").cast("bigint").alias("rows"))


def registry_samples_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Registry samples per source and sampling month; unparseable dates apart."""
    df = stacked_registries(spark, tables)
    month = F.when(strict_date(F.col("sample_date")).isNotNull(), F.substring("sample_date", 1, 7)) \
        .otherwise(F.lit("unparsed"))
    return df.groupBy("source_id", month.alias("month")).agg(F.count(F.lit(1)).alias("samples"))


def positivity(samples: DataFrame) -> DataFrame:
    """Weekly share of positive tests per registry.

    A result is positive when it starts with ``пол`` or ends with ``+``, negative
    when it starts with ``отр`` or ends with ``-``; the start decides first.
    Samples without a full date are counted under ``unparsed``.
    """
    day, result = F.col("sample_date"), F.lower("result")
    iso = F.regexp_replace(day, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    outcome = (
        F.when(result.startswith("пол"), "positive").when(result.startswith("отр"), "negative")
        .when(result.endswith("+"), "positive").when(result.endswith("-"), "negative")
    )
    week = F.coalesce(iso_week_label(strict_date(iso)), F.lit("unparsed"))
    counts = samples.select("source_id", week.alias("week"), outcome.alias("outcome")).groupBy("source_id", "week").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("outcome") == "positive").alias("positive"),
        F.count_if(F.col("outcome") == "negative").alias("negative"))
    clear = F.col("positive") + F.col("negative")
    return counts.withColumn("positivity", F.try_divide("positive", clear))


def registry_positivity_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly share of positive tests in each registry; a sheet row counts once."""
    out = None
    for name, scheme in SCHEMES.items():
        df = harmonize(table(spark, tables, name).dropDuplicates(["workbook", "sheet_row"]), scheme)
        out = df if out is None else out.unionByName(df)
    return positivity(out)


_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _cell_sql(c: str) -> str:
    return (f"coalesce({c}.text, CASE WHEN {c}.number = floor({c}.number) "
            f"THEN CAST(CAST({c}.number AS BIGINT) AS VARCHAR) ELSE CAST({c}.number AS VARCHAR) END, "
            f"strftime({c}.stamp, '%Y-%m-%d'), '')")


def _ws_sql(c: str) -> str:
    return f"trim(regexp_replace(coalesce({c}, ''), '{_WS}+', ' ', 'g'))"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _repair_sql(t: str) -> str:
    day = f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    n = f"(CASE WHEN regexp_full_match({t}, '[+]?[0-9]+') THEN TRY_CAST(ltrim({t}, '+') AS HUGEINT) END)"
    return (f"CASE WHEN year({day}) IN (1900, 1905) THEN CAST(datediff('day', DATE '1899-12-30', {day}) AS VARCHAR) "
            f"WHEN {n} > 5000 AND {n} < 50000 THEN strftime(DATE '1899-12-30' + CAST({n} AS INTEGER), '%Y-%m-%d') "
            f"ELSE {t} END")


def _kind_sql(t: str) -> str:
    day = f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    n = f"(CASE WHEN regexp_full_match({t}, '[+]?[0-9]+') THEN TRY_CAST(ltrim({t}, '+') AS HUGEINT) END)"
    return f"CASE WHEN year({day}) IN (1900, 1905) THEN 'days' WHEN {n} > 5000 AND {n} < 50000 THEN 'serial' END"


def _text_sql(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '')"


REGISTRY_CELL_TEXT_SQL = f"""SELECT workbook, sheet_row, {_text_sql('sample_no')} AS sample_no,
  {_cell_sql('age')} AS age, {_cell_sql('sampled')} AS sampled FROM registry_gz"""

REGISTRY_WHITESPACE_SQL = "SELECT workbook, sheet_row, " + ", ".join(
    f"{_ws_sql(c)} AS {c}" for c in ("last", "first", "town", "street", "diagnosis")) + " FROM registry_gz"

REPAIR_EXCEL_DATES_SQL = f"""SELECT workbook, sheet_row, {_repair_sql(_ws_sql(_cell_sql('age')))} AS age,
  {_repair_sql(_ws_sql(_cell_sql('sampled')))} AS sample_date FROM registry_gz"""


def _join_sql(cols) -> str:
    return _ws_sql(_strip_sql("concat_ws(' ', " + ", ".join(cols) + ")"))


_PREPARED = {
    "gz": f"""SELECT 'gz' AS source_id, {_ws_sql(_text_sql('sample_no'))} AS sample_no,
  {_join_sql([_text_sql(c) for c in ('last', 'first', 'patronymic')])} AS name,
  {_join_sql([_text_sql(c) for c in ('town', 'street')])} AS address,
  {_ws_sql(_cell_sql('age'))} AS age, {_ws_sql(_cell_sql('sampled'))} AS sample_date,
  {_ws_sql(_text_sql('result'))} AS result, NULL::VARCHAR AS ct FROM registry_gz""",
    "pcr_21-22": f"""SELECT 'pcr_21-22' AS source_id, {_ws_sql(_text_sql('lab_no'))} AS sample_no,
  {_ws_sql(_text_sql('full_name'))} AS name, {_ws_sql(_text_sql('address'))} AS address,
  {_ws_sql(_cell_sql('birth'))} AS age, {_ws_sql(_cell_sql('taken'))} AS sample_date,
  {_ws_sql(_text_sql('pcr_result'))} AS result, {_ws_sql(_text_sql('ct'))} AS ct FROM registry_pcr_21_22""",
    "pcr_22-23": f"""SELECT 'pcr_22-23' AS source_id, {_ws_sql(_text_sql('lab_no'))} AS sample_no,
  {_join_sql([_text_sql(c) for c in ('surname', 'given_name')])} AS name,
  {_join_sql([_text_sql(c) for c in ('town', 'street', 'house')])} AS address,
  {_ws_sql(_cell_sql('age'))} AS age, {_ws_sql(_cell_sql('taken'))} AS sample_date,
  {_ws_sql(_text_sql('pcr_result'))} AS result, {_ws_sql(_text_sql('ct_n'))} AS ct FROM registry_pcr_22_23""",
}


def _harmonized_sql(source_id: str) -> str:
    return (f"SELECT source_id, sample_no, name, address, {_repair_sql('age')} AS age, "
            f"{_repair_sql('sample_date')} AS sample_date, result, ct FROM ({_PREPARED[source_id]})")


HARMONIZE_REGISTRY_GZ_SQL = _harmonized_sql("gz")
HARMONIZE_REGISTRY_PCR_21_22_SQL = _harmonized_sql("pcr_21-22")
HARMONIZE_REGISTRY_PCR_22_23_SQL = _harmonized_sql("pcr_22-23")
HARMONIZE_REGISTRIES_SQL = " UNION ALL ".join(f"({_harmonized_sql(s)})" for s in _PREPARED)

REGISTRY_DATE_REPAIRS_SQL = "SELECT source_id, \"column\", kind, CAST(count(*) AS BIGINT) AS rows FROM (" + \
    " UNION ALL ".join(
        f"SELECT source_id, '{c}' AS \"column\", {_kind_sql(c)} AS kind FROM ({p})"
        for p in _PREPARED.values() for c in ("age", "sample_date")) + ") WHERE kind IS NOT NULL GROUP BY 1, 2, 3"

REGISTRY_SAMPLES_BY_MONTH_SQL = f"""SELECT source_id, CASE WHEN regexp_full_match(sample_date,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(sample_date, '%Y-%m-%d') IS NOT NULL
    THEN substr(sample_date, 1, 7) ELSE 'unparsed' END AS month, CAST(count(*) AS BIGINT) AS samples
FROM ({HARMONIZE_REGISTRIES_SQL}) GROUP BY 1, 2"""
