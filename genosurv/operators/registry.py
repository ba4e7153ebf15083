"""Cleaning sample registries into one common schema.

A scheme names the columns read from a sheet, the columns built by joining
others, the renames and the date columns to repair. Cleaning runs, in
order: cells to text, source tag, joined columns, whitespace normalization,
renames, date repair and conformance to the target columns. Every step is
a projection, so the whole cleaner is one narrow stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, FractionalType, StructType

from genosurv.functions.cells import cell_text, number_text, plain_text, repair_excel_date, repair_kind
from genosurv.functions.text import collapse_whitespace

# Columns of the common registry table, in order.
TARGET_COLUMNS = ("source_id", "sample_no", "name", "address", "age", "sample_date", "result", "ct")
# Columns whose spreadsheet dates are repaired.
DATE_COLUMNS = ("age", "sample_date")


@dataclass(frozen=True)
class RegistryScheme:
    """How one registry sheet maps onto the common table."""

    source_id: str
    read: tuple[str, ...]
    concat: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    rename: Mapping[str, str] = field(default_factory=dict)
    fix_dates: tuple[str, ...] = DATE_COLUMNS
    columns: tuple[str, ...] = TARGET_COLUMNS

    @classmethod
    def from_config(cls, config: Mapping, table: str, source_id: str | None = None) -> "RegistryScheme":
        """Scheme of one table from a registry configuration mapping.

        The mapping holds a global ``columns`` list, an optional global
        ``fix-dates`` list and ``tables.<table>`` entries with ``read``
        (reader options; ``usecols`` names the columns read), ``concat``
        and ``rename``. Load YAML with ``yaml.safe_load`` before passing it.
        """
        entry = config["tables"][table]
        read = entry.get("read", {}).get("usecols")
        if not read:
            raise ValueError(f"scheme of {table!r} names no columns to read")
        return cls(
            source_id=source_id or table,
            read=tuple(read),
            concat={k: tuple(v) for k, v in (entry.get("concat") or {}).items()},
            rename=dict(entry.get("rename") or {}),
            fix_dates=tuple(config.get("fix-dates") or ()),
            columns=tuple(config["columns"]),
        )


def to_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Each listed column as text: decoded cells through ``cell_text``,
    plain numbers and dates in the same form, NULL as ''. Columns in ``keep``
    come first, unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in columns:
        t = types[c]
        if isinstance(t, StructType):
            out[c] = cell_text(F.col(c))
        elif isinstance(t, FractionalType):
            out[c] = plain_text(number_text(F.col(c).cast("double")))
        elif isinstance(t, DatetimeType):
            out[c] = plain_text(F.date_format(F.col(c).cast("date"), "yyyy-MM-dd"))
        else:
            out[c] = plain_text(F.col(c))
    return df.select(*keep, *[out[c].alias(c) for c in columns])


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z", "")


def concat_columns(df: DataFrame, mapping: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each new column is its own listed columns joined by single spaces, ends stripped."""
    if not mapping:
        return df
    return df.withColumns({
        name: _strip(F.concat_ws(" ", *[F.col(c) for c in cols])) for name, cols in mapping.items()
    })


def normalize_whitespace(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Collapse whitespace runs to one space and strip ends, in every (listed) column."""
    names = columns or df.columns
    return df.withColumns({c: collapse_whitespace(F.col(c)) for c in names})


def repair_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repair spreadsheet dates in the listed (renamed) columns."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: repair_excel_date(F.col(c)) for c in present})


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the target columns in order; absent ones are NULL text."""
    return df.select(*[
        F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns
    ])


def prepare(df: DataFrame, scheme: RegistryScheme, keep: Sequence[str] = ()) -> DataFrame:
    """All cleaning steps before the date repair: text, tag, joins,
    whitespace and renames. Columns in ``keep`` stay as they are."""
    out = to_text(df, scheme.read, keep).withColumn("source_id", F.lit(scheme.source_id))
    out = concat_columns(out, scheme.concat)
    out = normalize_whitespace(out, [c for c in out.columns if c not in keep])
    return out.withColumnsRenamed(dict(scheme.rename)) if scheme.rename else out


def harmonize(df: DataFrame, scheme: RegistryScheme, keep: Sequence[str] = ()) -> DataFrame:
    """Clean one registry sheet into the scheme's target columns, after those in ``keep``."""
    return conform(repair_dates(prepare(df, scheme, keep), scheme.fix_dates), [*keep, *scheme.columns])


def date_repair_audit(prepared: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Per (source_id, column, kind): cells the date repair changes."""
    present = [c for c in columns if c in prepared.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), repair_kind(F.col(c)).alias("kind")) for c in present])
    cells = prepared.select("source_id", F.inline(pairs)).filter(F.col("kind").isNotNull())
    return cells.groupBy("source_id", "column", "kind").agg(F.count(F.lit(1)).alias("rows"))
