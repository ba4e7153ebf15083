"""Shared SQL fragments for the reference SQL of the report jobs.

The reference SQL states each report independently of the Spark code, in
DuckDB's dialect, over views named after the tables. It is used by the test
suite to check the Spark jobs.
"""

from __future__ import annotations

from genosurv.functions.text import MISSING_TOKENS
from genosurv.sources.metadata import METADATA_COLUMNS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)


def clean_select(table: str) -> str:
    """SELECT of a dump table with missing tokens turned into NULL."""
    cols = ",\n  ".join(
        f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in METADATA_COLUMNS
    )
    return f"SELECT\n  {cols}\nFROM {table}"


def _day(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


DAY_SQL = _day


def enriched_select(source: str) -> str:
    """SELECT adding the seven derived columns to a cleaned dump relation."""
    d = _day("collection_date")
    return f"""SELECT *,
  CASE WHEN contains(location, 'Crimea') THEN 'Crimea'
       ELSE nullif(regexp_extract(virus_name, 'Russia/([A-Z]{{1,3}})-', 1), '') END AS region,
  contains(virus_name, '-IRC-') AS own_lab,
  nullif(regexp_extract(collection_date, '([0-9]{{4}}-[0-9]{{2}})', 1), '') AS collection_month,
  CAST(isoyear({d}) AS VARCHAR) || '-W' || lpad(CAST(week({d}) AS VARCHAR), 2, '0') AS collection_week,
  nullif(regexp_extract(pango_lineage, '([A-Z]+(\\.[0-9]+){{0,2}})', 1), '') AS lineage_cut,
  CASE WHEN pango_lineage GLOB 'BA.1' OR pango_lineage GLOB 'BA.1.*' THEN 'BA.1.*'
       WHEN pango_lineage GLOB 'BA.5' OR pango_lineage GLOB 'BA.5.*' THEN 'BA.5.*'
       WHEN pango_lineage GLOB 'XBB' OR pango_lineage GLOB 'XBB.*' THEN 'XBB.*'
       WHEN pango_lineage GLOB 'BQ.1' OR pango_lineage GLOB 'BQ.1.*' THEN 'BQ.1.*'
       WHEN pango_lineage GLOB 'B.1.617.2' OR pango_lineage GLOB 'AY.*' THEN 'B.1.617.2 + AY.*'
       ELSE pango_lineage END AS lineage_group,
  nullif(regexp_extract(variant, '^[\\pL\\pN\\pM_]* ([\\pL\\pN\\pM_]+)', 1), '') AS variant_name
FROM ({source})"""


def globs_sql(column: str, globs) -> str:
    """OR of DuckDB GLOB tests; NULL never matches."""
    return "coalesce(" + " OR ".join(f"{column} GLOB {_quote(g)}" for g in globs) + ", false)"


def percent_sql(count: str, total: str) -> str:
    """Whole percent rounded half to even."""
    return f"CAST(round_even(100.0 * {count} / {total}, 0) AS INTEGER)"


SEQUENCES_CLEAN = clean_select("seq_metadata")
SEQUENCES_ENRICHED = enriched_select(SEQUENCES_CLEAN)
UPDATES_ENRICHED = enriched_select(clean_select("seq_metadata_updates"))
