"""Reports that compare sequences with each other and with known lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genosurv.operators import linkage, matching, recombinants
from genosurv.plans import sql
from genosurv.plans.common import sequences
from genosurv.plans.dumps import LATEST_METADATA_SNAPSHOT_SQL, latest_metadata_snapshot
from genosurv.plans.mutations import spike_haplotypes
from genosurv.sources.metadata import clean_metadata


def suggest_lineages(spark: SparkSession, tables: str) -> DataFrame:
    """A lineage for every sequence without one, by its substitutions."""
    return matching.suggest_lineages(sequences(spark, tables))


def recombinant_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well one lineage, and two joined at a break point, explain each current sequence."""
    return recombinants.recombinant_scores(clean_metadata(latest_metadata_snapshot(spark, tables)))


def haplotype_links(spark: SparkSession, tables: str) -> DataFrame:
    """Current Spike haplotypes that are one substitution apart."""
    return linkage.haplotype_links(spike_haplotypes(spark, tables))


_TOKEN = "[A-Za-z0-9]+_[A-Za-z]+[0-9]+[A-Za-z]+"
_FOUND = f"regexp_extract_all(coalesce(aa_substitutions, ''), '{_TOKEN}', 0)"


def _profiles_sql(rows: str) -> str:
    """Common table expressions: sets ``r``, their tokens ``t``, lineages ``n`` and typical tokens ``p``."""
    return f"""r AS (SELECT * FROM ({rows}) WHERE len(s) > 0),
t AS (SELECT id, pango_lineage, unnest(s) AS token FROM r),
n AS (SELECT pango_lineage AS lineage, count(*) AS n FROM r
      WHERE pango_lineage IS NOT NULL AND pango_lineage <> 'Unassigned' GROUP BY 1),
p AS (SELECT lineage, token FROM t JOIN n ON pango_lineage = lineage GROUP BY 1, 2 HAVING 2 * count(*) >= max(n)),
z AS (SELECT lineage, any_value(n) AS n, count(token) AS size FROM n LEFT JOIN p USING (lineage) GROUP BY 1)"""


SUGGEST_LINEAGES_SQL = f"""WITH {_profiles_sql(
    f"SELECT row_number() OVER () AS id, accession_id, pango_lineage, list_distinct({_FOUND}) AS s FROM ({sql.SEQUENCES_CLEAN})")},
q AS (SELECT * FROM r WHERE pango_lineage IS NULL OR pango_lineage = 'Unassigned'),
m AS (SELECT id, lineage, count(*) AS shared FROM t JOIN p USING (token) WHERE id IN (SELECT id FROM q) GROUP BY 1, 2),
b AS (SELECT id, lineage, shared / (len(s) + size - shared) AS similarity,
        row_number() OVER (PARTITION BY id ORDER BY shared / (len(s) + size - shared) DESC, n DESC, lineage) AS k
      FROM m JOIN q USING (id) JOIN z USING (lineage))
SELECT accession_id, lineage AS suggested_lineage, coalesce(similarity, 0) AS similarity
FROM q LEFT JOIN (SELECT * FROM b WHERE k = 1) USING (id)"""

_GENES = ", ".join(f"'{g}'" for g in recombinants.GENES)
_CURRENT = sql.clean_select("(" + LATEST_METADATA_SNAPSHOT_SQL + ")")

#: The two scores only; lineages and break points may differ where several are as good.
RECOMBINANT_SCORES_SQL = f"""WITH {_profiles_sql(
    f"SELECT accession_id AS id, pango_lineage, list_filter(list_distinct({_FOUND}), lambda x: split_part(x, '_', 1) IN ({_GENES})) AS s FROM ({_CURRENT})")},
g AS (SELECT token, list_position([{_GENES}], split_part(token, '_', 1)) * 100000 + CAST(regexp_extract(split_part(token, '_', 2), '[0-9]+', 0) AS INTEGER) AS place
      FROM (SELECT token FROM t UNION SELECT token FROM p)),
c AS (SELECT DISTINCT place FROM g),
e AS (SELECT id, lineage, place, count(*) AS n FROM (
        SELECT id, lineage, token FROM t CROSS JOIN z WHERE NOT EXISTS (FROM p WHERE p.lineage = z.lineage AND p.token = t.token)
        UNION ALL SELECT r.id, p.lineage, p.token FROM r CROSS JOIN p WHERE NOT list_contains(r.s, p.token)) JOIN g USING (token) GROUP BY 1, 2, 3),
d AS (SELECT r.id, z.lineage, c.place, coalesce(e.n, 0) AS n FROM r CROSS JOIN z CROSS JOIN c
      LEFT JOIN e ON e.id = r.id AND e.lineage = z.lineage AND e.place = c.place),
w AS (SELECT id, place, sum(n) OVER (PARTITION BY id, lineage ORDER BY place) AS l, sum(n) OVER (PARTITION BY id, lineage) AS a FROM d),
m AS (SELECT id, place, min(l) + min(a - l) AS two, min(a) AS one FROM w GROUP BY 1, 2)
SELECT id AS accession_id, CAST(min(one) AS INTEGER) AS one_lineage, CAST(min(two) AS INTEGER) AS two_lineages FROM m GROUP BY 1"""

HAPLOTYPE_LINKS_SQL = f"""WITH s AS (SELECT list_distinct(list_filter({_FOUND}, lambda x: starts_with(x, 'Spike_'))) AS s FROM ({_CURRENT})),
o AS (SELECT list_sort(list_transform(s, lambda x: {{'pos': CAST(regexp_extract(x, '[0-9]+', 0) AS INTEGER), 'token': x}})) AS o FROM s WHERE len(s) > 0),
h AS (SELECT list_transform(o, lambda x: x.token) AS t, count(*) AS n FROM o GROUP BY 1),
l AS (SELECT t, n, unnest(t) AS added FROM h)
SELECT array_to_string(h.t, ',') AS haplotype, array_to_string(l.t, ',') AS extended, added,
  CAST(h.n AS BIGINT) AS sequences, CAST(l.n AS BIGINT) AS extended_sequences
FROM l JOIN h ON h.t = list_filter(l.t, lambda x: x <> added)"""
