"""Mutation reports: token tables, profiles, timelines and frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genosurv.functions.mutations import all_tokens, token_struct
from genosurv.operators.linkage import haplotypes, linked_pairs
from genosurv.operators.mutations import (
    defining_mutations, explode_gene_tokens, explode_mutations, mutation_profile as glob_profile,
    mutation_timeline as timeline, profile,
)
from genosurv.plans import sql
from genosurv.operators.filters import filter_lineage
from genosurv.plans.common import SEQUENCES, sequences
from genosurv.plans.dumps import latest_metadata_snapshot
from genosurv.session import table
from genosurv.sources.metadata import clean_metadata
from genosurv.operators.enrichment import with_lineage_labels, with_place_and_time


def mutation_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every substitution of every sequence as ``gene, ref, pos, seq``."""
    return explode_mutations(sequences(spark, tables))


def spike_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every Spike substitution token of every sequence, with its position."""
    return explode_gene_tokens(sequences(spark, tables))


def gene_mutation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each gene position and residue over all sequences."""
    return _gene_counts(sequences(spark, tables))


def _gene_counts(df: DataFrame) -> DataFrame:
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    # Whole tokens are counted first, so only the distinct ones are split.
    tokens = df.select(F.explode(all_tokens(F.col("aa_substitutions"))).alias("token")).groupBy("token").count()
    parts = tokens.select("count", token_struct(F.col("token")).alias("t")).select("t.*", "count")
    counts = parts.groupBy("gene", "pos", "seq").agg(F.sum("count").alias("count"))
    return counts.crossJoin(F.broadcast(n)).select(
        "gene", "pos", "seq", "count", (F.col("count") / F.col("_n")).alias("proportion"))


def spike_haplotypes(spark: SparkSession, tables: str) -> DataFrame:
    """Current sequences grouped by their exact set of Spike substitutions."""
    return haplotypes(with_place_and_time(clean_metadata(latest_metadata_snapshot(spark, tables))))


def linked_substitutions(spark: SparkSession, tables: str, cutoff: float = 0.05) -> DataFrame:
    """Common Spike substitutions that occur together, and how closely each pair is linked."""
    return linked_pairs(sequences(spark, tables), cutoff)


def spike_token_frequency(spark: SparkSession, tables: str, cutoff: float = 0.05) -> DataFrame:
    """Spike tokens occurring in at least ``cutoff`` of all sequences."""
    df = sequences(spark, tables)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = explode_gene_tokens(df, ()).groupBy("mutation", "pos").agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.crossJoin(F.broadcast(n))
        .withColumn("frequency", F.col("count") / F.col("_n"))
        .filter(F.col("frequency") >= F.lit(cutoff))
        .select("mutation", "pos", "count", "frequency")
    )


def spike_positions_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct Spike tokens with occurrences, numbered along the protein.

    The numbering runs over the distinct tokens only, whose number is
    bounded by protein length times residues, not by the rows.
    """
    counts = explode_gene_tokens(sequences(spark, tables), ()).groupBy("mutation", "pos").agg(
        F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.asc("pos"), F.asc("mutation"))
    return counts.withColumn("row_number", F.row_number().over(order))


def mutation_profile(spark: SparkSession, tables: str, globs: Sequence[str] = ("BA.1*", "AY.*"),
                     gene: str = "Spike") -> DataFrame:
    """Per lineage glob, how often each Spike position and residue occurs."""
    scope = clean_metadata(filter_lineage(table(spark, tables, SEQUENCES), globs))
    return glob_profile(scope, globs, gene)


def mutation_profile_by_lineage_cut(spark: SparkSession, tables: str, gene: str = "Spike") -> DataFrame:
    """Spike position and residue profile of every shortened lineage."""
    df = with_lineage_labels(sequences(spark, tables)).filter(F.col("lineage_cut").isNotNull())
    return profile(df, ["lineage_cut"], gene)


def mutation_profile_by_region(spark: SparkSession, tables: str, gene: str = "Spike") -> DataFrame:
    """Spike position and residue profile of each region and collection month,
    as proportions of that region-month's sequences (rows without tokens
    included), for comparing regional mutation mixes over time."""
    keyed = F.col("region").isNotNull() & F.col("collection_month").isNotNull()
    df = with_place_and_time(sequences(spark, tables)).filter(keyed)
    return profile(df, ["region", "collection_month"], gene)


def lineage_defining_mutations(spark: SparkSession, tables: str, threshold: float = 0.9) -> DataFrame:
    """Spike positions and residues present in at least 90% of a lineage group."""
    return defining_mutations(with_lineage_labels(sequences(spark, tables)), "lineage_group", threshold)


def mutation_timeline(spark: SparkSession, tables: str, cutoff: float = 0.5, step: str = "week") -> DataFrame:
    """Weekly frequency of the Spike tokens found in at least half of all sequences."""
    return timeline(with_place_and_time(sequences(spark, tables)), (), cutoff, step)


def mutation_timeline_lineage(spark: SparkSession, tables: str, globs: Sequence[str] = ("BA.5*", "BQ.1*"),
                              cutoff: float = 0.3, step: str = "month", start: str = "2022-06",
                              end: str = "2023-01") -> DataFrame:
    """Monthly frequency of common Spike tokens within chosen lineages and a period.

    The lineage filter runs on the raw scan so it reaches the Parquet reader.
    """
    scope = clean_metadata(filter_lineage(table(spark, tables, SEQUENCES), globs))
    return timeline(with_place_and_time(scope), (), cutoff, step, start, end)


def mutation_timeline_by_region(spark: SparkSession, tables: str, cutoff: float = 0.5,
                                step: str = "month") -> DataFrame:
    """Monthly frequency per region of the Spike tokens found in at least half of all sequences."""
    return timeline(with_place_and_time(sequences(spark, tables)), (), cutoff, step, by=["region"])


def approx_distinct_mutations_by_month(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct substitution tokens per collection month (HyperLogLog++)."""
    df = with_place_and_time(sequences(spark, tables)).filter(F.col("collection_month").isNotNull())
    tokens = df.select("collection_month", F.explode(all_tokens(F.col("aa_substitutions"))).alias("token"))
    return tokens.groupBy("collection_month").agg(F.approx_count_distinct("token", rsd).alias("distinct_tokens"))


_TOKEN = "([A-Za-z0-9]+)_([A-Za-z]+)([0-9]+)([A-Za-z]+)"
_C = sql.SEQUENCES_CLEAN
_E = sql.SEQUENCES_ENRICHED


def _tokens_sql(source: str, keep: str) -> str:
    return f"""SELECT {keep}, regexp_extract(tok, '^{_TOKEN}$', 1) AS gene,
  regexp_extract(tok, '^{_TOKEN}$', 2) AS ref,
  CAST(regexp_extract(tok, '^{_TOKEN}$', 3) AS INTEGER) AS pos,
  regexp_extract(tok, '^{_TOKEN}$', 4) AS seq, tok
FROM (SELECT *, unnest(regexp_extract_all(coalesce(aa_substitutions, ''), '{_TOKEN}', 0)) AS tok FROM ({source}))"""


def _spike_sql(source: str, keep: str) -> str:
    return f"""SELECT {keep}, tok AS mutation, CAST(regexp_extract(tok, '([0-9]+)', 1) AS INTEGER) AS pos
FROM (SELECT *, unnest(regexp_extract_all(coalesce(aa_substitutions, ''), 'Spike_[A-Za-z]+[0-9]+[A-Za-z]+', 0))
  AS tok FROM ({source}))"""


MUTATION_TOKENS_SQL = f"SELECT accession_id, gene, ref, pos, seq FROM ({_tokens_sql(_C, 'accession_id')})"

SPIKE_TOKENS_SQL = _spike_sql(_C, "accession_id")

GENE_MUTATION_COUNTS_SQL = f"""WITH n AS (SELECT count(*) AS n FROM ({_C}))
SELECT gene, pos, seq, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS proportion
FROM ({_tokens_sql(_C, 'accession_id')}), n GROUP BY gene, pos, seq"""

SPIKE_TOKEN_FREQUENCY_SQL = f"""WITH n AS (SELECT count(*) AS n FROM ({_C}))
SELECT mutation, pos, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS frequency
FROM ({_spike_sql(_C, 'accession_id')}), n GROUP BY mutation, pos HAVING count(*) / max(n.n) >= 0.05"""

SPIKE_POSITIONS_ORDERED_SQL = f"""SELECT mutation, pos, count,
  CAST(row_number() OVER (ORDER BY pos, mutation) AS INTEGER) AS row_number
FROM (SELECT mutation, pos, CAST(count(*) AS BIGINT) AS count FROM ({_spike_sql(_C, 'accession_id')})
      GROUP BY mutation, pos)"""

MUTATION_PROFILE_SQL = f"""WITH e AS ({_C}),
g(pattern) AS (VALUES ('BA.1*'), ('AY.*')),
t AS (SELECT e.*, g.pattern FROM e JOIN g ON e.pango_lineage GLOB g.pattern),
n AS (SELECT pattern, count(*) AS n FROM t GROUP BY pattern)
SELECT k.pattern, pos, seq, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS proportion
FROM ({_tokens_sql('SELECT * FROM t', 'pattern')}) k JOIN n USING (pattern)
WHERE gene = 'Spike' GROUP BY k.pattern, pos, seq"""

MUTATION_PROFILE_BY_LINEAGE_CUT_SQL = f"""WITH e AS (SELECT * FROM ({_E}) WHERE lineage_cut IS NOT NULL),
n AS (SELECT lineage_cut, count(*) AS n FROM e GROUP BY 1)
SELECT k.lineage_cut, pos, seq, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS proportion
FROM ({_tokens_sql('SELECT * FROM e', 'lineage_cut')}) k JOIN n USING (lineage_cut)
WHERE gene = 'Spike' GROUP BY k.lineage_cut, pos, seq"""

MUTATION_PROFILE_BY_REGION_SQL = f"""WITH e AS (SELECT * FROM ({_E})
    WHERE region IS NOT NULL AND collection_month IS NOT NULL),
n AS (SELECT region, collection_month, count(*) AS n FROM e GROUP BY 1, 2)
SELECT k.region, k.collection_month, pos, seq, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS proportion
FROM ({_tokens_sql('SELECT * FROM e', 'region, collection_month')}) k JOIN n USING (region, collection_month)
WHERE gene = 'Spike' GROUP BY k.region, k.collection_month, pos, seq"""

LINEAGE_DEFINING_MUTATIONS_SQL = f"""WITH e AS (SELECT *, row_number() OVER () AS rid FROM ({_E})
    WHERE lineage_group IS NOT NULL),
n AS (SELECT lineage_group, count(*) AS n FROM e GROUP BY 1),
k AS (SELECT DISTINCT rid, lineage_group, pos, seq FROM ({_tokens_sql('SELECT * FROM e', 'rid, lineage_group')})
      WHERE gene = 'Spike')
SELECT k.lineage_group, pos, seq, CAST(count(*) AS BIGINT) AS sequences, count(*) / max(n.n) AS proportion
FROM k JOIN n USING (lineage_group) GROUP BY k.lineage_group, pos, seq
HAVING count(*) / max(n.n) >= 0.9"""


def _timeline_sql(where: str, cutoff: float, bucket: str, by: str = "") -> str:
    by_comma = by + ", " if by else ""
    by_filter = f" AND {by} IS NOT NULL" if by else ""
    return f"""WITH s AS (SELECT * FROM ({_E}) WHERE {where}),
n AS (SELECT count(*) AS n FROM s),
t AS ({_spike_sql('SELECT * FROM s', by_comma + bucket + ' AS bucket')}),
kept AS (SELECT mutation FROM t, n GROUP BY mutation, n.n HAVING count(*) / n.n >= {cutoff}),
tot AS (SELECT {by_comma}{bucket} AS bucket, count(*) AS total FROM s
        WHERE {bucket} IS NOT NULL{by_filter} GROUP BY ALL)
SELECT {by_comma}bucket, mutation, CAST(max(total) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS count,
  count(*) / max(total) AS frequency, max(pos) AS pos
FROM t JOIN tot USING ({by_comma}bucket) WHERE mutation IN (SELECT mutation FROM kept)
GROUP BY {by_comma}bucket, mutation"""


MUTATION_TIMELINE_SQL = _timeline_sql("TRUE", 0.5, "collection_week")

MUTATION_TIMELINE_LINEAGE_SQL = _timeline_sql(
    "collection_month >= '2022-06' AND collection_month <= '2023-01' AND "
    + sql.globs_sql("pango_lineage", ["BA.5*", "BQ.1*"]), 0.3, "collection_month")

MUTATION_TIMELINE_BY_REGION_SQL = _timeline_sql("TRUE", 0.5, "collection_month", "region")
