"""Mutation tokens exploded from substitution lists, and their aggregates.

Token extraction is a JVM regex over the list (``regexp_extract_all``),
followed by ``inline`` / ``explode``; no Python runs per row. Aggregates
count tokens per key with a partial aggregate before the shuffle; totals
are taken from the rows before exploding, so sequences without tokens
still count in every denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genosurv.functions import lineage
from genosurv.functions.dates import time_bucket
from genosurv.functions.mutations import all_tokens, change_parts, gene_changes, gene_tokens, parsed_tokens, token_position, token_struct
from genosurv.operators.filters import filter_lineage, filter_time_range, require_globs


def explode_mutations(df: DataFrame, keep: Sequence[str] = ("accession_id",), gene: str | None = None,
                      column: str = "aa_substitutions") -> DataFrame:
    """One row ``keep..., gene, ref, pos, seq`` per token; optionally one gene only."""
    if gene is not None:
        return df.select(*keep, F.inline(parsed_tokens(F.col(column), gene)))
    tokens = df.select(*keep, F.explode(all_tokens(F.col(column))).alias("_token"))
    return tokens.select(*keep, token_struct(F.col("_token")).alias("_t")).select(*keep, "_t.*")


def explode_gene_tokens(df: DataFrame, keep: Sequence[str] = ("accession_id",), gene: str = "Spike",
                        column: str = "aa_substitutions") -> DataFrame:
    """One row ``keep..., mutation, pos`` per whole token of one gene (``Spike_N501Y``)."""
    out = df.select(*keep, F.explode(gene_tokens(F.col(column), gene)).alias("mutation"))
    return out.withColumn("pos", token_position(F.col("mutation")))


def tag_globs(df: DataFrame, globs: Sequence[str], name: str = "pattern",
              column: str = "pango_lineage") -> DataFrame:
    """One row per (row, glob it matches), tagged with the glob, in one scan."""
    globs = require_globs(globs)
    c = F.col(column)
    tags = F.array(*[F.when(lineage.matches_any(c, [g]), F.lit(g)) for g in globs])
    return df.withColumn(name, F.explode(F.array_compact(tags)))


def profile(df: DataFrame, by: Sequence[str], gene: str = "Spike") -> DataFrame:
    """Per (by..., pos, seq): token ``count`` and ``proportion`` of the rows of
    the ``by`` group (rows without tokens included)."""
    by = list(by)
    # posexplode_outer keeps one row for a sequence without tokens, and the
    # first row of each sequence (index 0 or NULL) marks it once, so group
    # sizes and token counts come from the same single explode.
    exploded = df.select(*by, F.posexplode_outer(gene_changes(F.col("aa_substitutions"), gene)).alias("_i", "_t"))
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    counts = exploded.groupBy(*by, "_t").agg(
        F.count("_t").alias("count"), F.count(F.when(first, F.lit(1))).alias("_rows"))
    return (
        counts.withColumn("_n", F.sum("_rows").over(Window.partitionBy(*by)))
        .filter(F.col("count") > 0)
        .select(*by, *change_parts(F.col("_t")), "count", (F.col("count") / F.col("_n")).alias("proportion"))
    )


def mutation_profile(df: DataFrame, globs: Sequence[str], gene: str = "Spike") -> DataFrame:
    """Per lineage glob, how often each position and residue of ``gene`` occurs
    among the matching sequences. A sequence counts under every glob it matches."""
    return profile(tag_globs(df, globs), ["pattern"], gene)


def defining_mutations(df: DataFrame, by: str, threshold: float = 0.9, gene: str = "Spike") -> DataFrame:
    """Per group, the positions and residues present in at least ``threshold``
    of its sequences (a sequence counts once per position and residue)."""
    df = df.filter(F.col(by).isNotNull())
    changes = F.array_distinct(gene_changes(F.col("aa_substitutions"), gene))
    # as in ``profile``: one explode gives both group sizes and pair counts
    exploded = df.select(by, F.posexplode_outer(changes).alias("_i", "_p"))
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    seqs = exploded.groupBy(by, "_p").agg(
        F.count("_p").alias("sequences"), F.count(F.when(first, F.lit(1))).alias("_rows"))
    return (
        seqs.withColumn("_n", F.sum("_rows").over(Window.partitionBy(by)))
        .filter(F.col("sequences") > 0)
        .withColumn("proportion", F.col("sequences") / F.col("_n"))
        .filter(F.col("proportion") >= F.lit(threshold))
        .select(by, *change_parts(F.col("_p")), "sequences", "proportion")
    )


def mutation_timeline(df: DataFrame, globs: Sequence[str] = (), cutoff: float = 0.5, step: str = "week",
                      start: str | None = None, end: str | None = None, gene: str = "Spike",
                      by: Sequence[str] = ()) -> DataFrame:
    """Frequency per bucket of the ``gene`` tokens occurring in at least
    ``cutoff`` of the sequences in scope.

    Globs and time bounds limit numerator and denominator. Each row counts
    once; only (bucket, token) pairs with a positive count appear. Returns
    ``by..., bucket, mutation, total, count, frequency, pos``.
    """
    by = list(by)
    scope = filter_lineage(filter_time_range(df, step, start, end), globs)
    scope = scope.select(*by, F.col(time_bucket(step)).alias("bucket"), "aa_substitutions")
    keys = by + ["bucket"]
    tokens = scope.select(*keys, F.explode(gene_tokens(F.col("aa_substitutions"), gene)).alias("mutation"))
    counts = tokens.groupBy(*keys, "mutation").agg(F.count(F.lit(1)).alias("count"))
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    bucket_totals = scope.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    total = bucket_totals.agg(F.sum("total").alias("_total"))  # both read one aggregate
    # Occurrences over all rows come from a window over the token counts
    # partitioned by token, so tokens are exploded and counted only once.
    occurrences = F.sum("count").over(Window.partitionBy("mutation"))
    kept = (
        counts.withColumn("_occ", occurrences).crossJoin(F.broadcast(total))
        .filter((F.col("_occ") / F.col("_total") >= F.lit(cutoff)) & present)
    )
    return (
        kept.join(bucket_totals, on=keys)
        .select(*keys, "mutation", "total", "count",
                (F.col("count") / F.col("total")).alias("frequency"),
                token_position(F.col("mutation")).alias("pos"))
    )
