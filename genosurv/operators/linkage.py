"""Substitutions that occur together: haplotypes and linked pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genosurv.functions.mutations import all_tokens, gene_tokens, token_position
from genosurv.session import stored


def haplotypes(df: DataFrame, gene: str = "Spike") -> DataFrame:
    """Sequences grouped by their exact set of ``gene`` tokens.

    Sequences without such a token are left out. Returns ``haplotype`` (tokens
    in order of position), ``sequences``, ``regions``, ``lineages``,
    ``first_week`` and ``last_week``. Rows are counted by region and lineage
    first, so the sets gathered for one haplotype hold names, not sequences.
    """
    tokens = F.array_distinct(F.filter(all_tokens(F.col("aa_substitutions")), lambda t: t.startswith(gene + "_")))
    placed = F.array_sort(F.transform(tokens, lambda t: F.struct(token_position(t).alias("pos"), t.alias("token"))))
    parts = (
        df.select(F.array_join(placed["token"], ",").alias("haplotype"), "region", "pango_lineage", "collection_week")
        .filter(F.col("haplotype") != "")
        .groupBy("haplotype", "region", "pango_lineage")
        .agg(F.count(F.lit(1)).alias("n"), F.min("collection_week").alias("first"), F.max("collection_week").alias("last"))
    )
    return parts.groupBy("haplotype").agg(
        F.sum("n").alias("sequences"),
        F.size(F.collect_set("region")).cast("bigint").alias("regions"),
        F.size(F.collect_set("pango_lineage")).cast("bigint").alias("lineages"),
        F.min("first").alias("first_week"), F.max("last").alias("last_week"))


def linked_pairs(df: DataFrame, cutoff: float, gene: str = "Spike") -> DataFrame:
    """Pairs of common ``gene`` tokens that some sequence has both of.

    A token is common when at least ``cutoff`` of all rows have it, so there are
    at most tokens-per-row / ``cutoff`` of them and they are broadcast. Rows are
    counted by their set of common tokens before any pair is formed. ``linkage``
    is the share of rows with both among those with either.
    """
    if not cutoff > 0:
        raise ValueError("cutoff must be positive")
    sets = df.groupBy(F.array_sort(F.array_distinct(gene_tokens(F.col("aa_substitutions"), gene))).alias("tokens")).agg(
        F.count(F.lit(1)).alias("n"))
    total = sets.agg(F.sum("n").alias("total"))
    common = (
        sets.select(F.explode("tokens").alias("token"), "n").groupBy("token").agg(F.sum("n").alias("rows"))
        .crossJoin(F.broadcast(total)).filter(F.col("rows") / F.col("total") >= F.lit(cutoff)).select("token", "rows")
    )
    known = common.agg(F.collect_list("token").alias("common"))
    reduced = (
        sets.crossJoin(F.broadcast(known)).groupBy(F.array_intersect("tokens", "common").alias("tokens"))
        .agg(F.sum("n").alias("n"))
    )
    first = reduced.select("tokens", "n", F.explode("tokens").alias("mutation_a"))
    pairs = first.select("mutation_a", "n", F.explode("tokens").alias("mutation_b")).filter("mutation_a < mutation_b")
    together = pairs.groupBy("mutation_a", "mutation_b").agg(F.sum("n").alias("together"))
    for side in "ab":
        together = together.join(F.broadcast(common.select(F.col("token").alias(f"mutation_{side}"), F.col("rows").alias(f"rows_{side}"))), f"mutation_{side}")
    either = F.col("rows_a") + F.col("rows_b") - F.col("together")
    return together.select("mutation_a", "mutation_b", "rows_a", "rows_b", "together", (F.col("together") / either).alias("linkage"))


def _content(tokens: Column) -> Column:
    """A hash of a set of tokens from which a token's own can be taken away."""
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda done, t: done.bitwiseXOR(F.xxhash64(t)))


def haplotype_links(haplotypes: DataFrame) -> DataFrame:
    """Pairs of haplotypes of which one has all tokens of the other and one more.

    Each haplotype is indexed once for every token that it could lose, by a hash
    of the rest; those that equal another haplotype are links. So no pairs are
    compared, and a haplotype is found at most once for each of its tokens.
    Returns ``haplotype``, ``extended``, the token ``added`` and both numbers of
    sequences.
    """
    rows = stored(haplotypes.select("haplotype", "sequences", F.monotonically_increasing_id().alias("id")), "haplotypes")
    tokens = F.split("haplotype", ",")
    whole = rows.select("id", _content(tokens).alias("content"))
    less = rows.select(F.col("id").alias("extended_id"), _content(tokens).alias("all"), F.explode(tokens).alias("added"))
    less = less.select("extended_id", "added", F.col("all").bitwiseXOR(F.xxhash64("added")).alias("content"))
    larger = rows.select(F.col("id").alias("extended_id"), F.col("haplotype").alias("extended"), F.col("sequences").alias("extended_sequences"))
    found = less.join(whole, "content").join(rows, "id").join(larger, "extended_id")
    rest = F.array_join(F.array_remove(F.split("extended", ","), F.col("added")), ",")
    return found.filter(rest == F.col("haplotype")).select("haplotype", "extended", "added", "sequences", "extended_sequences")
