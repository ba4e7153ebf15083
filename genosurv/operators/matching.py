"""Best matches between sets of substitutions and the profiles of known lineages.

The similarity of two sets is the share of their union that they have in common.
The best profile for each set is found without comparing all pairs:

1. Substitutions are ordered by the number of profiles that have them. Profiles
   that share one of a set's rarest known substitutions give a first match.
2. A profile that is at least as similar must share one of the first few
   substitutions of both, in that order. How many these are follows from the
   first match, as do bounds on the profile's size. Only profiles that pass are
   compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genosurv.operators.lookup import look_up
from genosurv.session import stored

#: Lineage values that name no lineage.
UNKNOWN = ("Unassigned",)
#: Rarest known substitutions of a set that give its first match.
SEEDS = 2


def is_known(lineage: Column) -> Column:
    """Whether a sequence has a lineage."""
    return lineage.isNotNull() & ~lineage.isin(*UNKNOWN)


def lineage_profiles(sets: DataFrame, share: float = 0.5) -> DataFrame:
    """``lineage``, its number of ``rows`` and the ``tokens`` that at least ``share`` of them have.

    ``sets`` has ``pango_lineage`` and non-empty arrays of distinct ``tokens``.
    """
    known = sets.filter(is_known(F.col("pango_lineage")))
    # The first token of each row counts the row, so one explode gives both numbers.
    tokens = known.select(F.col("pango_lineage").alias("lineage"), F.posexplode("tokens").alias("place", "token"))
    counts = tokens.groupBy("lineage", "token").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("place") == 0).alias("begun"))
    counts = counts.withColumn("rows", F.sum("begun").over(Window.partitionBy("lineage")))
    common = F.when(F.col("n") >= F.lit(share) * F.col("rows"), F.col("token"))
    return counts.groupBy("lineage", "rows").agg(F.sort_array(F.collect_list(common)).alias("tokens"))


def _similar(pairs: DataFrame, sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Numbers of ``shared`` tokens and of tokens in ``either``, for pairs of ``set`` and ``lineage``."""
    known = profiles.select("lineage", "rows", F.col("tokens").alias("profile"))
    both = look_up(pairs, known, ["lineage"], "inner").join(sets, "set")
    shared = F.size(F.array_intersect("tokens", "profile"))
    return both.select("set", "lineage", "rows", shared.alias("shared"), (F.size("tokens") + F.size("profile") - shared).alias("either"))


def _first_places(size: str) -> Column:
    """Places of a set among which it shares one with every set that is as similar as ``shared`` of ``either``."""
    return F.col(size) - F.ceil(F.col(size) * F.col("shared") / F.col("either") - F.lit(1e-9)) + 1


def best_matches(sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """The most similar profile for each distinct set: ``tokens``, ``lineage`` and ``similarity``.

    Of equally similar lineages, that with more rows wins, then the smaller name.
    Sets that share nothing with any profile are left out.
    """
    profiles = stored(profiles, "profiles")
    sets = stored(sets.select("tokens").distinct().withColumn("set", F.monotonically_increasing_id()), "sets")
    listed = profiles.select("lineage", F.size("tokens").alias("profile_size"), F.explode("tokens").alias("token"))
    often = listed.groupBy("token").agg(F.count(F.lit(1)).alias("often"))
    index = look_up(listed, often, ["token"], "inner").withColumn(
        "profile_place", F.row_number().over(Window.partitionBy("lineage").orderBy("often", "token")))
    index = stored(index.drop("often"), "profile_index")

    asked = sets.select("set", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    own = Window.partitionBy("set")
    asked = look_up(asked, often, ["token"]).fillna(0, ["often"]).withColumns({
        "place": F.row_number().over(own.orderBy("often", "token")), "unknown": F.count_if(F.col("often") == 0).over(own)})
    asked = stored(asked.filter("often > 0"), "asked")

    seeds = asked.filter(F.col("place") <= F.col("unknown") + SEEDS)
    first = _similar(seeds.join(index, "token").select("set", "lineage").distinct(), sets, profiles)
    first = first.groupBy("set").agg(F.max(F.struct(F.col("shared") / F.col("either"), "shared", "either")).alias("best")).select("set", "best.shared", "best.either")

    near = asked.join(first, "set").filter(F.col("place") <= _first_places("size")).join(index, "token")
    smaller, larger = F.least("size", "profile_size"), F.greatest("size", "profile_size")
    left = 1 + F.least(F.col("size") - F.col("place"), F.col("profile_size") - F.col("profile_place"))
    possible = (
        (F.col("profile_place") <= _first_places("profile_size")) & (smaller * F.col("either") >= larger * F.col("shared"))
        & (left * (F.col("shared") + F.col("either")) >= F.col("shared") * (F.col("size") + F.col("profile_size")))
    )
    scored = _similar(near.filter(possible).select("set", "lineage").distinct(), sets, profiles)
    order = F.struct((-F.col("shared") / F.col("either")).alias("distance"), (-F.col("rows")).alias("rows"), "lineage")
    best = scored.groupBy("set").agg(F.min(order).alias("best"))
    return sets.join(best, "set").select("tokens", "best.lineage", (-F.col("best.distance")).alias("similarity"))


def suggest_lineages(df: DataFrame) -> DataFrame:
    """A lineage for every sequence that has substitutions but no lineage.

    Returns ``accession_id``, ``suggested_lineage`` (NULL where no known lineage
    shares a typical substitution) and ``similarity``.
    """
    from genosurv.functions.mutations import all_tokens

    tokens = F.array_sort(F.array_distinct(all_tokens(F.col("aa_substitutions"))))
    rows = stored(df.select("accession_id", "pango_lineage", tokens.alias("tokens")).filter(F.size("tokens") > 0), "substitution_sets")
    unknown = rows.filter(~is_known(F.col("pango_lineage")))
    best = stored(best_matches(unknown, lineage_profiles(rows)), "matches")
    return look_up(unknown.select("accession_id", "tokens"), best, ["tokens"]).select(
        "accession_id", F.col("lineage").alias("suggested_lineage"), F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
