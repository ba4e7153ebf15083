"""Possible recombinants: sequences that two lineages joined at a break point explain better than one.

A sequence is compared with the typical substitutions of each lineage. Running
counts of the differences along the genome, from the left for one lineage and
from the right for another, give the best pair of lineages for every break point.

Substitutions that no lineage has as typical are differences whichever lineages
and break points are chosen. So sequences are grouped by their other ones, and
each such set is searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genosurv.functions.mutations import all_tokens
from genosurv.operators.lookup import look_up
from genosurv.operators.matching import lineage_profiles
from genosurv.session import stored

#: Genes in their order along the genome.
GENES = (*(f"NSP{i}" for i in range(1, 17)), "Spike", "NS3", "E", "M", "NS6", "NS7a", "NS7b", "NS8", "N")
#: Cells of the table of lineages and typical substitutions (three bytes each, or five) that every task may hold.
MOST_CELLS = 100_000_000
SCORES = "one_lineage int, two_lineages int, left_lineage string, right_lineage string, cut_gene string, cut_pos int"


def genome_tokens(c: Column) -> Column:
    """Distinct tokens of the genes in ``GENES``."""
    return F.array_distinct(F.filter(all_tokens(c), lambda t: F.substring_index(t, "_", 1).isin(*GENES)))


def _place(token: str) -> tuple[int, int]:
    gene, change = token.split("_")
    return GENES.index(gene), int("".join(ch for ch in change if ch.isdigit()))


class BreakPoints:
    """Finds the best lineages on both sides of every break point."""

    def __init__(self, profiles: dict[str, list[str]]):
        self.lineages = sorted(profiles)
        tokens = sorted({t for p in profiles.values() for t in p}, key=lambda t: (_place(t), t))
        self.column = {t: i for i, t in enumerate(tokens)}
        # A substitution that a sequence has is one difference less with lineages that have it as typical, one more with others.
        self.change = np.ones((len(tokens), len(self.lineages)), np.int8)
        for row, name in enumerate(self.lineages):
            self.change[[self.column[t] for t in profiles[name]], row] = -1
        places = [_place(t) for t in tokens]
        # A break point follows all tokens of one place.
        self.cuts = np.flatnonzero([a != b for a, b in zip(places, [*places, None][1:], strict=True)])
        self.places = [places[k] for k in self.cuts]
        # Differences of a sequence without substitutions, up to each break point.
        self.count = np.int16 if len(tokens) < 2**14 else np.int32
        self.without = np.cumsum(self.change < 0, axis=0, dtype=self.count)[self.cuts]

    def search(self, tokens: list[str]) -> tuple:
        """Differences with the best lineage, with the best two, these two, and the last place before the break."""
        if not self.without.size:
            return 0, 0, self.lineages[0], self.lineages[0], None, None
        own = np.sort([self.column[t] for t in tokens]).astype(int)
        changes = np.zeros((len(own) + 1, len(self.lineages)), self.count)
        np.cumsum(self.change[own], axis=0, out=changes[1:])
        left = self.without + changes[np.searchsorted(own, self.cuts, "right")]
        total = left[-1]
        right = total - left
        both = left.min(axis=1) + right.min(axis=1)
        cut = int(both.argmin())
        gene, pos = self.places[cut]
        return int(total.min()), int(both[cut]), self.lineages[left[cut].argmin()], self.lineages[right[cut].argmin()], GENES[gene], pos


def recombinant_scores(df: DataFrame) -> DataFrame:
    """For every sequence with substitutions: how many differ from the best lineage, and from the best two.

    Returns ``accession_id``, ``one_lineage``, ``two_lineages``, ``left_lineage``,
    ``right_lineage``, ``cut_gene`` and ``cut_pos``; without known lineages, all
    but the first are NULL. Each task holds the typical substitutions of all
    lineages, whose number follows the nomenclature, not the rows; their size is
    checked against ``MOST_CELLS``.
    """
    rows = df.select("accession_id", "pango_lineage", F.array_sort(genome_tokens(F.col("aa_substitutions"))).alias("tokens"))
    rows = stored(rows.filter(F.size("tokens") > 0), "genome_sets")
    profiles = stored(lineage_profiles(rows), "profiles")
    typical = profiles.select(F.explode("tokens").alias("token")).distinct()
    if (lineages := profiles.count()) * typical.count() > MOST_CELLS:
        raise ValueError(f"{lineages} lineages have too many typical substitutions for one task; raise MOST_CELLS")
    if not lineages:
        return rows.select("accession_id", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in SCORES.split(", ")))
    known = {r.lineage: r.tokens for r in profiles.select("lineage", "tokens").toLocalIterator()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = BreakPoints(known)
        for batch in batches:
            found = zip(*map(points.search, batch.column(0).to_pylist()), strict=True)
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found, kinds)], ["typical", *(c.split()[0] for c in SCORES.split(", "))])

    listed = F.broadcast(typical.agg(F.collect_set("token").alias("known")))
    parts = stored(rows.crossJoin(listed).select("accession_id", F.array_intersect("tokens", "known").alias("typical"), F.size("tokens").alias("size")), "typical_sets")
    found = stored(parts.select("typical").distinct().mapInArrow(search, f"typical array<string>, {SCORES}"), "break_points")
    others = F.col("size") - F.size("typical")
    scores = {"one_lineage": F.col("one_lineage") + others, "two_lineages": F.col("two_lineages") + others}
    return look_up(parts, found, ["typical"]).withColumns(scores).select("accession_id", *(c.split()[0] for c in SCORES.split(", ")))
