"""Comparisons between sequences: invented cases with known answers, and plain comparisons of all pairs."""

import random

import pytest
from fixtures import assert_same, data_dir, rows_of

from genosurv.operators import linkage, lookup, matching, recombinants
from genosurv.plans import matches

SEQUENCE = "accession_id string, pango_lineage string, aa_substitutions string"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_suggestions_equal_a_comparison_with_all_lineages(spark, monkeypatch, tables, sent):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", sent)
    assert_same(matches.suggest_lineages(spark, data_dir(tables)), matches.SUGGEST_LINEAGES_SQL, data_dir(tables))


def test_ties_go_to_more_rows_then_the_smaller_name(spark):
    rows = [("a1", "B", "S_A1B,S_A2B"), ("a2", "B", "S_A1B,S_A2B"), ("b1", "A", "S_A1B,S_A3B"), ("c1", "C", "S_A3B,S_A4B"), ("d1", "D", "S_A4B,S_A5B")]
    asked = [("q1", None, "S_A1B"), ("q1", None, "S_A1B"), ("q2", "Unassigned", "S_A3B"), ("q3", None, "S_Z9Z"), ("q4", None, "()"), ("q5", None, None)]
    found = matching.suggest_lineages(spark.createDataFrame(rows + asked, SEQUENCE))
    assert rows_of(found) == [("q1", "B", 0.5), ("q1", "B", 0.5), ("q2", "A", 0.5), ("q3", None, 0.0)]


def test_random_sets_find_their_best_lineage(spark):
    pick = random.Random(4)
    tokens = [f"S_A{i}B" for i in range(25)]
    rows = [(f"s{i}", pick.choice([None, *"ABCDEFGH"]), ",".join(pick.sample(tokens, pick.randrange(1, 9)))) for i in range(150)]
    df = spark.createDataFrame(rows, SEQUENCE)
    sets = df.selectExpr("pango_lineage", "split(aa_substitutions, ',') AS tokens")
    profiles = {r.lineage: (r.rows, set(r.tokens)) for r in matching.lineage_profiles(sets).collect()}

    def best(own):
        ranked = [(-len(own & p) / len(own | p), -n, name) for name, (n, p) in profiles.items()]
        return min(ranked)

    expected = []
    for key, lineage, text in rows:
        if lineage is None:
            distance, _, name = best(set(text.split(",")))
            expected.append((key, name if distance else None, round(-distance, 9) + 0.0))
    assert rows_of(matching.suggest_lineages(df)) == sorted(expected, key=repr)


def test_scores_equal_a_search_of_all_break_points(spark, small):
    found = matches.recombinant_scores(spark, small).select("accession_id", "one_lineage", "two_lineages")
    assert_same(found, matches.RECOMBINANT_SCORES_SQL, small)


def test_planted_recombinant_is_found_and_pure_sequences_are_not(spark):
    left = {"A": "NSP3_A1B,NSP12_A5B", "B": "NSP3_C2D,NSP12_C6D"}
    right = {"A": "Spike_A7B,N_A8B", "B": "Spike_C9D,N_C4D"}
    rows = [(f"{x}{i}", x, f"{left[x]},{right[x]}") for x in "AB" for i in range(5)]
    rows += [("mixed", None, f"{left['A']},{right['B']},ORF9_A1B,Spike_X1Y"), ("none", None, "ORF9_A1B")]
    found = {r.accession_id: tuple(r)[1:] for r in recombinants.recombinant_scores(spark.createDataFrame(rows, SEQUENCE)).collect()}
    assert found.pop("mixed") == (5, 1, "A", "B", "NSP12", 6)
    assert {v[:2] for v in found.values()} == {(0, 0)} and len(found) == 10


def test_scores_without_known_lineages(spark):
    df = spark.createDataFrame([("x", None, "Spike_A1B")], SEQUENCE)
    assert [tuple(r) for r in recombinants.recombinant_scores(df).collect()] == [("x", *[None] * 6)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_equal_a_comparison_of_all_haplotypes(spark, tables):
    assert_same(matches.haplotype_links(spark, data_dir(tables)), matches.HAPLOTYPE_LINKS_SQL, data_dir(tables))


def test_links_add_exactly_one_token(spark):
    rows = [("S_A1B", 4), ("S_A1B,S_A2B", 3), ("S_A1B,S_A3B", 2), ("S_A1B,S_A2B,S_A3B", 1), ("S_a1B,S_A2B", 1), ("S_A2B,S_A4B,S_A5B", 9)]
    found = linkage.haplotype_links(spark.createDataFrame(rows, "haplotype string, sequences long"))
    assert rows_of(found) == [
        ("S_A1B", "S_A1B,S_A2B", "S_A2B", 4, 3), ("S_A1B", "S_A1B,S_A3B", "S_A3B", 4, 2),
        ("S_A1B,S_A2B", "S_A1B,S_A2B,S_A3B", "S_A3B", 3, 1), ("S_A1B,S_A3B", "S_A1B,S_A2B,S_A3B", "S_A2B", 2, 1)]


def test_break_points_against_all_pairs_of_lineages():
    profiles = {"A": ["NSP1_A5B", "Spike_N9Y", "N_K3R"], "B": ["NSP1_A5C", "Spike_N9Y", "Spike_D7G"], "C": []}
    points = recombinants.BreakPoints(profiles)
    tokens = list(points.column)
    for own in ([t for k, t in enumerate(tokens) if n >> k & 1] for n in range(2 ** len(tokens))):
        apart = {name: [(t in own) != (t in typical) for t in tokens] for name, typical in profiles.items()}
        one, two, left, right, *place = points.search(own)
        cut = 1 + max(k for k, t in enumerate(tokens) if recombinants._place(t) == (recombinants.GENES.index(place[0]), place[1]))
        assert one == min(map(sum, apart.values()))
        assert two == sum(apart[left][:cut]) + sum(apart[right][cut:])
        assert two == min(sum(a[:k]) + sum(b[k:]) for a in apart.values() for b in apart.values() for k in range(1, len(tokens) + 1)
                          if k == len(tokens) or recombinants._place(tokens[k - 1]) != recombinants._place(tokens[k]))


def test_lineages_without_typical_substitutions():
    assert recombinants.BreakPoints({"A": [], "B": []}).search([]) == (0, 0, "A", "A", None, None)
