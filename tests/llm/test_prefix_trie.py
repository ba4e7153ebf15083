import hashlib
import random
import re

import pytest

from genosurv.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, part string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(conversations):
    """All nodes by listing every beginning of every conversation."""
    members = {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    found = []
    for node, own in members.items():
        under = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in under if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in under)]
        saved = sum((len(members[m]) - 1) * len(WORD.findall(m[-1][1])) for m in under if m)
        ends = ",".join(map(str, sorted(k for k in own if len(conversations[k]) == len(node))))
        children = sum(len(m) == len(node) + 1 for m in under)
        parent = min(members[node[:-1]]) if node else None
        found.append((min(own), len(node), parent, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def nodes(spark, conversations, **options):
    rows = [(k, i, role, text, 0, "clash") for k, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.trie_nodes(spark.createDataFrame(rows, SCHEMA), ids, **options).collect()), key=str)


def invented(seed, n, choices, depth):
    """Invented turns without meaning, few enough to be shared by many conversations."""
    pick = random.Random(seed)
    turns = [("user" if k % 2 else "", " ".join(["ab"] * k)) for k in range(choices)]
    return {pick.randrange(10**6): [pick.choice(turns) for _ in range(pick.randrange(depth))] for _ in range(n)}


@pytest.mark.parametrize("part_turns", [1, 7, 60, 500_000])
def test_nodes_equal_a_plain_count(spark, part_turns):
    """Also where parts are so small that nodes go on through many of them."""
    hot = [("user", "same first words"), ("bot", "same answer")]
    every = invented(1, 90, 2, 6) | {2_000_000 + k: hot for k in range(40)} | {3_000_000 + k: [*hot, ("user", "and then")] for k in range(9)}
    every |= {4_000_000: [("x", "deep")] * 120, 4_000_001: [("x", "deep")] * 120}
    assert nodes(spark, every, part_turns=part_turns) == plain(every)


def test_many_nodes_that_go_on(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(prefix_trie, "PIECE", 2)
    every = invented(2, 60, 2, 5)
    assert nodes(spark, every, part_turns=5) == plain(every)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 2, "a", "x"), (1, 2, "a", "x"), (2, 0, "", ""), (2, 5, "a", "x"), (None, 1, "a", "lost")]
    found = prefix_trie.trie_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = plain({1: [("", ""), ("a", "x"), ("a", "x")], 2: [("", ""), ("a", "x")]})
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_role_and_text_are_kept_apart(spark):
    assert len(nodes(spark, {1: [("ab", "c")], 2: [("a", "bc")]})) == 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.trie_nodes(empty).collect() == []
    only = prefix_trie.trie_nodes(empty, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
