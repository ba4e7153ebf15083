"""Persons recognised across registry rows; all names and addresses are invented."""

import random
import re

import pytest
from fixtures import rows_of

from genosurv.operators import lookup
from genosurv.operators.graph import components
from genosurv.operators.persons import same_persons


def near(a, b):
    """At most one character inserted, deleted or replaced, by trying all places."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(rows):
    """The smallest key of each row's group, by comparing all rows."""
    words = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    keys, root = {}, {}
    for key, name, address in rows:
        first = words(name)[:2]
        root[key] = key
        if re.search(r"\d", address or "") and len(first) == 2 and min(map(len, first)) > 1:
            keys[key] = [w for w in words(address) if w != "д"], " ".join(first)
    for _ in rows:
        for a, (place, name) in keys.items():
            for b, (other, named) in keys.items():
                if place == other and near(name, named):
                    root[a] = root[b] = min(root[a], root[b])
    return sorted(root.items())


def persons(spark, rows):
    df = spark.createDataFrame(rows, "key string, name string, address string")
    return [(r.key, r.person) for r in sorted(same_persons(df, ["key"]).collect())]


CASES = [
    ("a", "Иванов Иван Петрович", "Тверь, ул. Мира, д. 5"), ("b", "ИВАНОВ  ИВАН", "тверь ул мира 5"), ("c", "Иваонв Иван", "Тверь ул Мира 5"),
    ("d", "Иванв Иван", "Тверь ул Мира 5"), ("e", "Ивано Иван", "Тверь ул Мира 5"), ("f", "Иванов Иван", "Тверь ул Мира 6"),
    ("g", "Иванов Иван", "Тверь"), ("h", "Иванов Иван", None), ("i", None, "Тверь 1"), ("j", "Иванов И", "Тверь ул Мира 5"),
    ("k", "Иванов Игорь", "Тверь ул Мира 5"), ("l", "", "Тверь 1"), ("m", "Иванов", "Тверь 1"), ("n", "Иванов", "Тверь 1"),
]


def test_misspelt_names_are_joined_and_namesakes_stay_apart(spark):
    found = persons(spark, CASES)
    assert found == plain(CASES)
    assert {p for k, p in found if k in "abcde"} == {"a"}  # "c" only through "d"
    assert all(k == p for k, p in found if k not in "abcde")


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_groups_equal_a_comparison_of_all_rows(spark, monkeypatch, sent):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", sent)
    pick = random.Random(6)
    name = lambda: "".join(pick.choice("аб") for _ in range(pick.randrange(2, 6)))
    rows = [(f"{i:03}", f"{name()} {name()}", f"дом {pick.randrange(12)}") for i in range(250)]
    assert persons(spark, rows) == plain(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert rows_of(components(links)) == sorted([(i, 1) for i in range(2, 61)] + [(101, 100)], key=repr)
