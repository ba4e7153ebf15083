import random
from pathlib import Path

import pytest
from brute import components, shingles

from genosurv.llm import jaccard_join
from genosurv.operators import lookup
from genosurv.session import shared_dir


def invented(seed):
    """Texts without meaning: groups of near copies of long and short texts, edited ever more, and texts that share long passages."""
    pick = random.Random(seed)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    texts, passages = [], [words(70) for _ in range(3)]
    for size in (30, 110, 400):
        base = words(size)
        for edits in range(14):
            text = list(base)
            for _ in range(edits * size // 120):
                text[pick.randrange(size)] = f"x{pick.randrange(10**6)}"
            texts.append(text)
    for k in range(45):
        texts.append([*words(pick.choice([8, 12, 20, 300])), *passages[k % 3], *(passages[(k + 1) % 3] if k % 5 == 0 else []), *words(5)])
    texts += texts[:4]
    pick.shuffle(texts)
    return {i: " ".join(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize(("full", "sent"), [(2, 1_000_000), (16, 1_000_000), (5, 0)])
def test_components_match_all_pairs_however_full_entries_are(spark, monkeypatch, full, sent):
    monkeypatch.setattr(jaccard_join, "FULL", full)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", sent)
    monkeypatch.setattr(jaccard_join, "WIDESPREAD", 50)
    texts = invented(full)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(rows).collect()}
    expected = components(texts)
    assert found == {k: (len(shingles(t)), expected[k]) for k, t in texts.items()}
    assert 10 < len(set(expected.values())) < len(texts) - 12


def test_near_copies_of_long_texts_store_less_than_the_texts_take(spark):
    """The texts are made up for this test."""
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*.parquet") if f.is_file())
    base = [f"w{random.Random(k).randrange(10**6)}" for k in range(20_000)]
    texts = [" ".join([*base[:k], "other", *base[k:]]) for k in range(0, 20_000, 1000)]
    before = stored()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.near_duplicates(rows).collect()} == {0}
    assert stored() - before < sum(map(len, texts))
