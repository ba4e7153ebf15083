"""Operators over whole texts against plain versions, with missing, blank and repeated rows."""

import hashlib

import pytest
from brute import alphanumeric, components, places, spaced, without_repeats
from pyspark.sql import functions as F

from genosurv.llm import decontamination, jaccard_join, licenses, quality, secrets, suffix_buckets, toxicity


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect()}


def test_near_duplicates_match_all_pairs(documents, texts):
    found = by_id(jaccard_join.near_duplicates(documents))
    assert {k: r.component_id for k, r in found.items()} == components(texts)
    kept = {r.doc_id for r in jaccard_join.without_copies(documents).collect()}
    assert kept == set(components(texts).values())


def test_one_row_stays_of_each_group(spark, texts):
    # Invented rows: repeated ones, copies without an id, and ids that stand for several texts.
    a, b, c, d = texts[20], texts[9], texts[10], texts[11]
    rows = [(7, a), (7, a), (7, a), (None, b), (None, b), (5, c), (8, c), (3, d), (5, d), (None, d), (None, None), (None, None)]
    kept = jaccard_join.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(7, a), (None, b), (5, c), (3, d), (None, None), (None, None)], key=repr)


def test_repeated_strings_go_from_later_documents(documents, texts):
    found = by_id(suffix_buckets.without_repeats(documents))
    assert {k: bytes(r.kept) for k, r in found.items()} == without_repeats(texts)
    assert found[21].n_removed == found[21].n_bytes and found[21].n_spans == 1


def test_benchmark_windows(spark, documents, texts):
    item = " ".join(texts[3].split()[5:17]).translate({c: c - 32 for c in range(97, 123)})
    benchmark = spark.createDataFrame([("a", item), ("b", "one"), ("c", None), ("d", ""), (None, texts[4])], "item_id string, text string")
    found = by_id(decontamination.contamination(documents, benchmark))
    size = len(alphanumeric(item))
    assert (found[3].n_hit, found[3].n_items, found[3].n_words) == (size, 1, len(alphanumeric(texts[3])))
    assert found[3].items_sha256 == hashlib.sha256(b"a").hexdigest()
    assert {k for k, r in found.items() if r.contaminated} == {3, 4, 43, 44}
    assert (found[4].n_hit, found[4].n_items, found[4].items_sha256) == (found[4].n_words, 0, hashlib.sha256(b"").hexdigest())
    empty = decontamination.contamination(documents, benchmark.limit(0))
    assert empty.where("contaminated").count() == 0 and empty.count() == len(texts)


def test_only_rows_with_benchmark_windows_go(spark, texts):
    # Invented rows without an id or with a shared one.
    rows = [(None, texts[3]), (None, texts[5]), (6, texts[3]), (6, texts[7]), (None, None)]
    benchmark = spark.createDataFrame([("a", texts[3])], "item_id string, text string")
    kept = decontamination.without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, texts[5]), (6, texts[7]), (None, None)], key=repr)


def test_license_places_and_statements(spark):
    rows = {
        1: "See the MIT-License, or the mit license.", 2: "Licensed under the Apache License, Version 2.0", 3: "general public\nlicense",
        4: "all rights reserved", 5: None, 6: "license mit", 7: "licensed under the really new gnu general public license version 3",
    }
    found = by_id(licenses.license_report(spark.createDataFrame(list(rows.items()), "doc_id long, text string")))
    for k, text in rows.items():
        spots = [p for phrase, _ in licenses.PHRASES for p in places(alphanumeric(text), phrase.split())]
        assert (found[k].n_base, found[k].first_word, found[k].last_word) == (len(spots), min(spots, default=None), max(spots, default=None))
    assert found[2].labels == "apache,apache-2.0" and found[4].labels == "all-rights-reserved" and found[4].base_labels == ""
    assert found[1].base_labels == "mit" and found[7].base_labels == "gpl" and found[7].labels == "gpl,gpl-3.0"


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License 2.0", "apache,apache-2.0"),
    ("This text is licensed under a CC BY 4.0 license.", "cc-by-4.0"),
    ("licensed under CC BY-NC-SA 4.0", "cc-by-nc-sa-4.0"),
    ("licensed under CC-BY-NC 4.0", "cc-by-nc-4.0"),
    ("licensed under the GNU General Public License, v. 3", "gpl,gpl-3.0"),
    ("licensed under the GNU General Public License 2", "gpl,gpl-2.0"),
    ("licensed under the GNU Lesser General Public License version 3", "gpl"),
    ("subject to the terms of the Mozilla Public License, version 2.0", "mpl-2.0"),
    ("for all: some rights reserved", ""),
    ("all rights of the citizens", ""),
    ("redistribution and use in source and binary forms with or without modification are prohibited", ""),
])
def test_changed_license_statements(text, labels):
    known = licenses.statements()
    words = licenses.split_words(licenses.pa.array(["4 0 the", text]), licenses.ALPHANUMERIC)
    spans = licenses.license_spans(words)
    assert ",".join(sorted({known.labels[s] for _, s, _, _ in spans})) == labels
    assert all(t == 1 and 0 < score <= 1 for t, _, _, score in spans)


def test_secrets_by_ownership(spark):
    # Invented credentials.
    shared, own = "abcdef0123456789", "Zx9Kq2Lm4Np7Rt1V"
    rows = [(i, f"é password = '{shared}'", f"o{i}", f"r{i}") for i in range(4)]
    rows += [(9, f"token: {own} and AKIA{own.upper()} short token=abc", "o9", "r9"), (10, None, None, None), (9, f"token: {own} and AKIA{own.upper()} short token=abc", "o9", "r9")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    found = by_id(secrets.secret_report(documents, F.col("owner"), F.col("repository")))
    assert (found[0].n_assign, found[0].n_hex, found[0].n_live, found[0].spans) == (1, 1, 0, "assign:2:30,hex:14:30")
    assert (found[9].n_assign, found[9].n_access, found[9].n_live) == (1, 1, 2)
    assert found[10].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = by_id(secrets.redact(documents, F.col("owner"), F.col("repository")))
    assert shared in clean[0].text and own not in clean[9].text and clean[10].text is None


def test_rule_counts(documents, texts):
    found = by_id(quality.rule_statistics(documents))
    for k, text in texts.items():
        words = spaced(text)
        grams = list(zip(words, words[1:], words[2:], strict=False))
        again = {i + j for i, g in enumerate(grams) for j in range(3) if grams.count(g) > 1}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_duplicate_lines_and_symbols(spark):
    text = "a # b\n\n \na # b\na # b\n *"
    found = quality.rule_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.n_dup_lines, found.n_symbols) == (2, 4)


def test_forest_isolates_outliers():
    rows = quality.features(quality.np.array([[100] * 99 + [100], [500] * 100, [0] * 99 + [90], [0] * 100, [0] * 100, [90] * 100, [9] * 100, [0] * 100]))
    marks = quality.IsolationForest.grow(rows).anomaly(rows)
    assert marks[99] > marks[:99].max()


def test_toxicity_learns_words_held_out(spark):
    # Invented stand-ins for insults, with toxic labels.
    rows = [(i, f"some plain words {i} " + ("grumbledork zonk" if i % 4 == 0 else "kind people"), i % 4 == 0) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()
    assert all((r.score >= 0.5) == (r.key % 4 == 0 and r.key != 999) for r in scored)
    constant = toxicity.fit_toxicity(documents, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(documents, constant).agg(F.max("score")).first()[0] == pytest.approx(0, abs=1e-6)


def test_toxicity_learns_pairs_of_words(spark):
    """Invented groups and taunts: each taunt is labelled toxic with one of the groups only, so no word tells anything alone."""
    rows = []
    for i in range(1200):
        group, taunt = i % 2, i // 2 % 2
        words = ["plain", f"w{i % 37}", f"v{i % 23}", "zonkers" if group else "people", "grumble" if taunt else "speak"]
        rows.append((i, " ".join(words), int(group == taunt)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, both int")
    labels = documents.selectExpr("doc_id", "both AS toxic")
    model = toxicity.fit_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents, model).where(toxicity.held_out("key")).collect()
    assert len(scored) > 100 and all((r.score >= 0.5) == (r.key % 4 in (0, 3)) for r in scored)
    model.factors[:] = 0
    alone = toxicity.score_toxicity(documents, model).where(toxicity.held_out("key")).collect()
    assert sum((r.score >= 0.5) == (r.key % 4 in (0, 3)) for r in alone) < 0.7 * len(alone)


def test_secrets_are_cut_row_by_row(spark):
    """Invented credentials; rows without an id must not affect each other."""
    own = "password = invented-secret-value-1"
    rows = [(None, own, "a"), (None, "see invented-secret-value-1 in the text", "a"), (7, own.replace("1", "2"), "b"), (7, "invented-secret-value-2", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cut = secrets.redact(documents, F.col("source"), F.col("source")).collect()
    assert sorted(r.text for r in cut) == ["invented-secret-value-2", "password = [secret]", "password = [secret]", "see invented-secret-value-1 in the text"]


def test_many_secrets_in_one_text(spark):
    """Invented hexadecimal values, more than one list holds."""
    values = [f"{i * 7919 + 0xABCDEF0123:017x}" for i in range(500)]
    rows = spark.createDataFrame([(1, " ".join(values), "a")], "doc_id long, text string, source string")
    found = secrets.secret_report(rows, F.col("source"), F.col("source")).first()
    assert found.n_hex == 500
    assert found.spans.split(",")[:500] == [f"hex:{18 * i}:{18 * i + 17}" for i in range(500)]


def test_empty_tables(documents):
    none = documents.limit(0)
    assert jaccard_join.near_duplicates(none).count() == 0
    assert suffix_buckets.without_repeats(none).count() == 0
    assert licenses.license_report(none).count() == 0
    assert secrets.secret_report(none, F.col("source"), F.col("lang")).count() == 0
