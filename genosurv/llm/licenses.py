"""License scans by diagonal voting.

Every word pair of a text is looked up in known license statements. A match
votes for the diagonal "position in the text minus position in the statement".
A statement that stands in a text has all its votes on one diagonal, or on
neighbouring ones where words were left out or added. Neighbouring diagonals
are merged into a span.

Words that tell a license, such as "nc" or the version, vote singly too, and a
span needs all of its statement's. Its words are then aligned with the
statement: up to ``GAP`` may be missing or added in all, but none that tells
the license may be missing, and none that would make it another one may be added.

Null texts have no words. Each row gives one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm.grams import sized_grams
from genosurv.llm.words import ALPHANUMERIC, Words, map_texts, split_words
from genosurv.session import table

#: Phrases that name a license, with its label. Each place where one stands counts.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Statements that grant or reserve rights, with their labels. Up to 64 words each.
STATEMENTS = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("licensed under the gnu general public license version 2", "gpl-2.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("licensed under cc by nc sa 4 0", "cc-by-nc-sa-4.0"),
    ("licensed under cc by nd 4 0", "cc-by-nd-4.0"),
    ("licensed under cc by nc nd 4 0", "cc-by-nc-nd-4.0"),
    ("licensed under cc by 4 0", "cc-by-4.0"),
    ("all rights reserved", "all-rights-reserved"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-grant"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
)
#: Words that make a statement another one where they are added.
CHANGING = frozenset("nc sa nd lesser affero library 1 2 3 4 5 not no some".split())
#: Words that a statement cannot lack.
TELLING = CHANGING | frozenset("licensed apache general cc by mozilla all rights reserved granted permitted".split())
#: Words that may be missing or added in a statement.
GAP = 2
REPORT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


class Statements:
    """Phrases and statements with what votes for them, by the hashes of words and word pairs."""

    def __init__(self) -> None:
        texts, self.labels = zip(*PHRASES, *STATEMENTS, strict=True)
        split, words = [t.split() for t in texts], split_words(pa.array(texts), ALPHANUMERIC)
        self.phrase = np.arange(len(texts)) < len(PHRASES)
        self.hashes = [words.hashes[a:b].tolist() for a, b in zip(words.first, words.first[1:], strict=False)]
        self.telling = [[w in TELLING for w in own] for own in split]
        changing = dict(zip(sorted(CHANGING), split_words(pa.array(sorted(CHANGING)), ALPHANUMERIC).hashes.tolist(), strict=True))
        self.changing = [{h for w, h in changing.items() if w not in own} for own in split]
        self.pairs = words.counts - 1
        self.least = np.where(self.phrase, self.pairs, np.maximum(1, self.pairs - 2 * GAP))  # a word more or less parts two pairs at most

        statement, offset, gram = sized_grams(words, [1, 2])
        single = np.arange(len(gram)) < len(words.hashes)
        votes = np.array([not one or not self.phrase[s] and self.telling[s][o] for s, o, one in zip(statement, offset, single, strict=True)])
        order = np.flatnonzero(votes)[np.argsort(gram[votes], kind="stable")]
        self.statement, self.offset, single = statement[order], offset[order], single[order]
        bit = np.uint64(1) << self.offset.astype(np.uint64)
        self.pair_bit, self.word_bit = np.where(single, np.uint64(0), bit), np.where(single, bit, np.uint64(0))
        self.grams, self.begin, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.needed = np.zeros(len(texts), np.uint64)
        np.bitwise_or.at(self.needed, self.statement, self.word_bit)


@lru_cache(maxsize=1)
def statements() -> Statements:
    return Statements()


def changes(text: Sequence[int], statement: Sequence[int], telling: Sequence[bool], changing: set[int]) -> int:
    """Words that are missing or added where the statement stands best in the text; more than ``GAP`` if it does not."""
    far = GAP + 1
    row = [0]
    for needed in telling:
        row.append(far if needed else row[-1] + 1)
    best = row[-1]
    for word in text:
        above, row = row, [0]
        for i, own in enumerate(statement):
            missing = far if telling[i] else row[i] + 1
            added = far if word in changing else above[i + 1] + 1
            row.append(min(missing, added, above[i] if word == own else far))
        best = min(best, row[-1])
    return best


def license_spans(words: Words) -> list[tuple[int, int, int, float]]:
    """Text, statement, first diagonal and share of the statement's word pairs, for each place of a phrase or statement."""
    known = statements()
    text, position, gram = sized_grams(words, [1, 2])
    at = np.minimum(np.searchsorted(known.grams, gram), len(known.grams) - 1)
    hit = np.flatnonzero(known.grams[at] == gram)
    if not len(hit):
        return []
    n = known.count[at[hit]]
    vote = np.repeat(known.begin[at[hit]] - np.cumsum(n) + n, n) + np.arange(n.sum())
    hit = np.repeat(hit, n)
    text, statement, diagonal = text[hit], known.statement[vote], position[hit] - known.offset[vote]
    order = np.lexsort((diagonal, text, statement))
    text, statement, diagonal, vote = text[order], statement[order], diagonal[order], vote[order]
    apart = np.diff(diagonal) > np.where(known.phrase[statement[1:]], 0, GAP)
    first = np.flatnonzero(np.concatenate([[True], apart | (np.diff(text) != 0) | (np.diff(statement) != 0)]))
    last = np.append(first[1:], len(vote)) - 1
    pairs = np.bitwise_count(np.bitwise_or.reduceat(known.pair_bit[vote], first))
    single = np.bitwise_or.reduceat(known.word_bit[vote], first)
    own = statement[first]
    spans = []
    for k in np.flatnonzero((pairs >= known.least[own]) & (single == known.needed[own])):
        t, s, low, high = int(text[first[k]]), int(own[k]), int(diagonal[first[k]]), int(diagonal[last[k]])
        if not known.phrase[s]:
            begin, end = words.first[t] + max(0, low - GAP), min(words.first[t + 1], words.first[t] + high + len(known.hashes[s]) + GAP)
            if changes(words.hashes[begin:end].tolist(), known.hashes[s], known.telling[s], known.changing[s]) > GAP:
                continue
        spans.append((t, s, low, float(pairs[k] / known.pairs[s])))
    return spans


def license_report(documents: DataFrame) -> DataFrame:
    """Places of license phrases and the labels of all license statements, for each document."""

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, known = split_words(batch.column(1), ALPHANUMERIC), statements()
        places, base, labels, score = ([kind() for _ in range(batch.num_rows)] for kind in (list, set, set, float))
        for text, statement, start, coverage in license_spans(words):
            labels[text].add(known.labels[statement])
            score[text] = max(score[text], coverage)
            if known.phrase[statement]:
                base[text].add(known.labels[statement])
                places[text].append(start)
        longs = [words.counts, map(len, places), (min(p, default=None) for p in places), (max(p, default=None) for p in places)]
        names = [[",".join(sorted(x)) for x in found] for found in (base, labels)]
        columns = [batch.column(0), *(pa.array(list(x), pa.int64()) for x in longs), *(pa.array(x, pa.string()) for x in names), pa.array(score, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in REPORT.split(", "))])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_texts(source, report, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {REPORT}")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The license report of every document."""
    return license_report(table(spark, tables, "documents"))
