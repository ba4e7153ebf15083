"""Lineage names: shell-style glob matching, shortening and grouping."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from genosurv.functions.text import first_match

_GLOB_META = set("*?[")

# Lineage groups used in lineage-mix reports: the label and the globs it covers.
# The first rule that matches wins.
LINEAGE_GROUP_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("BA.1.*", ("BA.1", "BA.1.*")),
    ("BA.5.*", ("BA.5", "BA.5.*")),
    ("XBB.*", ("XBB", "XBB.*")),
    ("BQ.1.*", ("BQ.1", "BQ.1.*")),
    ("B.1.617.2 + AY.*", ("B.1.617.2", "AY.*")),
)


def glob_to_regex(glob: str) -> str:
    """Java regex that matches exactly the whole strings the glob matches.

    ``*`` is any run, ``?`` one character, ``[seq]`` / ``[!seq]`` a listed or
    unlisted character; everything else is literal. An unclosed ``[`` is a
    literal bracket.
    """
    out = []
    i, n = 0, len(glob)
    while i < n:
        ch = glob[i]
        i += 1
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = i
            if j < n and glob[j] == "!":
                j += 1
            if j < n and glob[j] == "]":
                j += 1
            while j < n and glob[j] != "]":
                j += 1
            if j >= n:
                out.append(re.escape("["))
                continue
            body = glob[i:j]
            i = j + 1
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            members = []
            k = 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    lo, hi = body[k], body[k + 2]
                    if lo <= hi:
                        members.append(f"\\x{{{ord(lo):x}}}-\\x{{{ord(hi):x}}}")
                    k += 3
                else:
                    members.append(f"\\x{{{ord(body[k]):x}}}")
                    k += 1
            if not members:
                out.append("[^\\s\\S]" if not negate else "[\\s\\S]")
            else:
                out.append(("[^" if negate else "[") + "".join(members) + "]")
        else:
            out.append(f"\\Q{ch}\\E" if not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + "\\z"


def glob_predicate(c: Column, glob: str) -> Column:
    """Whole-value glob match. Plain names and ``prefix*`` use cheap string
    tests that reach the Parquet scan; other globs use an anchored regex."""
    if not _GLOB_META & set(glob):
        return c == F.lit(glob)
    head, star, tail = glob.partition("*")
    if star and not tail and not _GLOB_META & set(head):
        return c.startswith(head)
    return c.rlike(glob_to_regex(glob))


def unique_globs(globs: Iterable[str]) -> list[str]:
    """Globs in first-seen order with repeats removed."""
    return list(dict.fromkeys(globs))


def any_glob(c: Column, globs: Sequence[str]) -> Column:
    """OR of the glob tests; NULL for a NULL value. As a filter condition it
    can be pushed into the Parquet scan."""
    cond = None
    for g in unique_globs(globs):
        p = glob_predicate(c, g)
        cond = p if cond is None else (cond | p)
    return F.lit(True) if cond is None else cond


def matches_any(c: Column, globs: Sequence[str]) -> Column:
    """True when the value matches any glob; NULL values never match."""
    if not unique_globs(globs):
        return F.lit(True)
    return F.coalesce(any_glob(c, globs), F.lit(False))


def lineage_cut(c: Column) -> Column:
    """Capitals plus at most two numeric parts (``B.1.617.2`` -> ``B.1.617``)."""
    return first_match(c, r"([A-Z]+(?:\.[0-9]+){0,2})")


def lineage_group(c: Column, rules=LINEAGE_GROUP_RULES) -> Column:
    """Group label of the first matching rule; unmatched lineages stay as they are."""
    expr = None
    for label, globs in rules:
        cond = matches_any(c, globs)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return c if expr is None else expr.otherwise(c)


def variant_name(c: Column) -> Column:
    """The word after the first space when one word precedes it
    (``VOC Omicron GRA`` -> ``Omicron``, ``Former VOC Delta`` -> ``VOC``)."""
    return first_match(c, r"(?U)^\w* (\w+)")
