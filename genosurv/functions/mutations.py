"""Amino-acid substitution tokens packed in a dump's substitution list.

A list looks like ``(Spike_N501Y,NSP12_P323L,Spike_H69del,...)``. Tokens are
found by regex, left to right and without overlap, so separators, brackets
and spaces never matter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any gene token: gene, '_', reference residue(s), position, observed residue(s).
TOKEN_PATTERN = r"([A-Za-z0-9]+)_([A-Za-z]+)([0-9]+)([A-Za-z]+)"


def gene_token_pattern(gene: str) -> str:
    """Whole-text token pattern of one gene, with no left boundary
    (a gene name that merely ends in ``gene`` also matches)."""
    return rf"\Q{gene}_\E[A-Za-z]+[0-9]+[A-Za-z]+"


def all_tokens(c: Column) -> Column:
    """Array of every token text in the list; NULL or matchless text gives []."""
    return F.coalesce(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def token_struct(token: Column) -> Column:
    """Split a token text into ``gene, ref, pos, seq``: at its only ``_``, then around its digits."""
    change = F.substring_index(token, "_", -1)
    sides = F.split(change, "[0-9]+")
    ref, seq = sides[0], sides[1]
    pos = F.substring(change, F.length(ref) + 1, F.length(change) - F.length(ref) - F.length(seq))
    return F.struct(
        F.substring_index(token, "_", 1).alias("gene"), ref.alias("ref"), pos.cast("int").alias("pos"), seq.alias("seq"))


def parsed_tokens(c: Column, gene: str | None = None) -> Column:
    """Array of ``struct(gene, ref, pos, seq)`` for the list, optionally only
    the tokens whose gene equals ``gene`` exactly. The list is searched once."""
    found = all_tokens(c)
    if gene is not None:
        found = F.filter(found, lambda t: t.startswith(gene + "_"))
    return F.transform(found, token_struct)


def gene_changes(c: Column, gene: str) -> Column:
    """Array of position and observed residue (``501Y``) of every token whose gene equals ``gene`` exactly.

    Only this gene's tokens are searched for, and none is split; ``change_parts``
    splits the texts, best after they are counted.
    """
    name = re.escape(gene)
    pattern = rf"{name}_(?<![A-Za-z0-9]{name}_)[A-Za-z]+0*([0-9]+[A-Za-z]+)"
    return F.coalesce(F.regexp_extract_all(c, F.lit(pattern), 1), F.array().cast("array<string>"))


def change_parts(change: Column) -> tuple[Column, Column]:
    """``pos`` and ``seq`` of a text from ``gene_changes``."""
    digits = F.regexp_extract(change, "^[0-9]+", 0)
    return digits.cast("int").alias("pos"), F.substring(change, F.length(digits) + 1, F.length(change)).alias("seq")


def gene_tokens(c: Column, gene: str = "Spike") -> Column:
    """Array of whole token texts of one gene (``Spike_N501Y``)."""
    return F.coalesce(
        F.regexp_extract_all(c, F.lit(gene_token_pattern(gene)), 0),
        F.array().cast("array<string>"),
    )


def token_position(token: Column) -> Column:
    """First run of digits in a token, as an integer."""
    return F.regexp_extract(token, r"([0-9]+)", 1).cast("int")
