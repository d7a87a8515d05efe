"""Exact, case-sensitive substring matching of many texts against many patterns.

A nested-loop ``contains`` join compares every text with every pattern.
Instead, each distinct text is cut into its substrings of exactly the lengths
that patterns have, and those are equi-joined with the patterns, so only true
matches meet and both sides can be hash-partitioned on the substring.  The set
of pattern lengths is read to the driver; it holds at most one integer per
possible pattern length, which is bounded by the longest pattern, not by the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pieces_of(text, size: int):
    """Every substring of ``text`` that is ``size`` characters long."""
    starts = F.sequence(F.lit(1), F.length(text) - F.lit(size - 1))
    return F.transform(starts, lambda i: F.substr(text, i, F.lit(size)))


def substring_matches(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Distinct pairs of a text from ``texts`` and a row of ``patterns`` it contains.

    NULL texts and NULL or empty patterns match nothing.  The result has
    ``text_col`` plus every column of ``patterns``; a text containing several
    patterns appears once per pattern.
    """
    usable = patterns.filter(F.length(F.col(pattern_col)) > 0)
    lengths = sorted(
        row[0]
        for row in usable.select(F.length(F.col(pattern_col)).alias("n")).distinct().collect()
    )
    distinct_texts = texts.select(F.col(text_col)).filter(F.col(text_col).isNotNull()).distinct()
    text = F.col(text_col)
    n = F.length(text)
    pieces = [
        F.when(n >= size, _pieces_of(text, size)).otherwise(F.array().cast("array<string>"))
        for size in lengths
    ] or [F.array().cast("array<string>")]
    candidates = distinct_texts.select(text, F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("_piece"))
    matched = candidates.join(usable, candidates["_piece"] == usable[pattern_col], "inner")
    return matched.select(text_col, *[usable[c] for c in patterns.columns]).distinct()
