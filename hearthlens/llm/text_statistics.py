"""Counts of words, symbols and repetitions in whole texts, as column expressions.

A word is a run of characters other than blank, ``\\t``, ``\\n``, ``\\v``,
``\\f`` and ``\\r``.  Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "[#*$%&|<>]+"


def words_of(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def with_text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in three-word windows that occur twice or more
    in the text.  Each step below is a column of its own, so that Spark
    computes it once a row.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = F.size("stat_windows")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    step = documents.withColumn("stat_words", words_of(F.col(text_column))).withColumn("stat_lines", lines)
    step = step.withColumns(
        {
            "n_words": F.size("stat_words").cast("long"),
            "word_chars": F.length(F.array_join("stat_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("stat_lines").cast("long"),
            "n_dup_lines": (F.size("stat_lines") - F.size(F.array_distinct("stat_lines"))).cast("long"),
            "stat_hashes": F.transform("stat_words", lambda word: F.xxhash64(word)),
        }
    ).drop("stat_words", "stat_lines")
    rest = F.greatest(F.size("stat_hashes") - 2, F.lit(0))
    pairs = F.zip_with(F.slice("stat_hashes", F.lit(1), rest), F.slice("stat_hashes", F.lit(2), rest), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("stat_hashes", F.lit(3), rest), lambda a, b: F.xxhash64(a, b))
    step = step.withColumn("stat_windows", windows)
    placed = F.sort_array(F.transform("stat_windows", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    step = step.withColumn("stat_placed", F.when(F.size(F.array_distinct("stat_windows")) < size, placed))
    again = F.zip_with(
        F.slice("stat_placed", F.lit(1), size - 1),
        F.slice("stat_placed", F.lit(2), size - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2)),
    )
    covered = F.size(F.array_distinct(F.flatten(F.filter(again, lambda x: x.isNotNull()))))
    return step.withColumn(
        "n_repeat_words", F.when(F.col("stat_placed").isNull(), 0).otherwise(covered).cast("long")
    ).drop("stat_hashes", "stat_windows", "stat_placed")
