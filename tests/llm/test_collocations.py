"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hearthlens.llm.collocations import collocations, lead_windows
from hearthlens.llm.text_parts import PART_BYTES, text_parts
from hearthlens.llm.words import WHITE_SPACE, word_spans

LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, 6):
                for at in range(len(found) - size + 1):
                    key = lang, tuple(found[at : at + size])
                    counts[key] = counts.get(key, 0) + 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    by_lang = {}
    for (lang, words), a in frequent.items():
        size = len(words)
        if any(
            other == lang and len(longer) > size and b >= a and any(longer[i : i + size] == words for i in range(len(longer)))
            for (other, longer), b in frequent.items()
        ):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, size)]
        score, _, (left, right) = min((1000 * a * totals[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
        by_lang.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in by_lang.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    )


def _rows(seed):
    draw = random.Random(seed)
    vocabulary = ["New", "york", "the", "é", "日本", "of", "a b", "x-y", "THE", *(f"w{k}" for k in range(30))]
    rows = [(None, "en"), ("", None), (" ,. \n\t", "en"), ("one", "fr")]
    for _ in range(60):
        found = []
        for _ in range(draw.randrange(120)):
            found += draw.choice([["new", "York", "city", "of", "lights"], ["of", "the"], [draw.choice(vocabulary)]])
            found.append(draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]))
        text = "".join(w if w.isspace() or w in (", ", ".") else w + " " for w in found)
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    return rows + rows[:20]


def test_phrases_equal_a_count_of_every_phrase(spark):
    rows = _rows(3)
    frame = spark.createDataFrame(rows, "text string, lang string")
    for least, top in ((6, 2000), (15, 7)):
        got = sorted(tuple(r) for r in collocations(spark, frame, least_count=least, top=top).collect())
        assert got and got == _expected(rows, least, top)


def test_one_text_of_many_parts_gives_the_same_phrases(spark):
    text = " . ".join(text or "" for text, _ in _rows(4)) + " . "
    times = 2 * PART_BYTES // len(text.encode())
    frame = spark.createDataFrame([(text, "en")], "text string, lang string").withColumn("text", F.repeat("text", F.lit(times)))
    got = sorted(tuple(r) for r in collocations(spark, frame, least_count=6 * times).collect())
    expected = _expected([(text, "en")], 6, 2000)
    assert got == [(*row[:3], *(count * times for count in row[3:7]), row[7]) for row in expected]


def test_sums_of_windows_do_not_grow_with_the_partitions_of_the_texts(spark):
    texts = spark.createDataFrame([("the new york city of lights", "en")] * 640, "text string, lang string").select("lang", "text")
    cores = spark.sparkContext.defaultParallelism
    few, many = (lead_windows(spark, texts.repartition(times * cores), 5, 100).collect() for times in (1, 8))
    assert len(many) <= len(few) == 6 * cores
    assert sum(row.n for row in many) == sum(row.n for row in few) == 6 * 640


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark, spark.createDataFrame([], "text string, lang string, w1 int")).count() == 0


def test_parts_hold_each_word_once_with_the_next_ones_behind():
    text = " ".join(f"w{k}" for k in range(300)) + "   " + "y" * 90 + " end"
    held = []
    for _, part, own in text_parts(pa.array(["a b", text, None]), WHITE_SPACE, 2, 64):
        _, _, first, end = word_spans(part, WHITE_SPACE)
        found = [part[0].as_py()[a:b].decode() for a, b in zip(first, end, strict=True)] if len(part) == 1 else ["a", "b"]
        n_own = int(np.searchsorted(first, own))
        held.append((found[:n_own], found[n_own:]))
    words = [w for own, _ in held for w in own]
    assert words == ["a", "b", *text.split()]
    for (_, behind), (after, more) in zip(held[1:], held[2:], strict=False):
        wanted = [*after, *more][:2]
        assert behind[: len(wanted)] == wanted
