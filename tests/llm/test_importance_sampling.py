"""Importance sampling against a plain version that sorts all documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hearthlens.llm.importance_sampling import importance_ranks, nth_smallest, sampled_documents

LOWER = {c: c + 32 for c in range(65, 91)}


def _buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(word.encode()) % 50 for word in words]


def _expected(rows, target, percent, least):
    corpus = Counter(b for _, text in rows for b in _buckets(text))
    wanted = Counter(b for text in target for b in _buckets(text))
    s_all, t_all = sum(corpus.values()) + 50, sum(wanted.values()) + 50
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(50)]
    scored = []
    for doc_id, text in rows:
        found = _buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score))
    eligible = sorted((-score, doc_id) for doc_id, n, _, score in scored if n >= least)
    ranks = {doc_id: k for k, (_, doc_id) in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return sorted((*row, ranks.get(row[0])) for row in scored)


def _rows(seed):
    draw = random.Random(seed)
    words = [*(f"w{k}" for k in range(200)), "É", "naïve", "Été", "x_y", "日本", "don't", "A1"]
    return [(k - 20, " ".join(draw.choices(words, k=draw.randrange(60)))) for k in range(300)] + [(900, None), (901, ""), (902, "?!")]


def test_ranks_equal_those_of_a_full_sort(spark, documents):
    rows, target = _rows(1), ["w1 w2 w3 W4 w5", "w1 É", None]
    targets = spark.createDataFrame([(text,) for text in target], "text string")
    for percent, least in ((10, 20), (100, 0), (37, 5), (0, 1)):
        got = importance_ranks(spark, documents(rows), targets, percent, least, buckets=50)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(tuple(r) for r in got.collect()) == _expected(rows, target, percent, least)


def test_repeated_rows_and_null_ids_take_exactly_the_wanted_places(spark, documents):
    rows = [(7, "the same words")] * 9 + [(None, "the same words")] * 3
    targets = spark.createDataFrame([], "text string, score int")
    got = importance_ranks(spark, documents(rows), targets, percent=50, least_words=1).collect()
    assert len(got) == 12
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4, 5, 6]


def test_sampled_documents_keep_their_columns(spark, documents):
    targets = spark.createDataFrame([("w1 w2",)], "text string")
    frame = documents(_rows(2))
    kept = sampled_documents(spark, frame, targets, percent=20, least_words=10)
    assert sorted(kept.columns) == sorted(frame.columns)
    ranks = importance_ranks(spark, frame, targets, percent=20, least_words=10)
    assert kept.count() == ranks.where("rank is not null").count() > 0


def test_no_documents_give_no_ranks(spark, documents):
    assert importance_ranks(spark, documents([]), spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("values", [[5], [3, 3, 3], [-(2**62), 0, 1, 1, 2**62], list(range(-50, 50))])
def test_thresholds_are_found_by_counting(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    for n in {1, len(values) // 2 + 1, len(values)}:
        assert nth_smallest(frame, "v", n) == np.sort(values)[n - 1]
