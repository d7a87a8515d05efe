"""Near-duplicate classes against a comparison of all pairs, and the signatures' estimates."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from hearthlens.llm import bag_minhash, words
from hearthlens.llm.near_duplicates import near_duplicates, one_of_each_class


def _bag(text):
    found = text.split()
    return Counter(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else Counter()


def _similarity(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def _classes(rows):
    label = {k: k for k in range(len(rows))}
    bags = [_bag(text or "") for _, text in rows]
    for i in range(len(rows)):
        for j in range(i):
            if bags[i] and bags[j] and _similarity(bags[i], bags[j]) >= 0.8 and label[i] != label[j]:
                old = label[i]
                label = {k: label[j] if v == old else v for k, v in label.items()}
    groups = {}
    for k, v in label.items():
        groups.setdefault(v, []).append(rows[k][0])
    return {doc: min(group) for group in groups.values() for doc in group}


def _texts(seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 40, 90]))]
        for _ in range(draw.choice([1, 4, 9])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(50)}"
            rows.append(" ".join(copy))
    return list(enumerate([*rows, None, "", "  \n", "same same same same same same"]))


def test_classes_equal_those_of_all_pairs(spark, documents):
    rows = _texts(5)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, documents(rows)).collect()}
    assert got == _classes(rows)


def test_buckets_compared_in_several_blocks_give_the_same_classes(spark, documents, monkeypatch):
    monkeypatch.setattr("hearthlens.llm.near_duplicates.BLOCK_BYTES", 600)
    rows = _texts(6)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, documents(rows)).collect()}
    assert got == _classes(rows)


def test_one_document_of_each_class_stays_with_its_columns(spark, documents):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(3, text), (2, text), (2, text), (None, "other words entirely here now yes"), (7, None), (8, None)]
    kept = one_of_each_class(spark, documents(rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "extra"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "8", "None"]


def test_no_documents_give_no_classes(spark, documents):
    assert near_duplicates(spark, documents([])).count() == 0


def test_signatures_estimate_weighted_similarity_without_bias():
    draw, errors = random.Random(1), []
    for k in range(400):
        # New words each time: the hashes of the words are what varies.
        a = [f"{k}w{draw.randrange(12)}" for _ in range(60)]
        b = a[:40] + [f"{k}w{draw.randrange(12)}" for _ in range(30)]
        part = next(words.text_slices(pa.array([" ".join(a), " ".join(b)])))[1]
        signature = bag_minhash.signatures(*words.counted(*words.shingles(part, 1)), 2)
        errors.append((signature[0] == signature[1]).mean() - _similarity(Counter(a), Counter(b)))
    assert abs(np.mean(errors)) < 4 * np.std(errors) / len(errors) ** 0.5
