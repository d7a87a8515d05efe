"""Mixing, URL rules, shards, quality rules and leaks on small rows, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from hearthlens.llm.decontamination import benchmark_leaks, clean_documents
from hearthlens.llm.mixing import cycling_weights, mix_repeats, mixed_documents, source_targets
from hearthlens.llm.near_duplicates import one_of_each_class
from hearthlens.llm.outlier_rules import judged_documents, kept_documents
from hearthlens.llm.sharding import shard_of, shuffled_shards
from hearthlens.llm.string_tiling import tiles
from hearthlens.llm.text_statistics import with_text_statistics
from hearthlens.llm.url_rules import judge_urls


def test_targets_never_exceed_the_cap_and_share_the_rest(spark):
    rows = [("a", 1.0, 100), ("b", 10.0, 100), (None, 2.0, 800), ("d", None, 50), ("e", 5.0, 0)]
    sources = spark.createDataFrame(rows, "source string, weight double, size long")
    got = {r.source: r.target for r in source_targets(spark, sources).collect()}
    assert got["b"] == 300 and got["d"] == 0 and got["e"] == 0
    assert abs(got["a"] - 250) < 1e-6 and abs(got[None] - 500) < 1e-6


def test_a_mix_takes_near_its_targets_and_repeats_itself(spark, documents):
    draw = random.Random(2)
    rows = [(k, None, "en", draw.choice(["x", "y", None])) for k in range(600)]
    sized = documents(rows).selectExpr("doc_id", "source", "doc_id % 17 as size")
    first = mix_repeats(spark, sized, cycling_weights(sized)).collect()
    again = mix_repeats(spark, sized, cycling_weights(sized)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == 600
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.size * r.repeats
        target[r.source] = r.target
        assert r.repeats <= 3
    assert all(abs(taken[s] - t) <= 16 for s, t in target.items())


def test_mixed_rows_keep_their_columns(spark, documents):
    rows = [(1, "a b", "en", "x"), (2, "c d", "en", None), (None, None, "en", "x")]
    mixed = mixed_documents(spark, documents(rows))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "extra"]
    assert mixed_documents(spark, documents([])).count() == 0


def test_the_longest_fitting_rule_decides(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("a.com/x*/z", "block"), ("/", "block"), (None, "allow")]
    rules = spark.createDataFrame(rules[:3] + rules[4:], "rule string, verdict string")
    expected = {
        "http://q.NET/p?x": ("q.net", "/p", "net/", "block"),
        "https://www.example.net/en/1#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.net": ("notexample.net", "", None, "allow"),
        "http://b.a.com/xyz/zoo": ("b.a.com", "/xyz/zoo", "a.com/x*/z", "block"),
        "http://ba.com/xyz/zoo": ("ba.com", "/xyz/zoo", None, "allow"),
        "net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u,) for u in [*expected, "http://q.NET/p?x"]], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, rules).collect()}
    assert got == expected


def test_shards_hold_every_record_once_in_gapless_random_order(spark, documents):
    rows = [(k, f"text {k}") for k in range(400)] + [(None, None), (None, "x"), (7, "text 7")]
    got = shuffled_shards(documents(rows), shards=5, bucket_bytes=200).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id or 0))
    for held in slots.values():
        assert sorted(slot for slot, _ in held) == list(range(len(held)))
        assert [doc for _, doc in sorted(held)] != sorted(doc for _, doc in held)
    assert shuffled_shards(documents([])).count() == 0


def test_one_more_shard_only_takes_records(spark):
    ids = spark.range(3000)
    moved = ids.select(shard_of(ids.id, 6).alias("old"), shard_of(ids.id, 7).alias("new")).collect()
    assert all(r.new in (r.old, 6) for r in moved)
    assert 300 < sum(r.new == 6 for r in moved) < 560


def test_text_statistics_equal_a_plain_count(spark, documents):
    draw = random.Random(4)
    parts = ["a", "bb", "é", "#x", "|", " ", "\n", "\t", "\x0b", "a b a b a\n", "a bb", "\xa0"]
    rows = [(k, "".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(40)))) for k in range(150)]
    for r in with_text_statistics(documents([*rows, (999, None)])).collect():
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {p for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_outliers_go_and_usual_documents_stay(spark, documents):
    draw = random.Random(6)
    usual = [(k, " ".join(f"word{draw.randrange(10**4)}" for _ in range(80)), draw.choice(["en", None]), "a") for k in range(300)]
    odd = [(1000 + k, " ".join(f"word{draw.randrange(10**4)}$$$" for _ in range(80)), "en", "a") for k in range(9)]
    short = [(2000, "too short", "en", "a"), (2001, None, None, None), (2002, "same " * 90, "en", "a")]
    table = documents(usual + odd + short)
    kept = {r.id for r in judged_documents(spark, table).collect() if r.kept}
    assert kept == set(range(300))
    assert kept_documents(spark, table).columns == table.columns
    assert kept_documents(spark, documents([])).count() == 0


def test_junk_that_fills_much_of_a_group_goes(spark, documents):
    # Made-up junk: a third of the different texts share their statistics, and one text is over half of all rows.
    draw = random.Random(7)
    text = lambda end: " ".join(f"word{draw.randrange(1000, 10**4)}{end}" for _ in range(80))
    usual = [(k, text("") + " longer" * draw.randrange(3)) for k in range(200)]
    alike = [(1000 + k, text("$$$")) for k in range(99)]
    copies = [(2000 + k, alike[0][1]) for k in range(400)]
    for junk in (alike, copies, alike + copies):
        judged = judged_documents(spark, documents(usual + junk)).collect()
        assert {r.id for r in judged if r.kept} == set(range(200))


def test_tiles_find_moved_passages_longest_first():
    item, text = np.arange(1, 13, dtype=np.uint64), np.array([90, 7, 8, 9, 10, 11, 12, 91, 1, 2, 3, 4, 5, 92], np.uint64)
    assert tiles(item, text, 3) == [(6, 1, 6), (0, 8, 5)]
    assert tiles(item, text[:0], 3) == []


def test_leaks_are_found_whole_and_reordered(spark, documents):
    item = [f"fact{k}" for k in range(20)]
    filler = " ".join(f"other{k}" for k in range(50))
    rows = [
        (1, filler + " " + ", ".join(item).upper() + " " + filler),
        (2, " ".join(item[10:]) + " " + filler + " " + " ".join(item[:10])),
        (3, filler + " " + " ".join(item[:8])),
        (4, None),
        (5, "tiny question"),
    ]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "Tiny question?")], "item_id long, text string")
    table = documents(rows)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, table, bench).collect()} == {(1, 1), (2, 1), (5, 4)}
    assert sorted(r.doc_id for r in clean_documents(spark, table, bench).collect()) == [3, 4]
    assert benchmark_leaks(spark, table, bench.limit(0)).count() == 0


def test_short_items_in_passing_are_reported_but_drop_nothing(spark, documents):
    table = documents([(1, "We went to Paris and, yes, it rained all day"), (2, "Paris"), (3, "Nothing here")])
    bench = spark.createDataFrame([(1, "Paris"), (2, "Yes.")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, table, bench).collect()} == {(1, 1), (1, 2), (2, 1)}
    assert sorted(r.doc_id for r in clean_documents(spark, table, bench).collect()) == [1, 3]


def test_stages_keep_columns_whatever_their_names(spark):
    # Words that are spread evenly, so that the rules see nothing unusual.
    text = lambda k: " ".join(f"word{(k * 31 + j * 7) % 97}" for j in range(80))
    names = ["row_key", "leak_key", "mix_key", "mix_copy", "mix_repeats", "row", "key", "repeats", "content", "size"]
    rows = [(k, text(k), "en", "a", *range(k, k + len(names))) for k in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} long" for n in names))
    benchmark = spark.createDataFrame([(1, "nothing of these texts has such a passage")], "item_id long, text string")
    for kept in (
        kept_documents(spark, frame),
        one_of_each_class(spark, frame),
        clean_documents(spark, frame, benchmark),
        mixed_documents(spark, frame),
    ):
        assert kept.schema == frame.schema
        assert {tuple(r) for r in kept.collect()} <= set(rows) and not kept.isEmpty()
