"""Main texts, chat perspectives and quality scores."""

from __future__ import annotations

import time

import numpy as np

from hearthlens.llm.attention_model import AttentionModel
from hearthlens.llm.main_text import main_texts
from hearthlens.llm.page_tree import page_blocks
from hearthlens.llm.perspective_chat import rotated_dialogues
from hearthlens.llm.quality_scores import score_texts, train_quality_model

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="strip">Join our letter today</div><div class="body"><h1>Title {k}</h1><p>Some  <b>bold</b>
text &amp; more {k}<p>Second {k}</div><section id="comments"><p>First!</p></section><footer>(c)</footer></body></html>"""


def test_markup_and_repeated_branches_are_removed(spark):
    rows = [(k, f"http://Site.org/{k}", PAGE.replace("{k}", str(k))) for k in range(12)]
    rows += [(50, "http://site.org/x", None), (51, None, "<p>alone"), (52, "http://b.org", "<article><header><h1>A</h1></header>x<br>y</article>z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(spark, pages).collect()}
    assert got[3] == "Title 3\nSome bold text & more 3\nSecond 3"
    assert (got[50], got[51], got[52]) == ("", "alone", "A\nx\ny\nz")
    assert main_texts(spark, pages.limit(0)).count() == 0


def test_repeated_notices_go_from_articles_and_near_copies_stay(spark):
    # Made-up pages: 20 with articles of their own, and 30 that differ from each other in one of ten paragraphs.
    notice = "<p>Read this on our app</p>"
    page = lambda paragraphs: f"<article>{notice}{''.join(f'<p>{p}</p>' for p in paragraphs)}</article>"
    own = {k: [f"paragraph {j} of page {k}" for j in range(10)] for k in range(20)}
    copied = {100 + k: [f"a copied paragraph {j}" + (f" with edit {k}" if j == k % 10 else "") for j in range(10)] for k in range(30)}
    rows = [(k, f"http://site.org/{k}", page(paragraphs)) for k, paragraphs in (own | copied).items()]
    got = {r.page_id: r.text for r in main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "\n".join(paragraphs) for k, paragraphs in (own | copied).items()}


def test_small_sites_lose_what_is_on_all_their_pages(spark):
    page = "<div><b>All our offers</b></div><p>Page {k} of {n} has its own text</p><p>{seen}</p>"
    rows = [
        (10 * n + k, f"http://site{n}.org/{k}", page.format(k=k, n=n, seen="Twice" if k < 2 else "Once"))
        for n in (2, 3, 9) for k in range(n)
    ]
    got = {r.page_id: r.text for r in main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[20] == "All our offers\nPage 0 of 2 has its own text\nTwice"
    assert [got[30 + k] for k in range(3)] == [f"Page {k} of 3 has its own text\n{seen}" for k, seen in enumerate(["Twice", "Twice", "Once"])]
    assert all("offers" not in got[90 + k] and f"Page {k} of 9" in got[90 + k] for k in range(9))


def test_names_and_forms_around_the_main_text_do_not_remove_it():
    kept = lambda html: [block.text for block in page_blocks(html) if not block.noise]
    article = "<article><h1>Title</h1><p>A long enough text</p></article>"
    comments = "<div id='comments'><article><p>First!</p></article></div>"
    for around in ("<div class='content with-sidebar'>", "<div class='no-sidebar'>", "<div class='elementor-widget-wrap'>", "<form>"):
        end = "</form>" if around == "<form>" else "</div>"
        assert kept(f"<body>{around}{article}<div class='sidebar'>More</div>{comments}{end}</body>") == ["Title", "A long enough text"]
        assert kept(f"<body>{around}<p>A long enough text</p>{end}<p>End</p></body>") == ["A long enough text", "End"]
        assert kept(f"<main>{around}<p>A long enough text</p>{end}</main>{comments}") == ["A long enough text"]
    assert kept(f"{article}<div class='comments'>{'much more to say ' * 9}</div>") == ["Title", "A long enough text"]


def test_titles_and_subheadings_of_articles_stay(spark):
    # Made-up recipes that share their subheadings.
    recipe = (
        "<article><h1 class='post-header'>Cake {k}</h1><p>Install our app now</p><h2>Ingredients</h2><ul><li>{k} eggs</li></ul>"
        "<h2>Method</h2><h3>First</h3><p class='social-policy'>Whisk {k} times</p><p class='ad-banner'>Buy {k} pans</p></article>"
    )
    rows = [(k, f"http://site.org/{k}", recipe.replace("{k}", str(k))) for k in range(20)]
    got = {r.page_id: r.text for r in main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Cake {k}\nIngredients\n{k} eggs\nMethod\nFirst\nWhisk {k} times" for k in range(20)}


def test_deeply_nested_pages_take_time_in_proportion():
    for html in ("<div class='menu'>x" * 50_000, "<b>x" * 50_000, "<div>x</span>" * 50_000):
        start = time.process_time()
        assert page_blocks(html)
        assert time.process_time() - start < 5


def test_every_speaker_is_the_assistant_once(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé <|im_end|>"), (1, 3, "ann", None), (1, 1, "ann", "Hi"), (2, None, None, "x"), (3, 0, "system", "only")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.assistant): r for r in rotated_dialogues(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob")}
    ann = got[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\nHé < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.learned] == ["Hi<|im_end|>\n", "<|im_end|>\n"]
    bob = got[1, "bob"]
    assert [bob.text[s.start : s.end] for s in bob.learned] == ["Hé < |im_end|><|im_end|>\n"]


def test_each_part_of_a_long_dialogue_begins_with_its_system_turns(spark):
    # Made-up chat turns.
    rows = [(c, 0, "system", "Be kind.") for c in (1, None)] + [(c, k, "ann", f"Turn {k}") for c in (1, None) for k in range(1, 6)]
    rows += [(1, 3, "system", "Be brief.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.part): r for r in rotated_dialogues(turns, part_turns=2, context_turns=0).collect()}
    assert set(got) == {(c, part) for c in (1, None) for part in range(3)} | {(1, 3)}
    for r in got.values():
        assert r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and r.text.count("Be kind.") == 1
        assert "".join(r.text[s.start : s.end] for s in r.learned).count("Turn") == r.text.count("Turn")
    assert [(got[1, part].n_turns, "Be brief." in got[1, part].text) for part in range(4)] == [(2, False), (3, False), (3, True), (2, False)]


def _plain_perspectives(rows, part_turns, context_turns):
    """What each speaker's texts hold, turn by turn: {(conv, speaker, part): [(text, learned)]}."""
    found = {}
    for conv in {r[0] for r in rows}:
        said = sorted({r[1:] for r in rows if r[0] == conv}, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        n_opening = next((k for k, r in enumerate(said) if r[1] != "system"), len(said))
        for start in range(0, len(said), part_turns):
            own = said[start : start + part_turns]
            before = said[: min(n_opening, start)]
            before += [r for r in said[max(0, start - context_turns) : start] if r[1] != "system"]
            for speaker in {r[1] for r in own} - {"system"}:
                texts = [(r[2], False) for r in before] + [(r[2], r[1] == speaker) for r in own]
                found[conv, speaker, start // part_turns] = texts
    return found


def test_perspectives_equal_a_plain_rotation(spark):
    # Made-up chat turns: repeated rows, shared and missing turn numbers, silent speakers, several opening system turns.
    draw = np.random.default_rng(3)
    rows = [(c, 0, "system", f"rule {k}") for c in range(4) for k in range(c)]
    for c in range(6):
        for k in range(int(draw.integers(1, 40))):
            turn = None if draw.random() < 0.1 else int(draw.integers(1, 30))
            rows.append((c, turn, str(draw.choice(["ann", "bob", "cy", "system"])), f"text {k}"))
    rows += rows[:20]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for part_turns, context_turns in ((5, 2), (7, 7), (512, 64)):
        got = {}
        for r in rotated_dialogues(turns, part_turns=part_turns, context_turns=context_turns).collect():
            learned = {s.start for s in r.learned}
            texts, at = [], 0
            for message in r.text.split("<|im_end|>\n")[:-1]:
                body = message.index("\n") + 1
                texts.append((message[body:], at + body in learned))
                at += len(message) + len("<|im_end|>\n")
            got[r.conv_id, r.assistant, r.part] = texts
        assert got == _plain_perspectives(rows, part_turns, context_turns)
    assert rotated_dialogues(turns.limit(0)).isEmpty()


def test_speakers_have_texts_only_where_they_speak(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(1, k, f"speaker {k}", "Hi") for k in range(40)], "conv_id long, turn int, role string, text string")
    assert [rotated_dialogues(turns, part_turns=n).count() for n in (4, 512)] == [40, 40]


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    model, x, starts, labels = AttentionModel(5), draw.normal(size=(9, 5)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.score(x, starts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model._gradients(x, starts, labels).items():
        at = (0,) * gradient.ndim
        model.weights[name][at] += 1e-6
        above = loss()
        model.weights[name][at] -= 2e-6
        assert abs((above - loss()) / 2e-6 - gradient[at]) < 1e-5
        model.weights[name][at] += 1e-6


def test_held_out_quality(spark):
    draw = np.random.default_rng(1)
    word = lambda: "".join(draw.choice(list("abcdefgh"), size=5))
    rows = [(k, " ".join(word() + ("###" if k % 3 == 0 else "") for _ in range(100)), int(k % 3 > 0)) for k in range(240)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    model = train_quality_model(spark, table.filter("id < 160"), table.select("id", "label"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "x")], "id long, text string")
    scores = {r.id: r.score for r in score_texts(table.select("id", "text").union(odd), model).collect()}
    assert all((scores[k] >= 0.5) == bool(k % 3) for k in range(160, 240))
    assert len(scores) == 243 and all(0 <= s <= 1 for s in scores.values())
