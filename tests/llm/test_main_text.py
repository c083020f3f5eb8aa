"""The page text extractor on made-up pages, on layouts it has not seen, and against all labelings."""

import itertools

import numpy as np
import pytest

from orderloom.llm.main_text import MainTextModel, block_features, default_model, extract_main_text, train, _expected, _names
from orderloom.llm.page_blocks import page_blocks
from orderloom.llm.training_pages import training_pages

SITE = """<!DOCTYPE html><html><head><meta charset="utf-8"><title>Tides &amp; moons</title><style>p{}</style>
<script>var t="</p><p>no</p>";</script></head><body><header class="site-header"><a href="/">The Daily Shore</a></header>
<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Weather</a></li></ul></nav><!-- ad <p>1</p> -->
<div class="cookie-notice"><p>We use cookies to make this site better for you.</p></div>
<article><h1>Tides &amp; moons</h1><p><b>Water\n\n rises&nbsp;twice a day.<br><p>Why? &#8220;Because of the moon.&#8221;
<div class="ad">Buy a boat today, no money down.</div><p>It pulls <a href="/x">the sea</a> towards it.</p></article>
<section id="comments"><h2>Comments</h2><p>I liked this article about the moon very much.</p></section>
<aside><p>Most read this week in our paper.</p></aside><form><p>Sign up for our letter.</p><input></form>
<footer>&copy; The Daily Shore"""
ARTICLE = "Tides & moons\nWater rises twice a day.\nWhy? “Because of the moon.”\nIt pulls the sea towards it."


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_pages_with_and_without_an_article(spark, model):
    long = "<article>" + "<p>word &lt; other words</p>" * 20_000 + "</article>"
    rows = [(1, "u", SITE, 7), (1, "u", SITE, 7), (2, None, None, 7), (3, "u", "", 7), (None, "u", "<nav>Home</nav>", 7), (4, "u", long, 7),
            (5, "u", "<article><p>cut <!-- off", 7), (6, "u", "<article><p>a \U0001f30a wave.</p></article>", 7)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = {}
    for r in extract_main_text(table, model).collect():
        found.setdefault(r.page_id, []).append((r.url, r.text, r.n_chars))
    assert found[1] == [("u", ARTICLE, len(ARTICLE))] * 2
    assert found[2] == [(None, "", 0)] and found[3] == found[None] == [("u", "", 0)]
    assert found[4][0][1] == "\n".join(["word < other words"] * 20_000)
    assert found[5] == [("u", "cut", 3)] and found[6] == [("u", "a \U0001f30a wave.", 9)]
    assert extract_main_text(table.limit(0), model).count() == 0


def test_held_out_layouts(model):
    extract = model.extractor()
    pages = training_pages(400, seed=11)
    assert sum(extract(html) == text for html, text in pages) >= 0.97 * len(pages)


def test_likeliest_labels_and_expected_steps_match_all_labelings():
    rng = np.random.default_rng(2)
    html = "<nav>Home</nav><h1>Title</h1><p>Some text.</p><footer>End</footer><p>More</p>"
    blocks = page_blocks(html)
    weights = {n: float(rng.normal()) for b in blocks for n in sorted(_names(block_features(b)))}
    steps = rng.normal(size=(2, 2))
    scores = [sum(weights[n] for n in _names(block_features(b))) for b in blocks]

    def total(labels, first):
        return sum(s for s, label in zip(scores, labels) if label) + sum(steps[a, b] for a, b in zip((*first, *labels), (*first, *labels)[1:]))

    labelings = list(itertools.product((0, 1), repeat=len(blocks)))
    best = max((total(labels, first), labels) for labels in labelings for first in ((0,), (1,)))[1]
    assert MainTextModel(weights, steps).extractor()(html) == "\n".join(b.text for b, label in zip(blocks, best) if label)

    padded = np.zeros((len(blocks) + 2, 1, 2))
    padded[: len(blocks), 0, 1] = scores
    chance, expected = _expected(padded, steps, np.array([[True]] * len(blocks) + [[False]] * 2))
    shares = np.exp([total(labels, ()) for labels in labelings])
    shares /= shares.sum()
    assert np.allclose(chance[: len(blocks), 0], shares @ np.array(labelings))
    pairs = [[sum(p * sum(s == (a, b) for s in zip(ls, ls[1:])) for p, ls in zip(shares, labelings)) for b in (0, 1)] for a in (0, 1)]
    assert np.allclose(expected, pairs)


def test_nothing_to_learn_from():
    assert train([]).extractor()("<p>text</p>") == ""
