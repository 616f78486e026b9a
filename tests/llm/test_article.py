"""Articles of web pages.  All pages are made up for these tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from crashlens.llm import article
from crashlens.llm.page_layouts import labelled_pages
from crashlens.llm.pages import read_page

STORY = [
    "Ferry stops for the winter",
    "The ferry to the island will not run after Sunday, the harbour office said. Ice has closed the northern channel twice this month.",
    "What islanders should know",
    "Mail comes by air on Tuesdays & Fridays.",
    "The shop opens at noon.",
    "“We have managed before,” said the postmaster, “and we will manage again.”",
]
NEWS_PAGE = """<!doctype html><html><head><title>Ferry stops</title><style>p {color: red}</style></head><body>
<div class="cookie-banner">We use cookies. By reading on you agree. <button>Fine</button></div>
<header class="site-header"><a href="/">The Harbour Post</a></header>
<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a><li><a href="/c">Weather</a></ul></nav>
<main><article class="story"><h1>Ferry stops for the winter</h1>
<p>The ferry to the <a href="/island">island</a> will not run after Sunday,
 the harbour&nbsp;office said. Ice has closed the northern channel <b>twice</b> this month.
<div class="advert">Warm boots at half price! Only this week.</div>
<h2>What islanders should know</h2><ul><li>Mail comes by air on Tuesdays &amp; Fridays.<li>The shop opens at noon.</ul>
<script>document.write("<p>tracked</p>")</script>
<blockquote><p>&ldquo;We have managed before,&rdquo; said the postmaster, &#8220;and we will manage again.&#x201d;</blockquote></article>
<section class="comments"><h3>2 comments</h3><div class="comment"><b>Ann</b><p>They say this every year. I do not believe it.</p></div>
<div class="comment"><b>Bo</b><p>Then walk over the ice, Ann! The rest of us will wait for the plane.</p></div></section></main>
<aside class="sidebar"><h4>Most read</h4><ul><li><a href="/d">Lighthouse for sale</a><li><a href="/e">Cod is back</a></ul></aside>
<form class="newsletter"><label>Get our letter</label><input><button>Go</button></form>
<footer>&copy; The Harbour Post. All rights reserved.</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return article.train()


def test_news_page(model):
    assert article.article_texts([read_page(NEWS_PAGE)], model) == ["\n".join(STORY)]


def test_same_page_without_telling_elements(model):
    plain = NEWS_PAGE.replace('<main>', '<div>').replace('</main>', '</div>')
    for element, name in (("article", ""), ("nav", "menu"), ("aside", ""), ("header", ""), ("footer", "footer"), ("section", "")):
        given = f' class="{name}"' if name else ""
        plain = plain.replace(f"<{element}>", f"<div{given}>").replace(f"<{element} ", "<div ").replace(f"</{element}>", "</div>")
    assert article.article_texts([read_page(plain)], model) == ["\n".join(STORY)]


def test_pages_not_learned_from(model):
    pages = labelled_pages(300, seed=7)
    found = article.article_texts([read_page(html) for html, _ in pages], model)
    assert np.mean([text == want for text, (_, want) in zip(found, pages)]) > 0.9


def test_messages_give_exact_chances():
    """Against the sum over all states of a small page."""
    chance = np.random.default_rng(1)
    page = read_page("<div class=story>one<p>two</p></div><ul><li>three</ul>")
    model = article.train(labelled_pages(20), steps=1)
    model.vocabulary["story"] = 0
    for weights in (model.kinds, model.measures, model.names, model.pairs):
        weights[:] = chance.normal(size=weights.shape)
    trees = article.forest([page], model.vocabulary)
    own = model.kinds[trees.kinds] + model.measures[trees.measures].sum(1)
    own += np.bincount(trees.named, model.names[trees.names], len(own))
    given = np.exp(model.pairs) / np.exp(model.pairs).sum(2, keepdims=True)
    total, part = 0.0, np.zeros(len(own))
    for states in itertools.product((0, 1), repeat=len(own)):
        weight = np.exp(own @ states)
        for node, parent in enumerate(page.parents):
            weight *= given[page.kinds[node], states[parent], states[node]] if parent >= 0 else 1
        total += weight
        part += weight * np.array(states)
    assert np.allclose(1 / (1 + np.exp(-model.messages(trees)[0])), part / total)


def test_unclosed_and_misnested_elements():
    texts = lambda html: [text for text in read_page(html).texts if text]
    assert texts("<p>a<b>b<p>c</b> d<div>e<br>f<ul><li>1<li>2</ul>tail</div> end") == ["ab", "c d", "e f", "1", "2", "tail", "end"]
    assert texts("<table><tr><td>a<td>b<tr><td>c</table></div></p>x<!-- no -->y") == ["a", "b", "c", "xy"]
    assert texts("a<svg><g>no</g></svg>b<select><option>no</select><button>no<div>c</div>") == ["ab", "c"]
    assert texts("<" * 3 + " 1 < 2 &lt; 3 &nosuch; &#0;") == ["<<< 1 < 2 < 3 &nosuch; �"]
    assert texts("<div>" * 3000 + "deep") == ["deep"]


def test_odd_rows(spark, model):
    rows = [(1, None, "old"), (2, "", "old"), (None, "<p>Only a short text.", "old"), (None, "<p>Only a short text.", "old"), (5, "<nav><a href=x>a</a></nav>", None)]
    found = article.extract_articles(spark.createDataFrame(rows, "page_id long, html string, text string"), model)
    assert found.columns == ["page_id", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, ""), (2, ""), (None, "Only a short text."), (None, "Only a short text."), (5, "")], key=repr
    )
    empty = spark.createDataFrame([], "page_id long, html string")
    assert article.extract_articles(empty, model).collect() == []


def test_without_labelled_pages_nothing_is_known():
    assert not article.train([]).kinds.any()
