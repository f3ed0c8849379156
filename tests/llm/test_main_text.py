"""Articles of made-up pages, and the cut against all choices."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from staffwell.llm.main_text import UNTRAINED, article, fit, main_text
from staffwell.llm.minimum_cut import minimum_cut

LONG = "The committee met on Tuesday to discuss the new budget, and agreed on most points."
MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/b">About us</a></ul></nav>'
FOOTER = "<footer>&copy; 2024 Example. All rights reserved by their owners.</footer>"
PAGES = {
    "marked": (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>Head &amp; more</h1><p>{LONG}<p>Yes.</article>{FOOTER}", f"Head & more\n{LONG}\nYes."),
    "unclosed": (f"{MENU}<article><h1>Head</h1><p><b>Bold.<br><p>{LONG}</p><script>var t='</p>';</script></article>{FOOTER}", f"Head\nBold.\n{LONG}"),
    "comments": (f"<main><article><header><h1>Head</h1></header><p>{LONG}</p></article><section id=comments><div class='comment body'><p>{LONG}</p></div></section></main>", f"Head\n{LONG}"),
    "classes": (f'<div id="header">My site</div><div class="content"><h2>Head</h2><div>{LONG}</div><div>Short</div><div class="ad-slot">{LONG}</div></div><div class="cookie-notice">{LONG}</div>', f"Head\n{LONG}\nShort"),
    "unmarked": (f"<table><tr><td><a href=a>One</a><td><a href=b>Two</a></table><h1>Head</h1><p>{LONG}<p>Short<p>{LONG}", f"Head\n{LONG}\nShort\n{LONG}"),
    "form around": (f'<form id="page"><div class="menu">One Two</div><div class="main"><p>{LONG}</p><aside>{LONG}</aside></div></form>', LONG),
    "spaces": ("<article><p> a&nbsp;\n b <i>c</i>d <!-- <p>no</p> --> e</p><pre>x\n  y</pre></article>", "a b cd e\nx y"),
    "text only": (LONG, LONG),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_articles(name):
    html, text = PAGES[name]
    assert article(html or "", UNTRAINED) == text


def test_pages_of_a_table(spark):
    rows = [(k, f"u{k}", html, "x") for k, (html, _) in enumerate(PAGES.values())] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    weights = fit(pages)
    found = pages.select("page_id", main_text(F.col("html"), weights).alias("text")).collect()
    assert sorted(found) == sorted((k, text) for k, (_, text) in enumerate(PAGES.values()) for _ in range(2))
    assert (fit(pages.where("html is null")) == UNTRAINED).all() and (fit(pages.limit(0)) == UNTRAINED).all()


def test_very_long_page():
    page = "<ul>" + "<li><a href=x>menu</a>" * 5_000 + "</ul><article>" + f"<p>{LONG}" * 5_000 + "<div>" * 5_000
    assert article(page, UNTRAINED).split("\n") == [LONG] * 5_000


def test_cut_costs_least():
    chosen = random.Random(5)
    for _ in range(200):
        size = chosen.randint(1, 7)
        scores = [chosen.randint(-4, 4) for _ in range(size)]
        ties = [(a, b, chosen.randint(0, 4)) for a, b in itertools.combinations(range(size), 2) if chosen.random() < 0.5]

        def cost(picked):
            return sum(max(s, 0) if not x else max(-s, 0) for s, x in zip(scores, picked)) + sum(c for a, b, c in ties if picked[a] != picked[b])

        assert cost(minimum_cut(scores, ties)) == min(map(cost, itertools.product([False, True], repeat=size)))
