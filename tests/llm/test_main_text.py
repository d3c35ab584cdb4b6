"""Main text of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import itertools
import random

from receiptlens.llm.main_text import extract_main_text, learn_forms, main_text, minimum_cut, page_blocks

LONG = "The river rose over night, and by morning the lower road was under water again."


def cost(labels, gains, edges):
    paid = sum(gain if gain > 0 and not kept else -gain if gain < 0 and kept else 0 for kept, gain in zip(labels, gains))
    return paid + sum(capacity for one, other, capacity in edges if labels[one] != labels[other])


def test_cut_is_the_cheapest_of_all_labellings():
    chance = random.Random(5)
    for _ in range(300):
        size = chance.randint(1, 9)
        gains = [chance.choice([-3, -1, -0.5, 0, 0.25, 0.5, 2]) for _ in range(size)]
        edges = [
            (one, other, chance.choice([0.25, 0.5, 1, 2]))
            for one, other in itertools.combinations(range(size), 2)
            if chance.random() < 0.5
        ]
        best = min(cost(labels, gains, edges) for labels in itertools.product([True, False], repeat=size))
        assert abs(cost(minimum_cut(gains, edges), gains, edges) - best) < 1e-6


def test_long_chains_are_cut_in_reasonable_time():
    gains = [0.3 if i % 7 else -1.2 for i in range(20_000)]
    edges = [(i, i + 1, 0.8) for i in range(len(gains) - 1)]
    labels = minimum_cut(gains, edges)
    assert cost(labels, gains, edges) <= min(cost([kept] * len(gains), gains, edges) for kept in (True, False)) + 1e-6


def test_only_the_article_stays():
    html = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
      <header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></ul></nav>
      <div class="cookie-notice">We use cookies to make this page better for you.</div>
      <main><h1>Flood &amp; <i>road</i></h1><p>{LONG}<p>Yes.  It\n did&nbsp;rain.</p><aside>More news here.</aside>
      <form>Your mail <button>Send</button></form><style>p{{}}</style><!-- hidden --></main>
      <section id="comments"><article class="comment"><p>{LONG}</p></article></section>
      <footer>&copy; The paper.</footer>"""
    assert main_text(html, {}) == f"Flood & road {LONG} Yes. It did rain."


def test_form_and_neighbours_decide_where_no_container_tells(spark):
    stated = [
        (i, "u", f"<nav><a>Home</a><li><a>News {i}</a></nav><article><h1>Flood</h1><p>{LONG}<p>{LONG} {LONG}</article>")
        for i in range(20)
    ]
    forms = learn_forms(spark.createDataFrame(stated, "page_id long, url string, html string"))
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(6))
    html = f"<div><ul>{links}</ul></div><div><p>{LONG} {LONG}</p><p>So</p><p>{LONG} {LONG}</p></div>"
    assert main_text(html, forms) == f"{LONG} {LONG} So {LONG} {LONG}"


def test_malformed_markup_keeps_its_text():
    assert [block[0] for block in page_blocks("<p><b>One.<br>Two<p>Three < four</div></b><li>Five")] == [
        "One. Two", "Three < four", "Five",
    ]


def test_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", ""), (None, None, "<article>x</article>"), (2, "b", "plain & simple"), (2, "b", "<nav>x")]
    pages = spark.createDataFrame([(*row, "t", 7) for row in rows], "page_id long, url string, html string, text string, n_chars int")
    found = sorted((row.page_id or 0, row.text) for row in extract_main_text(pages).collect())
    assert found == [(0, "x"), (1, ""), (1, ""), (2, ""), (2, "plain & simple")]
    assert extract_main_text(pages.limit(0)).count() == 0
