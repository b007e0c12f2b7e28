"""Articles of web pages. All pages are made up for the tests."""

import pytest

from kibitz.llm.article_text import article_text, extract_articles

LONG = "The committee met on Tuesday and agreed on a plan for the new bridge over the river. " * 4
TEXT = " ".join(LONG.split())
MENU = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>'

PAGES = {
    "an article among all the rest": (
        f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
        <body class="has-sidebar">{MENU}<header><h1>The Daily</h1></header><div class="cookie-notice"><p>We use cookies on
        this site to make it work better for everyone who reads it.</p></div><!-- <p>no</p> --><article><header><h1>A
        bridge &amp; a&nbsp;plan</h1></header><p><b>{LONG}<br><p>Yes.</p><div class="ad">Buy a boat today</div><p>{LONG}</p>
        <p>End&#33;</p><aside>See also</aside></article><section id="comments"><article><p>{LONG}</p></article></section>
        <form><label>Name</label><input></form><div class="sidebar"><p>{LONG}</p></div><footer>&copy; 2026</footer></body>""",
        ["A bridge & a plan", TEXT, "Yes.", TEXT, "End!"]),
    "no elements that name their part": (
        f"""<body><table><tr><td><a href=a>Home</a> <a href=b>News</a></td></tr></table><div>Closed on Monday</div>
        <div><h2>Title</h2><p>{LONG}<p>Short.<p>{LONG}</div><div>Copyright 2026</div>""",
        ["Title", TEXT, "Short.", TEXT]),
    "a very short article": (f'{MENU}<div class="ad">Nine words that are not part of the article here.</div><article><h1>Hi'
                             "</h1><p>Yes.</article><footer>Nine more words that are not part of it either.</footer>", ["Hi", "Yes."]),
    "a page inside a form": (f"<form><div><h1>Title</h1><p>{LONG}</p></div></form>", ["Title", TEXT]),
    "lists and cells": (f"<main><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><p>{LONG}</main>", ["one", "two", "a", "b", TEXT]),
    "attributes that hold angle brackets": ('<p title="a > b">x<p data-x=\'<p>\'>y', ["x", "y"]),
    "an unfinished page": (f"<article><p>{LONG}<p>and", [TEXT, "and"]),
    "text only": ("a &lt; b\n\n and  c", ["a < b and c"]),
    "an unclosed script": ("<p>x<script>y", ["x"]),
    "nothing but markup": ("<div><p></p></div>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of(name):
    page, expected = PAGES[name]
    assert article_text(page).split("\n") == (expected or [""])


def test_every_page_gives_a_row(spark):
    pages = [(1, None, "u"), (2, "", None), (3, "<p>é", "u"), (3, "<p>é", "u"), (4, f"<p>{LONG}</p>" * 3000, "u"), (5, "<div>" * 20_000 + "x", "u")]
    table = spark.createDataFrame([(i, u, h, "clash") for i, h, u in pages], "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in extract_articles(table).collect())
    long = "\n".join([TEXT] * 3000)
    assert found == [(1, "u", "", 0), (2, "", "", 0), (3, "u", "é", 1), (3, "u", "é", 1), (4, "u", long, len(long)), (5, "u", "x", 1)]
    assert extract_articles(table.where("false")).count() == 0
