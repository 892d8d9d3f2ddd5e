"""Main text of pages made up for the test, and of the article elements of the test tables."""

from __future__ import annotations

import html
import os
import re
import time

import pytest

from skytiles.llm.html_text import extract, main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>x("</p>")</script></head><body>
<header class="site"><a href="/">Home</a></header><nav><ul><li><a>Menu</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies and much more text than any article on this page could ever have, sadly.</div>
<div id="post-%d" class="post content"><h1>Title &amp; more</h1><p>First <b>bo</b>ld&nbsp;word.<br>Next<p>Second   para
graph %s<ul><li>One</li><li>Two</li></ul><div class="share">Share!</div><form>Mail <input></form>
<div class="comments"><p>A reader writes a very long comment about this and that and everything else.</p></div></div>
<aside>Side</aside><footer>&copy; Foot</footer></body></html>"""


def test_consensus_finds_the_article_of_a_short_page(spark):
    rows = [(i, "http://a.example/x", PAGE % (i, "with some more text here. " * 5), 1) for i in range(20)]
    rows += [(20, "http://a.example/y", PAGE % (20, ""), 1), (21, None, None, 1), (22, "", "", 1), (23, "::bad", "plain < text &lt; here", 1), (24, "x", "<div", 1)]
    rows += [(25, "http://b.example", "<p>" * 3000 + "deep" + "<div>" * 3000 + "er", 1)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert len(found) == len(rows)
    assert found[20].text == "Title & more First bold word. Next Second para graph One Two"
    assert found[3].text.startswith("Title & more First bold word.") and "comment" not in found[3].text and "cookies" not in found[3].text
    assert found[21].text == "" == found[22].text and found[21].n_chars == 0
    assert found[23].text == "plain < text < here"
    assert found[25].text == "deep er"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><h1>Title</h1><div class='entry'>{}</div></article>", "Title {}"),
        ("<main><article><p>Intro</p><div><p>{}</div><p>End</article><div>Teaser</div></main>", "Intro {} End"),
        ("<div class='post'><h2>Title</h2><div>{}</div><div class='comments'>No</div></div><div>Imprint</div>", "Title {}"),
        ("<div class='imprint'>Imprint</div><div><p>{}</p></div>", "{}"),
    ],
)
def test_parts_of_an_article_stay_together(page, text):
    body = "Some long text of an article. " * 5
    source = f"<body><nav>Menu</nav>{page.format(body)}<footer>Foot</footer></body>"
    assert extract(source, None) == text.format(body.strip())


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div class='a'><p>", "<b>x</i>", "</div><b>", "<p><div></p><i>", "<!-- ", "<a '", "<h1><b>"])
def test_long_broken_pages_take_linear_time(part):
    source = part * (1_000_000 // len(part))
    start = time.monotonic()
    extract(source + " end", None)
    extract(source + ">", None)
    assert time.monotonic() - start < 30


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_articles_of_the_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for row in page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.DOTALL)[1]
        article = re.sub(r"</?(?:p|h1|br)>", " ", article)
        assert row.text == " ".join(html.unescape(re.sub(r"</?b>", "", article)).split())
        assert row.n_chars == len(row.text)
