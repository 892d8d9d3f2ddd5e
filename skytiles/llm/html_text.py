"""Main text of web pages by consensus: the pages of a host vote where their articles stand."""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytiles.session import written
from skytiles.sources.tables import read_table

#: Share of a host's pages that a path needs to win; a host has at most 1 / WINNING_SHARE winners.
WINNING_SHARE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*+)>|<[!?][^>]*>",
    re.DOTALL,
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RAW = frozenset("script style title textarea noscript template iframe svg math object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("body main article section div td".split())
#: Elements, and words of classes, ids and roles, that hold no article text.
LEFT_OUT_TAGS = frozenset("nav footer aside form button select dialog menu".split())
LEFT_OUT_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header
    menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())


@dataclass
class Node:
    """An open or closed element that matters for finding the article.

    Its path is a digest of its parent's path and its own label, so deeply
    nested elements take no more room than others.
    """

    tag: str
    path: str
    parent: "Node | None"
    left_out: bool
    in_article: bool = False
    holds_article: bool = False
    score: float = 0.0


@dataclass
class Page:
    """A page's containers and its text: (container, whether it is left out or in a link, text), with breaks between blocks."""

    nodes: list[Node]
    pieces: list[tuple[Node | None, bool, str]]


def _left_out(tag: str, words: set[str], in_article: bool) -> bool:
    if tag in LEFT_OUT_TAGS or tag == "header" and not in_article:
        return True
    found = words & LEFT_OUT_WORDS
    return bool(found) and (bool(found & {"comment", "comments"}) or not words & ARTICLE_WORDS)


class _Open:
    """The open elements, with the places of each tag, so that closing one needs no search."""

    def __init__(self, root: Node) -> None:
        self.stack = [("", root, False, 0)]  # tag, container, in a link, place of the innermost container element
        self.places: dict[str, list[int]] = defaultdict(list)

    def push(self, tag: str, node: Node, link: bool) -> None:
        at = len(self.stack)
        self.stack.append((tag, node, link, at if tag in CONTAINERS else self.stack[-1][3]))
        self.places[tag].append(at)

    def close(self, tag: str) -> None:
        """Close the innermost element of that tag and all in it; only a container's end reaches out of a container."""
        if self.places[tag] and (tag in CONTAINERS or self.places[tag][-1] > self.stack[-1][3]):
            for _ in range(len(self.stack) - self.places[tag][-1]):
                self.places[self.stack.pop()[0]].pop()


def parse(source: str) -> Page:
    """Read a page into containers and pieces of text; unclosed and stray tags are put up with."""
    root = Node("", "", None, False)
    nodes, pieces = [root], []
    opened = _Open(root)
    at, size = 0, len(source)
    last_tag = source.rfind(">") + 1

    def text(a: int, b: int) -> None:
        if a < b:
            _, node, link, _ = opened.stack[-1]
            pieces.append((node, link, html.unescape(source[a:b])))

    while at < size:
        found = _TOKEN.search(source, at, last_tag)
        if found is None:
            text(at, size)
            break
        text(at, found.start())
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            continue
        if tag not in INLINE:
            pieces.append((None, False, " "))
        if found[1]:
            opened.close(tag)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else size
            continue
        if tag in VOID or found[3].endswith("/") and tag not in CONTAINERS:
            continue
        if tag not in INLINE:
            opened.close("p")  # a block ends an open paragraph
        _, parent, link, _ = opened.stack[-1]
        node = parent
        if tag not in INLINE and tag != "p":
            names = " ".join(a or b or c for a, b, c in _CLASS.findall(found[3])).lower()
            words = set(re.findall(r"[a-z]+", names))
            out = parent.left_out or tag != "body" and _left_out(tag, words, parent.in_article)
            if tag in CONTAINERS or out:
                label = ".".join([tag, *sorted(set(re.sub(r"\d+", "", names).split()))])
                path = hashlib.blake2b(f"{parent.path}/{label}".encode(errors="replace"), digest_size=12).hexdigest()
                holds = tag in ("article", "main") or tag != "body" and bool(words & ARTICLE_WORDS)
                node = Node(tag, path, parent, out, parent.in_article or tag == "article", holds)
                nodes.append(node)
        opened.push(tag, node, link or tag == "a")
    return Page(nodes, pieces)


def best_path(page: Page) -> str | None:
    """The path of the article: the element around the container with most text of its own.

    Links count against a container, and half of a score goes to its parent.
    The container may be one part of the article, beside a title or an
    introduction.  So the innermost article element around it is taken or, if
    there is none, the outermost element whose name says that it holds one.
    """
    for node, link, piece in page.pieces:
        if node is not None and not node.left_out:
            node.score += len(piece.strip()) * (-1 if link else 1)
    for node in reversed(page.nodes):
        if node.parent is not None and node.score > 0:
            node.parent.score += node.score / 2
    best = max(page.nodes, key=lambda n: n.score)
    if best.score <= 0:
        return None
    around, node = best, best
    while node is not None:
        if node.tag == "article":
            return node.path
        around = node if node.holds_article else around
        node = node.parent
    return around.path


def text_below(page: Page, path: str) -> str:
    """The text in containers of that path, white space as one space."""
    inside: dict[int, bool] = defaultdict(bool)
    for node in page.nodes:
        inside[id(node)] = not node.left_out and (node.path == path or node.parent is not None and inside[id(node.parent)])
    return " ".join("".join(piece for node, _, piece in page.pieces if node is None or inside[id(node)]).split())


def extract(source: str | None, winners: list[str] | None) -> str:
    """The text at the first winning path that the page has, or else at the page's own best one."""
    page = parse(source or "")
    for path in winners or []:
        if found := text_below(page, path):
            return found
    own = best_path(page)
    return text_below(page, own) if own is not None else ""


def host(url_col: str) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text, and n_chars, its code points.

    Each page votes for the path of its best container.  Paths with enough of
    their host's votes win, and the pages are read again by these.  Pages
    without a URL form one host.  A null or empty page has an empty text.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host(url_col).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(parse(x.as_py() or "")) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    winners = (
        votes.withColumn("share", share)
        .where(F.col("share") >= WINNING_SHARE)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path"))).alias("ranked"))
        .select("host", F.col("ranked.path").alias("winners"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(x.as_py(), w.as_py()) for x, w in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(written(winners, "article-paths"), "host", "left").select("id", "url", "html", "winners").mapInArrow(read, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, data_dir, "pages"))
