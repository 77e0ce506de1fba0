"""Main text of web pages, with boilerplate found by a style tree for each site.

The whole pages of a host are merged into one tree of nodes: elements with equal tags, classes and
ids on the way from the root. Each node gets an importance from 0 to 1 ("Eliminating Noisy
Information in Web Pages", KDD 2003):

* A node with texts of its own is a content node. A text on one of m pages says much, one on all
  of them nothing, so it gets one minus the mean entropy of its texts over the pages.
* Any other node is a presentation node. It gets the entropy of the sets of child nodes that it
  has on the pages: a frame that looks the same everywhere says nothing.

A branch of a page goes if neither its top nor any node below reaches LEAST_IMPORTANCE, unless it
holds most of the page's text. What the tree leaves is then checked by name: elements whose tag,
role, class or id names a part that is not the article go too.

Pages with the same html count once in a tree, so copies of an article don't make it boilerplate.
A node on fewer than LEAST_PAGES pages of its host is kept by the tree: names alone speak there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import stage, text_key

#: Different pages that a node must be on before it is judged.
LEAST_PAGES = 4
LEAST_IMPORTANCE = 0.3
#: Hosts that must have a node before their mean counts.
LEAST_HOSTS = 3

#: Elements whose content is never text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
#: Elements that aren't part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object", "canvas", "audio", "video", "head"}
#: Elements that don't begin or end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when another of the group begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}

_ASIDE_WORD = (
    r"(?:nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebar\w*|aside|ads?|advert\w*|sponsor\w*|promo\w*|banner"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscri\w*|signup|login|search\w*|comments?|commentlist"
    r"|repl(?:y|ies)|disqus|respond|share|sharing|social|related|recommend\w*|widgets?|pagination|pager|skip"
    r"|copyright|legal|imprint|links|site-info)"
)
#: Whole class names and ids. Those like has-sidebar or entry-header name something else.
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?!(?:post|entry|article|page)[_-]+header)(?:(?:site|main|primary|secondary|top|bottom|left|right|post|entry|article|page)[_-]+)?"
    rf"{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|list|items?|box|bar|slot|unit|area|section|form|links?|buttons?|posts?|articles?|stories"
    r"|text|legal|copyright|info|left|right|top|bottom|\d+))*(?!\S)",
    re.IGNORECASE,
)
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu", "menubar"}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


class Element(NamedTuple):
    """An element of a page that begins a block. parent is the place of the element around it."""

    tag: str
    parent: int
    node: int
    in_article: bool
    aside: bool
    in_aside: bool


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(256)
def _child_node(node: int, tag: str, attributes: str) -> int:
    names = (a[1] or a[2] or a[3] for a in ATTRIBUTE.findall(attributes) if a[0].lower() in ("class", "id"))
    return _key(" ".join([str(node), tag, *names]))


def parse_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its blocks as (element, text), in page order.

    br is white space. An article element within an aside is no aside itself.
    """
    elements = [Element("", -1, 0, False, False, False)]
    stack = [0]
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1], text))
        parts.clear()

    def close(tag: str) -> None:
        depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
        if depth:
            del stack[depth:]

    at, token = 0, TOKEN.search(html)
    while token:
        parts.append(html[at : token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in RAW and not token[1]:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            parts.append(" ")
        elif tag and (tag not in INLINE or (token[3] and not token[1] and _is_aside(tag, token[3], False))):
            end_block()
            if token[1]:
                close(tag)
            elif tag not in EMPTY:
                if (last := elements[stack[-1]].tag) == "p" or last in ENDS_BEFORE.get(tag, ()):
                    stack.pop()
                around = elements[stack[-1]]
                aside, in_aside = around.aside, around.in_aside
                if aside and tag in ARTICLE and not around.in_article:
                    aside, in_aside = False, True
                aside = aside or _is_aside(tag, token[3], around.in_article)
                node = _child_node(around.node, tag, token[3])
                elements.append(Element(tag, stack[-1], node, around.in_article or tag in ARTICLE, aside, in_aside))
                stack.append(len(elements) - 1)
        elif tag and token[1] and any(elements[i].tag == tag for i in stack):
            end_block()
            close(tag)
        token = TOKEN.search(html, at)
    parts.append(html[at:])
    end_block()
    return elements, blocks


def article_blocks(html: str, unimportant: frozenset[int] = frozenset()) -> list[str]:
    """The blocks of a page that are its article, in page order.

    Branches that hold only unimportant nodes go, then what names call an aside. An article element
    that stands in an aside counts if it is the only one and has most of the text. If a page has
    an article element, only blocks in one count.
    """
    elements, blocks = parse_page(html)
    named = [(at, text) for at, text in blocks if not elements[at].aside]
    others = [(at, text) for at, text in named if not elements[at].in_aside]
    length = sum(len(text) for _, text in others)
    if any(elements[at].in_article for at, _ in others) or 2 * length >= sum(len(text) for _, text in named):
        named = others
    if any(elements[at].in_article for at, _ in named):
        named = [(at, text) for at, text in named if elements[at].in_article]
    gone = _unimportant_branches(elements, named, unimportant) if unimportant else ()
    return [text for at, text in named if at not in gone]


def _unimportant_branches(elements: list[Element], blocks: list[tuple[int, str]], unimportant: frozenset[int]) -> set[int]:
    """The elements in branches without an important node, but for a branch with most of the text."""
    important = [element.node not in unimportant for element in elements]
    length = [0] * len(elements)
    for at, text in blocks:
        length[at] += len(text)
    for at in range(len(elements) - 1, 0, -1):
        parent = elements[at].parent
        important[parent] |= important[at]
        length[parent] += length[at]
    gone: set[int] = set()
    whole: set[int] = set()
    for at, element in enumerate(elements):
        if element.parent in gone:
            gone.add(at)
        elif element.parent in whole:
            whole.add(at)
        elif not important[at]:
            (whole if 2 * length[at] > length[0] else gone).add(at)
    return gone


@lru_cache(256)
def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ASIDE_ROLES):
            return True
        if name in ("class", "id") and tag not in ("html", "body", *ARTICLE) and ASIDE_NAMES.search(value):
            return True
        if name == "class" and tag == "article" and re.search(r"(?:^|[\s_-])(?:comment|reply)", value, re.IGNORECASE):
            return True
    return False


def page_host(url: Column) -> Column:
    """The host of a URL in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def node_features(html: str) -> set[tuple[int, bool, int]]:
    """(node, is text, key) of a page: one key for the child nodes of each node, one for each text in it."""
    elements, blocks = parse_page(html)
    children: dict[int, set[int]] = {element.node: set() for element in elements}
    for element in elements[1:]:
        children[elements[element.parent].node].add(element.node)
    features = {(node, False, _key(" ".join(map(str, sorted(below))))) for node, below in children.items()}
    return features | {(elements[at].node, True, _key(text)) for at, text in blocks}


def node_importance(pages: DataFrame) -> DataFrame:
    """host, node, pages and importance of each node of each host's tree; pages has url and html."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = [(i, *row) for i, html in enumerate(batch["html"].to_pylist()) for row in node_features(html or "")]
            rows, nodes, is_text, keys = zip(*found, strict=True)
            yield pa.record_batch(
                {
                    "host": batch["host"].take(pa.array(rows)),
                    "page": batch["page"].take(pa.array(rows)),
                    "node": pa.array(nodes, pa.int64()),
                    "is_text": pa.array(is_text),
                    "feature": pa.array(keys, pa.int64()),
                }
            )

    html = pages.select(page_host(F.col("url")).alias("host"), text_key(F.col("html")).alias("page"), "html")
    found = html.mapInArrow(features, "host string, page bigint, node bigint, is_text boolean, feature bigint").distinct()
    counts = found.groupBy("host", "node", "is_text", "feature").agg(F.count("*").alias("n"))
    # Each page gives a node one set of children, so the counts of those add up to its pages.
    n, is_text = F.col("n"), F.col("is_text")
    sums = counts.groupBy("host", "node").agg(
        F.sum(F.when(~is_text, n)).alias("pages"),
        F.avg(F.when(is_text, F.log("n"))).alias("text_log"),
        F.sum(F.when(~is_text, n * F.log("n"))).alias("layout_log"),
    )
    spread = F.coalesce("text_log", F.col("layout_log") / F.col("pages")) / F.log("pages")
    content = F.col("text_log").isNotNull()
    importance = F.when(F.col("pages") < 2, 1.0).otherwise(1 - spread)
    return sums.select("host", "node", "pages", content.alias("is_content"), importance.alias("importance"))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """host and nodes, the nodes of each host that say too little; pages has url and html.

    A node that several hosts have is judged by its mean over them if that is higher, so a host
    whose articles are much alike keeps them.
    """
    own = stage(node_importance(pages).where(F.col("pages") >= LEAST_PAGES), "node-importance")
    everywhere = own.groupBy("node").agg(F.avg("importance").alias("mean"), F.count("*").alias("hosts"))
    return (
        own.where(F.col("importance") < LEAST_IMPORTANCE)
        .join(everywhere.where((F.col("hosts") < LEAST_HOSTS) | (F.col("mean") < LEAST_IMPORTANCE)), "node")
        .groupBy("host")
        .agg(F.collect_list("node").alias("nodes"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the article text of each page.

    Blocks are joined in page order by a line break each, and white space within a block is one
    space. Null, empty and pure boilerplate pages have an empty text; pages whose URL has no host
    share one tree. Every input row gives a row, repeated ones too, and an empty table none. Pages
    are read whole, however long. Other columns are ignored.
    """
    boilerplate = stage(unimportant_nodes(pages), "unimportant-nodes")
    rows = pages.select("page_id", "url", "html", page_host(F.col("url")).alias("host")).join(boilerplate, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["html"].to_pylist(), batch["nodes"].to_pylist(), strict=True)
            texts = ["\n".join(article_blocks(html or "", frozenset(nodes or ()))) for html, nodes in pairs]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    kinds = pages.select("page_id", "url").withColumn("text", F.lit("")).schema
    return rows.select("page_id", "url", "html", "nodes").mapInArrow(extract, kinds)
