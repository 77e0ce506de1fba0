"""Article text of pages, on small pages made up for the tests."""

import math
from collections import Counter, defaultdict

import pytest

from vitrine.llm.site_style_tree import article_blocks, main_text, node_features, node_importance

PAGES = "page_id long, url string, html string, host string, node long"


def pages(spark, rows):
    """rows are (page_id, url, html); two more columns clash with the operator's own names."""
    return spark.createDataFrame([(*row, "", 1) for row in rows], PAGES)


def story(i):
    return f"Story number {i} begins here", f"and goes on with {i * i} words" * 3


def unnamed_page(i):
    first, second = story(i)
    menu = "".join(f"<div class='k3'>{name}</div>" for name in ("Home", "Prices", "About us"))
    return (
        f"<html><body><div class='k1'>{menu}</div><div class='k4'><p>We moved to a new office.</p></div>"
        f"<div class='k5'><h1>{first}</h1><p>{second}</p></div><div class='k6'><div>All rights reserved</div><div>Imprint</div></div></body></html>"
    )


@pytest.mark.parametrize("count", [4, 30])
def test_tree_cuts_menu_notice_and_footer_without_names(spark, count):
    rows = [(i, f"http://Site.example/{i}", unnamed_page(i)) for i in range(count)]
    texts = {r.page_id: r.text for r in main_text(pages(spark, rows)).collect()}
    assert texts == {i: "\n".join(story(i)) for i in range(count)}


def test_nodes_on_few_pages_stay(spark):
    rows = [(i, f"http://site.example/{i}", unnamed_page(i)) for i in range(3)]
    assert all(r.text.startswith("Home\nPrices") and r.text.endswith("Imprint") for r in main_text(pages(spark, rows)).collect())


def test_copies_of_an_article_stay(spark):
    """Ten copies that differ in a counter only are one article, not boilerplate."""
    rows = [(i, f"http://site.example/{i}", f"<div class='a'><h1>Title</h1><p>{'Long story. ' * 20}</p></div><div class='b'>Hit {i}</div>") for i in range(10)]
    assert all(r.text.startswith("Title\nLong story.") for r in main_text(pages(spark, rows)).collect())


def test_odd_pages(spark):
    long = "word " * 400_000
    rows = [
        (1, "http://b.example/", "<nav>Menu</nav><article>Text<script>x</script></article> after"),
        (2, None, "plain & simple &lt;3&nbsp;\n x"),
        (3, "http://b.example/x", None),
        (4, "http://b.example/y", ""),
        (5, "http://b.example/z", f"<p>{long}</p>"),
        (5, "http://b.example/z", f"<p>{long}</p>"),
        (None, "no address", "<div>" * 3000 + "deep"),
    ]
    texts = sorted((r.page_id or 0, r.text) for r in main_text(pages(spark, rows)).collect())
    assert texts == [(0, "deep"), (1, "Text"), (2, "plain & simple <3 x"), (3, ""), (4, ""), (5, long.strip()), (5, long.strip())]
    assert main_text(pages(spark, rows).limit(0)).count() == 0


def test_importance_equals_a_plain_count(spark):
    html = [unnamed_page(i % 5) + "<ul>" + "<li>x</li>" * (i % 2) + "<b>y</b>" + "<hr><p>z</p>" * (i % 3 == 0) for i in range(12)]
    found = {r.node: (r.pages, r.importance) for r in node_importance(pages(spark, [(i, "http://a.example", h) for i, h in enumerate(html)])).collect()}
    on, features = Counter(), defaultdict(Counter)
    for page in set(html):
        rows = node_features(page)
        on.update({node for node, *_ in rows})
        for node, is_text, key in rows:
            features[node, is_text][key] += 1
    assert set(found) == set(on)
    for node, m in on.items():
        if m == 1:
            expected = 1
        elif texts := features.get((node, True)):
            expected = 1 - sum(math.log(n, m) for n in texts.values()) / len(texts)
        else:
            expected = -sum(n / m * math.log(n / m, m) for n in features[node, False].values())
        assert found[node] == (m, pytest.approx(expected, abs=1e-9))


def test_names_of_wrappers_and_headlines_keep_the_article():
    for name in ("has-sidebar", "no-comments", "layout with-header"):
        assert article_blocks(f"<div class='{name}'><div class='entry-header'><h1>Title</h1></div><p>Story</div>") == ["Title", "Story"]
    for name in ("ad", "x sidebar", "site-footer", "cookie-banner", "post-comments", "related-posts", "copyright", "site-info", "legal", "links"):
        assert article_blocks(f"<p>Story<div class='{name}'>More</div>") == ["Story"]
    assert article_blocks("<p>Story<ul id='primary-navigation'><li>More</ul>") == ["Story"]
    assert article_blocks("<form><div class='sidebar'>Menu<article>A long story</article></div></form><p>End") == ["A long story"]
    assert article_blocks("<div>A long story</div><aside><article>Teaser</article></aside>") == ["A long story"]
    assert article_blocks("<article>Story</article><aside><article>A long teaser</article></aside>") == ["Story"]
