"""Main text of small pages made up for the tests."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from fleetmart.llm import main_text as mt

ARTICLE = ["Storm hits coast", "The storm reached the coast on Monday & left many homes without power for days.", "Short one.", "Repairs would take at least another week, officials said, maybe two."]
PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar">
<header id=top><h1>Site name</h1><p>Tagline of the site.</p></header><nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
<div class="cookie-notice">We use cookies. Accept them all please, thanks.</div>
{open}<h2>Storm  hits coast</h2><script>var x = "</p>";</script><p>The storm reached the <b>coast</b> on Monday &amp; left many
homes without power for days.<p>Short one.</p><!-- <p>no</p> --><p>Repairs would take at least another week, officials said, maybe two.</p>{close}
<div class=sidebar><h3>Popular</h3><p>A long sentence that would otherwise look like text of the article itself.</p></div>
<section class="comments"><article class="comment"><p>I think this is a great article, thank you very much for it.</p></article></section>
<form><p>Subscribe to our newsletter to get all of the news every single day.</p><input name=q></form><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post-content">', "</div>"), ("<div>", "</div>")])
def test_article_alone_remains(tags):
    assert mt.extract(PAGE.format(open=tags[0], close=tags[1])) == "\n\n".join(ARTICLE)


@pytest.mark.parametrize("html,text", [(None, ""), ("", ""), ("<p", ""), ("<script>never closed", ""), ("<article><p>a &am", "a &am"), ("<article>a<br>b&nbsp;c</article>", "a b c"),
    ("<article><p title=it's>Hello", "Hello"), ('<article><p class="a>Hello', "Hello"), ("<article><p title='>' id = \"x>y\">Hello</p>", "Hello"),
    ("<article><p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be a number</p>", "Let x be a number")])
def test_odd_pages(html, text):
    assert mt.extract(html) == text


def test_labelling_is_the_cheapest_one():
    pages = [PAGE.format(open="<div>", close="</div>"), "<div><p>One two three.</p><p>a b</p></div><p>Four five six seven eight nine.</p><ul><li><a>x</a><li>y z.</ul>"]
    for blocks in (mt.text_blocks(p)[:12] for p in pages):
        odds = [round(mt.SCALE * mt.content_evidence(b)) for b in blocks]
        edges = [(i, i + 1, mt.NEXT_BLOCK) for i in range(len(blocks) - 1)]
        last = {}
        for i, b in enumerate(blocks):
            edges += [(last[b.parent], i, mt.SAME_PARENT)] if b.parent in last else []
            last[b.parent] = i

        def cost(labels) -> int:
            wrong = sum(max(0, x) if not content else max(0, -x) for x, content in zip(odds, labels))
            return wrong + sum(w for i, j, w in edges if labels[i] != labels[j])

        assert cost(mt.label_blocks(blocks)) == min(map(cost, product([False, True], repeat=len(blocks))))


def test_very_long_pages():
    page = "<article>" + "<p a=b c=\"d>e\" f='>Some words of an article.</p>\n" * 20_000
    assert mt.extract(page).count("Some words") > 9_000
    assert mt.extract("<article>" + '<a b="' * 50_000) == ""
    assert mt.extract("<div " + "=" * 100_000) == ""


def test_column(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<article>hi there</article>", "y")], "page_id long, html string, text string")
    found = pages.select("page_id", mt.main_text(F.col("html")).alias("main")).orderBy("page_id").collect()
    assert [r.main for r in found] == ["", "hi there"]
    assert pages.limit(0).select(mt.main_text(F.col("html"))).count() == 0
