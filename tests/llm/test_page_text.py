"""Main text of made-up pages, and minimum cuts against all possible labellings."""

import itertools
import random
import re
from html import unescape

import pytest

from eventide.llm import page_text

PAGE = """<html><head><title>T</title><script>if (a<b) {"</p>"}</script></head><body><header class="site-header"><a href=/>Home</a> Some site</header>
<nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies. This is quite a long notice about cookies and your choices on this site.</div>
<div id="wrap"><div class="post-content"><h1>Title &amp; more</h1><p>First   paragraph with <b>bold</b> and a <a href=z>link</a>, long enough to count as content.<p>Short.
<ul><li>item one<li>item two</ul><form><input><label>Email</label> Sign up now for news.</form><p>Last &lt;part&gt; of the article&#8230; done</div>
<aside>Related: a long text about some other story that nobody asked for in here.</aside>
<div class="comments"><p>Great article, I totally agree with everything that you have written in it!</p></div></div><footer>&copy; 2020 Someone.</footer>"""


def test_article_without_its_surroundings():
    assert page_text.main_text(PAGE).split("\n") == [
        "Title & more", "First paragraph with bold and a link, long enough to count as content.", "Short.", "item one", "item two",
        "Last <part> of the article… done"]


ARTICLE = "<h1>A headline</h1><p>The first paragraph of the article is long enough to be read as one.</p><p>And here is the second paragraph, which ends it.</p>"
LINES = ["A headline", "The first paragraph of the article is long enough to be read as one.", "And here is the second paragraph, which ends it."]
AROUND = ("<nav><a href=/>Home</a><a href=/b>News</a></nav>", "<div class=comments><p>I don't agree with any of this, and never will in my whole life.</p></div><footer>Someone, 2020</footer>")


@pytest.mark.parametrize("before,after", [
    ("<html><head><title>T</title><meta charset=utf-8><body>", "</body>"), ("<head><title>T</title><div>", "</div>"),
    ('<div class="layout with-sidebar">', "</div>"), ('<div class="page has-comments">', "</div>"), ('<div class="sidebar-layout">', "</div>"),
    ("<form action=/page method=post><input type=hidden>", "</form>"), ("<main>", "</main>")])
def test_wrappers_dont_cost_the_page(before, after):
    for open_, close in (("<article>", "</article>"), ("<div>", "</div>")):
        assert page_text.main_text(before + AROUND[0] + open_ + ARTICLE + close + AROUND[1] + after).split("\n") == LINES


def test_headlines_and_formulas_belong_to_the_article():
    html = f"<header><p>The name of this site and what it is about</p></header><article><header><h1>A headline</h1></header>{ARTICLE[19:]}</article>"
    assert page_text.main_text(html).split("\n") == LINES
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow><annotation>a=b^2</annotation></semantics></math>"
    assert page_text.main_text(f"<article><p>The area is {formula} in every case.</p></article>") == "The area is a=b2 in every case."


def test_long_comments_dont_become_the_page():
    many = "".join(f"<article class=comment><p>Comment {k}: I have a lot to say about this article, as you can see here.</p></article>" for k in range(30))
    assert page_text.main_text(f"<body><article>{ARTICLE}</article><section id=comments>{many}</section></body>").split("\n") == LINES


def test_odd_markup():
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>Home</nav>") == ""
    assert page_text.main_text("<article>x<script>var a='</p>'; if(a<b){}") == "x"
    for piece in ("<div>", "<", "<a ", "<a b='", "<!-- ", "</p>", "&amp"):  # neither fails nor takes long
        page_text.main_text("<article>" + piece * 20_000)


def test_minimum_cut_is_cheapest():
    rnd = random.Random(2)
    for _ in range(200):
        n = rnd.randint(1, 8)
        odds = [rnd.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rnd.random()) for a in range(n) for b in range(a + 1, n) if b == a + 1 or rnd.random() < 0.3]
        cost = lambda kept: sum(max(0, -o) if k else max(0, o) for o, k in zip(odds, kept)) + sum(c for a, b, c in edges if kept[a] != kept[b])
        found = page_text.minimum_cut([max(0, o) for o in odds], [max(0, -o) for o in odds], edges)
        assert abs(cost(found) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_pages_of_a_table(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    got = page_text.extract_text(pages).join(pages.select("page_id", "html"), "page_id").toPandas()
    assert len(got) >= pages.count()
    for html, text in zip(got.html, got.text):
        article = re.search(r"<article>(.*?)(?:</article>|$)", html or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1].replace("<br>", " ")) if article else []
        assert text.split("\n") == ([t for p in parts if (t := " ".join(unescape(re.sub("<[^>]*>", "", p)).split()))] or [""])
    assert page_text.extract_text(pages.limit(0)).count() == 0
