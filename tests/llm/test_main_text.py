import itertools
import random
import re
from html import unescape

from omnibus.llm import main_text

ODDS = dict.fromkeys(main_text.FIRST_COUNTS, 0.0)  # the classifier says nothing


def text(html):
    return main_text.extract(html, ODDS)


def test_minimum_cut_costs_least():
    pick = random.Random(2)
    for _ in range(300):
        n = pick.randrange(1, 9)
        costs = [pick.choice((-3.0, -1.5, -0.6, -0.2, 0.1, 0.7, 1.2, 4.0)) for _ in range(n)]
        edges = [(i, j, pick.choice((0.3, 1.1, 2.3))) for i, j in itertools.combinations(range(n), 2) if pick.random() < 0.5]

        def cost(side):
            return sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s) + sum(c for i, j, c in edges if side[i] != side[j])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(main_text.minimum_cut(costs, edges)) - best) < 1e-6


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html class="no-js"><head><title>Name</title><style>p{}</style></head><body class="has-sidebar">
      <header><a href="/">Site</a></header><nav><ul><li><a href="a">One</a><li><a href="b">Two</a></ul></nav>
      <div id="cookie-notice">We use cookies.</div><!-- ad --><div class="ad">Buy this now, it is good.</div>
      <form id="page"><main><article><header class="entry-header"><h1>Title &amp; more</h1></header>
      <p>First  line<br>goes <b>o</b>n&nbsp;here.<p>Of.<script>var t = "</p>";</script>
      <ul><li>point one</li><li>point two</li></ul>
      <aside>Read this too.</aside><div class="share">Share it</div>
      <p>Last words.</p><section id="comments"><article><p>I liked reading this a lot.</p></article></section></article></main></form>
      <div class="sidebar"><p>Some long text at the side of the page, which tells about the authors of this site.</p></div>
      <footer>&copy; Site</footer></body></html>"""
    assert text(page) == "Title & more\nFirst line goes on here.\nOf.\npoint one\npoint two\nLast words."


def test_page_without_any_marked_article():
    page = "<body><div id=menu><a href=x>Home</a></div><h2>On rivers</h2><div>Rivers carry water to the sea.</div><div>Copyright</div>"
    assert text(page).startswith("On rivers\nRivers carry water to the sea.")


def test_broken_markup():
    assert text("<article><p><b>a<p>b</article><footer>c<a hr") == "a\nb"
    assert text("<p>1 < 2 &am</p><!-- open <p>x</p>") == "1 < 2 &am"
    assert text("</p></b>plain") == "plain"
    assert text("") == text("<script>x") == ""


def test_deep_and_long_pages_take_linear_time():
    assert text("<div>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert text("<article>" + "<p>word" * 50_000).count("\n") == 49_999


def test_odd_pages(spark, odd):
    table = spark.read.parquet(f"{odd}/pages.parquet")
    rows = main_text.page_texts(spark, odd).collect()
    assert sorted((r.page_id, r.url) for r in rows) == sorted((r.page_id, r.url) for r in table.collect())
    assert all(r.n_chars == len(r.text) for r in rows)
    empty = {r.page_id for r in table.where("html is null or html = ''").collect()}
    assert {r.page_id for r in rows if not r.text} == empty


def test_articles_of_given_pages_are_found_whole(spark, small):
    """The given pages hold their main text in an article element and nothing else there."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    for r in main_text.page_texts(spark, small).collect():
        article = pages[r.page_id].split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b)


def test_no_pages(spark):
    assert main_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
