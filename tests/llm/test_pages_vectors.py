"""Operators on web pages and vectors."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from playmart.llm.graph import connected_components
from playmart.llm.main_text import extract, extract_main_text
from playmart.llm.url_filter import example_urls, filter_urls
from playmart.llm.vector_search import nearest_vectors

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}


def test_rules_then_classifier(spark):
    # Addresses made up for this test.
    urls = [
        "https://Example.COM/en/1?x=1", "http://www.example.com/en/", "https://a.example.com/fr#en", "https://notexample.com/en/",
        "https://free-casino-bets.example.org/de/7", "https://www.village-school.example.org/de/7", None, "no address", "x://h",
    ]
    pages = spark.createDataFrame([(i, u, "host") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES, example_urls(spark)).collect()}
    assert got[0] == ("example.com", "/en/1", "example.com/en/", "block")
    assert got[1][2:] == ("www.example.com/en/", "allow") and got[2] == ("a.example.com", "/fr", "com/", "allow")
    assert got[3][2:] == ("com/", "allow") and got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6][:3] == got[7][:3] == ("", "", None) and got[8][:2] == ("h", "")
    assert filter_urls(pages.limit(0), RULES, example_urls(spark)).count() == 0


def test_classifier_on_hosts_it_has_not_seen(spark, tables):
    name = F.regexp_extract("url", r"://(?:www\.|blog\.|m\.|shop\.)?([^./]+)", 1)
    examples = example_urls(spark).withColumn("name", name)
    seen = F.pmod(F.crc32("name"), F.lit(4)) != 0
    others = examples.where(~seen).withColumn("page_id", F.monotonically_increasing_id()).checkpoint()
    judged = filter_urls(others, {}, examples.where(seen)).join(others.select("page_id", "label"), "page_id")
    right = {r.label: r.share for r in judged.groupBy("label").agg(F.avg((F.col("verdict") == F.col("label")).cast("int")).alias("share")).collect()}
    assert right["block"] > 0.6 and right["allow"] > 0.8
    assert tables("pages").select(name.alias("name")).join(examples, "name", "left_semi").isEmpty()


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy</div><div id=cookie-notice>We use cookies</div><main><header><h1>A &amp; B</h1></header>
    <p>One <b>t</b>wo\n three.<p>Four<br>five. <!-- no --></main><div class=comments><p>First!</div><footer>&copy;"""
    assert extract(page) == "A & B One two three. Four five."
    long = "<p>" + "Many words make a paragraph of an article. " * 5
    assert extract(f"<body><div>{long}{long}</div><div><a href=1>more</a> <a href=2>links</a></div>") == " ".join(["Many words make a paragraph of an article."] * 10)
    assert extract(None) == extract("") == extract("<nav>a") == "" and extract("plain  text") == "plain text"


def test_names_quotes_and_comments():
    # Pages made up for this test.
    text = "A paragraph of the article with several words in it. " * 3
    plain = " ".join(text.split())
    assert extract(f'<div class="layout has-sidebar"><p>{text}</p><div class="sidebar">No</div></div>') == plain
    assert extract(f'<article><div class="article-header"><h1>Head</h1></div><p>{text}</article>') == f"Head {plain}"
    assert extract(f'<div class="banner"><p>{text}</p><div class="ad">Buy</div></div>') == plain
    assert extract("<p title=Bob's>It is Tom's text.</p>") == "It is Tom's text."
    assert extract('<p title="a > b">Text</p>') == "Text"
    comments = "<article><p>First!</p></article><article><p>Second!</p></article>"
    assert extract(f'<article><p>{text}</p></article><div id="post-comments">{comments}</div>') == plain
    assert extract(f"<main><p>{text}</p><div class=comments>{comments}<script>x='</div>'</script>{comments}</div></main>") == plain


def test_broken_pages_take_linear_time(spark):
    # Pages made up for this test, a megabyte each.
    made = ["<div>", "<div ", "<a href='", "<div></x>", "<header>", "<x><td></td>", '<div class="ad">', "<!-- ", "<li>a", "<p>word "]
    start = time.perf_counter()
    for piece in made:
        extract(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 60
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "y"), (3, "u", "<p>word " * 50_000, "z"), (3, "u", "a", "z")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.n_chars) for r in extract_main_text(pages).collect()) == [(1, 0), (2, 0), (3, 1), (3, 249_999)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_every_page_gives_its_article(tables):
    pages = tables("pages")
    rows = extract_main_text(pages).collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) > 0 for r in rows)


def test_bare_text_beside_the_chosen_element():
    # A page made up for this test.
    lead, rest = "The lead stands bare in the outer element. " * 4 + "<br>" + "It goes on after a break. " * 6, "A paragraph of the article with several words in it. " * 3
    page = f"<body>Home<div>{lead}<div><p>{rest}</p><p>{rest}</p><p>{rest}</p></div>Print</div></body>"
    assert extract(page) == " ".join((lead.replace("<br>", "") + rest * 3).split())


def test_nearest_vectors_equal_those_of_all_products(spark, tables):
    vectors = tables("embeddings").select("vec_id", "embedding")
    odd = spark.createDataFrame(
        [(9001, None), (9002, [None] * 64), (9003, [float("nan")] * 64), (9004, [1.0] * 3), (9020, [2.0] * 3), (9040, [0.5] * 64), (9041, [0.5] * 64)],
        "vec_id long, embedding array<float>",
    )
    both = vectors.union(odd)
    got = {}
    for r in nearest_vectors(both, both.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert got.pop(9020) == {1: (9004, 3 * 64 * 128)}
    rows = sorted((r.vec_id, r.embedding) for r in both.collect() if r.embedding and len(r.embedding) == 64 and None not in r.embedding and r.embedding[0] == r.embedding[0])
    ids, x = np.array([r[0] for r in rows]), np.floor(64 * np.array([r[1] for r in rows], float)).astype(int)
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:20]
        assert got[ids[i]] == {n: (ids[j], score[j]) for n, j in enumerate(best, 1)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 9)] + [(20, k) for k in range(21, 40)] + [(5, 5), (21, 20)]
    table = spark.createDataFrame(links, "a long, b long")
    for few in (0, 1000):
        got = {r.node: r.component for r in connected_components(table, few).collect()}
        assert got == {i: 1 for i in range(2, 10)} | {k: 20 for k in range(21, 40)}
        assert connected_components(table.limit(0), few).count() == 0
