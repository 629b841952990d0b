"""Page text, address rules and vector search."""

import os

import duckdb
import pytest

from lexflow.llm import exact_dedup, page_text, url_rules, vector_search


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (exact_dedup.document_copies, exact_dedup.DOCUMENT_COPIES_SQL), (url_rules.judge_pages, url_rules.JUDGE_PAGES_SQL),
    (vector_search.nearest_embeddings, vector_search.NEAREST_EMBEDDINGS_SQL)])
def test_equals_reference_sql(spark, folder, query, sql):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    db = duckdb.connect()
    for t in ("documents", "pages", "embeddings"):
        db.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data}/{t}.parquet'")
    want = db.sql(sql)
    got = query(spark, data).select(want.columns).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want.fetchall()))


def test_article_is_cut_out():
    html = ("<head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie-notice'><p>ok?</p></div><article>"
            "<header><h1>Head &amp; more</h1></header><p>one<br>two  <b>bold</b><p>three<form>f</form><script>'</p>'</script>"
            "<div class=ads><div>x</div></div><section id='comments'><p>c</p></section><p>end</article><footer>f</footer>")
    assert page_text.page_lines(html)[0] == ["Head & more", "one two bold", "three", "end"]


@pytest.mark.parametrize("html, lines", [
    ("<div class='has-sidebar'><article><p>text</article></div>", ["text"]),
    ("<div class='sidebar'><article><p>text</article></div><div class=related><article>x</article></div>", ["text"]),
    ("<form><main><div id=comments><article>text</article></div></main></form>", ["text"]),
    ("<article><p class='ad'>buy<p>one<ul><li class='share'>post<li>two</ul><p class=ad>buy</article>", ["one", "two"]),
    ("<article><ul><li>one<li class='share'>post</ul>two<div><p class='ad'>buy</div>three</article>", ["one", "two", "three"]),
    ("<head><title>t</title><body><article>one</div> two <span class=ad>buy</span></article>", ["one", "two"])])
def test_only_what_is_around_the_article_goes(html, lines):
    assert page_text.page_lines(html)[0] == lines


def test_unmarked_pages_lose_what_neighbours_share(spark):
    def page(*lines):
        return "".join(f"<div>{x}</div>" for x in lines)

    rows = [(1, "http://a.b/1", page("menu", "text one", "foot")), (2, "http://a.b/2", page("menu", "text two", "more", "foot")),
            (3, "http://c.d/2", page("menu", "x")), (4, None, None), (5, "", "<article>cut <b")]
    out = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in out.collect()} == {1: "text one", 2: "text two\nmore", 3: "menu\nx", 4: "", 5: "cut"}


def test_marked_pages_are_compared_and_keep_their_article(spark):
    def page(*article):
        return f"<div>menu</div><article>{''.join(f'<p>{x}' for x in article)}</article><div>foot</div>"

    rows = [(1, "http://a.b/1", page("one", "licence")), (2, "http://a.b/2", page("two", "licence")), (3, "http://c.d/1", page("three"))]
    out = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: (r["text"], r["n_site_lines"]) for r in out.collect()} == {
        1: ("one\nlicence", 3), 2: ("two\nlicence", 3), 3: ("three", 0)}


def test_longest_common_lines():
    assert page_text.shared_lines(list("abcbdab"), list("bdcaba")) and len(page_text.shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert page_text.shared_lines([], ["a"]) == page_text.shared_lines(["a"], []) == set()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    one = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert page_text.main_text(none).count() == url_rules.match_rules(none, rules).count() == 0
    assert url_rules.match_rules(one, rules).first()["verdict"] == "allow"
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert vector_search.search(vectors, vectors["vec_id"] > 0).count() == 0
