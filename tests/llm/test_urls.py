"""URL verdicts: parsing, rules and the spread over links."""

from __future__ import annotations

import numpy as np

from feedloom.llm.urls import DAMPING, Rule, judge_pages, spread, url_report


def judged(df):
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in df.collect()}


def test_rules_and_odd_urls(spark):
    urls = {
        1: "http://WWW.Example.com/en/a?x=/es/", 2: "https://m.example.com/en/", 3: "http://example.com/de/#/en/", 4: "http://a.net/es/1",
        5: "http://com", 6: None, 7: "no scheme /en/", 8: "http://notexample.com/en/x", 9: "x://b.org?u=http://a.com/", 10: "",
    }
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in urls.items()], "page_id long, url string, html string, host int").drop("host")
    assert judged(judge_pages(pages)) == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/", "example.com/en/", "block"),
        3: ("example.com", "/de/", "com/", "allow"),
        4: ("a.net", "/es/1", "net/es/", "block"),
        5: ("com", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("notexample.com", "/en/x", "com/", "allow"),
        9: ("b.org", "", None, "allow"),
        10: ("", "", None, "allow"),
    }


def test_trust_follows_links_and_distrust_goes_back(spark):
    pages = [
        (1, "http://good.site/", '<a href="http://Friend.org/x">'),
        (2, "http://bad.site/", "<p>"),
        (3, "http://farm.org/", "<a href='//bad.site/y'>"),
        (4, "http://friend.org/", "<a href='//farm.org/'>"),
        (5, "http://alone.org/", '<a href="/local">'),
    ]
    rules = (Rule("good.site", "/", "allow"), Rule("bad.site", "/", "block"))
    found = judged(judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules))
    assert {i: v[3] for i, v in found.items()} == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_every_page_is_judged(spark, tables_dir):
    rows = url_report(spark, tables_dir)
    assert rows.count() == spark.read.parquet(f"{tables_dir}/pages.parquet").count()
    assert rows.filter("verdict NOT IN ('allow', 'block') OR verdict IS NULL").count() == 0
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_scores_solve_their_equations(spark):
    rng, n = np.random.default_rng(4), 40
    links = np.where(rng.random((n, n)) < 0.06, rng.random((n, n)), 0)
    links[np.arange(20, 40), np.arange(19, 39)] = 1  # a chain longer than one run of rounds
    links /= np.maximum(links.sum(axis=1, keepdims=True), 1e-9)
    seeds = np.where(rng.random(n) < 0.2, 3.0, 0.0)
    edges = spark.createDataFrame([("allow", str(a), str(b), float(links[a, b])) for a, b in np.argwhere(links)], "kind string, source string, target string, share double")
    own = spark.createDataFrame([("allow", str(k), float(s)) for k, s in enumerate(seeds) if s], "kind string, host string, score double")
    expected = np.linalg.solve(np.eye(n) - DAMPING * links.T, (1 - DAMPING) * seeds)
    found = {int(r["host"]): r["score"] for r in spread(edges, own).collect()}
    assert np.allclose([found.get(k, 0.0) for k in range(n)], expected, atol=1e-3)
    assert spread(edges, own.limit(0)).collect() == []


def test_empty_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/es/", "x")] * 2 + [(2, "http://a.net/", None)], "page_id long, url string, html string")
    assert judge_pages(pages.limit(0)).collect() == []
    assert sorted((r["page_id"], r["verdict"]) for r in judge_pages(pages).collect()) == [(1, "block"), (1, "block"), (2, "block")]
