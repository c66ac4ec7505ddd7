"""Rules for addresses. All addresses are made up for the tests."""

from __future__ import annotations

from tablefit.llm import url_filter


def test_the_longest_rule_wins(spark):
    expected = {
        "http://Example.COM/en/x?q=1": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/x#top": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://site.net/es/a": ("site.net", "/es/a", "net/es/", "block"),
        "http://site.net/de/a": ("site.net", "/de/a", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    for at, (host, path, rule, verdict) in enumerate(expected.values()):
        assert (got[at].host, got[at].path, got[at].rule) == (host, path, rule)
        assert got[at].verdict == verdict if verdict else got[at].verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0


def verdicts(spark, urls, rules=url_filter.RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r.page_id]: r for r in url_filter.judge(pages, rules).collect()}


def test_blocked_sections_do_not_block_others(spark):
    sections = ["es", "fr", *[f"s{i}" for i in range(38)]]
    got = verdicts(spark, [f"http://site.net/{s}/{s}{i}" for s in sections for i in range(25)])
    assert len(got) == 1000
    for r in got.values():
        section = r.path.split("/")[1]
        assert r.verdict == ("block" if section in ("es", "fr") else "allow")
        assert r.template.startswith(f"/{section}/")


def test_a_template_is_rejected_only_if_most_of_its_addresses_are_blocked(spark):
    urls = [f"http://{host}.org/user/{i}" for host in ("mostly", "partly") for i in range(10, 30)]
    blocked = [f"mostly.org/user/{i}" for i in range(12, 30)] + [f"partly.org/user/{i}" for i in range(12, 16)]
    got = verdicts(spark, urls, [(rule, "block") for rule in blocked])
    assert {r.template for r in got.values()} == {"/user/*"}
    assert [got[f"http://{host}.org/user/10"].verdict for host in ("mostly", "partly")] == ["block", "allow"]


def test_deep_blocked_pages_do_not_block_their_neighbours(spark):
    deep = [f"http://site.org/a/b/c/d/{i}" for i in range(40)]
    clean = ["http://site.org/a/b/c/e/1", "http://site.org/a/b/c/e/2/x", "http://site.org/a", "http://other.org/a/b"]
    got = verdicts(spark, deep + clean, [("site.org/a/b/c/d/", "block")])
    assert {got[url].verdict for url in deep} == {"block"} and {got[url].verdict for url in clean} == {"allow"}
    assert {got[url].template for url in deep} == {"/a/b/c/d/*"} and len(got) == 44
    assert [got[url].template for url in clean] == ["/a/b/c/*/*", "/a/b/c/*/*/*", "/a", "/*/*"]
