"""Url rules and what aliases take over; the pages are made up for the test."""

from __future__ import annotations

from elrwatch.llm import url_filter


def test_rules_and_aliases(spark):
    canonical = '<head><LINK href="{}" rel=canonical></head>'
    rows = [
        (1, "http://Sub.Example.COM/en/x?q#f", None, "sub.example.com", "/en/x", "example.com/en/", "block"),
        (2, "https://a.www.example.com/en/1", "", "a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "http://example.com", "", "example.com", "", None, "allow"),
        (4, "http://notexample.com/en/", "", "notexample.com", "/en/", "com/", "allow"),
        (5, None, None, "", "", None, "allow"),
        (6, "no scheme/en/", "", "", "", None, "allow"),
        # 7 leads to 8, which leads to a blocked url outside the table; 9 names 7 by a relative link.
        (7, "https://one.org/a", canonical.format("http://two.org/b"), "one.org", "/a", None, "block"),
        (8, "http://two.org/b#top", canonical.format("https://bad.net/es/1"), "two.org", "/b", None, "block"),
        (9, "http://one.org/dir/c", canonical.format("/a"), "one.org", "/dir/c", None, "block"),
        (10, "http://one.com/ok", canonical.format("http://two.org/b"), "one.com", "/ok", "com/", "allow"),
        # Linked to an allowed url only.
        (11, "http://three.org/", canonical.format("http://one.com/fine"), "three.org", "/", None, "allow"),
        (12, "http://x.org/p", '<meta http-equiv="refresh" content="0; url=//y.net/fr/">', "x.org", "/p", None, "block"),
        (12, "http://x.org/p", "", "x.org", "/p", None, "block"),
        # Entities, relative steps and queries in links; the second of two links counts as well.
        (14, "http://q.org/a/b/c", canonical.format("../../es/./x/../?a=1&amp;b=&#50;"), "q.org", "/a/b/c", None, "block"),
        (15, "http://q.org/es/?a=1&b=2", canonical.format("https://bad.net/es/2"), "q.org", "/es/", None, "block"),
        (16, "http://r.org/s", canonical.format("?q=2") + canonical.format("#top"), "r.org", "/s", None, "block"),
        (17, "http://r.org/s?q=2", canonical.format("/other") + canonical.format("//bad.net/fr/&#x33;"), "r.org", "/s", None, "block"),
        (18, "http://s.org/" + "d/" * 20000 + "../" * 20001 + "e", canonical.format("http://t.org/x"), "s.org", "/" + "d/" * 20000 + "../" * 20001 + "e", None, "block"),
        (19, "http://s.org/e", canonical.format("http://bad.net/es/4"), "s.org", "/e", None, "block"),
        (13, "http://a.net/x://b.com/en/", "", "a.net", "/x://b.com/en/", None, "allow"),
        (None, "://h.net/fr/\nz", "", "h.net", "/fr/\nz", "net/fr/", "block"),
    ]
    pages = spark.createDataFrame(
        [(i, url, html, "x", 0) for i, url, html, *_ in rows], "page_id long, url string, html string, host string, rule int"
    )
    got = url_filter.judge_urls(pages, url_filter.page_links(pages), url_filter.RULES)
    expected = [(i, *rest) for i, _, _, *rest in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    empty = pages.limit(0)
    assert url_filter.judge_urls(empty, url_filter.page_links(empty), url_filter.RULES).count() == 0
