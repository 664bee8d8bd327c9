"""Address rules and vocabulary on addresses made up for the test, and on the pages table."""

from __future__ import annotations

import re

from quarry.llm.url_filter import SITE_RULES, SOFT_TERMS, STRICT_TERMS, judge_urls, run_url_filter

CASES = {
    "https://Blog.Example.org/es/5": ("blog.example.org", "/es/5", "example.org/es/", "block"),
    "http://example.org/en/17?a=/es/": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/27#x": ("example.org", "/en/27", "org/", "allow"),
    "http://notexample.org": ("notexample.org", "", None, "allow"),
    "http://x.com/fr/free-bets": ("x.com", "/fr/free-bets", "com/fr/", "allow"),
    "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
    "http://free.net/freedom": ("free.net", "/freedom", None, "allow"),
    "http://free.net/free/FREE": ("free.net", "/free/FREE", None, "allow"),
    "http://essex.net/sextant?q=Sex": ("essex.net", "/sextant", None, "block"),
    "http://essex.net/sextant\nx": ("essex.net", "/sextant\nx", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://a.net://b.org/es/": ("a.net:", "//b.org/es/", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_cases(spark):
    rows = [(i, url, "x") for i, url in enumerate(CASES)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[list(CASES)[r.page_id]]
    empty = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(empty).count() == 0


def test_pages_table(spark, tables_small):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables_small}/pages.parquet").collect()}
    got = run_url_filter(spark, tables_small).collect()
    assert len(got) == len(urls)
    words = lambda terms, url: {t for t in terms if re.search(f"(?<![a-z]){t}(?![a-z])", url.lower())}
    for r in got:
        host, path = re.match(r"[^:]*://([^/?#]*)([^?#]*)", urls[r.page_id]).groups()
        rules = [x for x in SITE_RULES if ("." + host.lower()).endswith("." + x.prefix.split("/")[0])
                 and path.startswith("/" + x.prefix.split("/", 1)[1])]
        rule = max(rules, key=lambda x: len(x.prefix), default=None)
        spam = words(STRICT_TERMS, urls[r.page_id]) or len(words(SOFT_TERMS, urls[r.page_id])) > 1
        assert (r.host, r.path) == (host.lower(), path)
        assert r.rule == (rule and rule.prefix)
        assert r.verdict == (rule.verdict if rule else "block" if spam else "allow")
