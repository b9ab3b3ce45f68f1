"""URL verdicts against a plain reading of the site rules."""

import re

from txnguard.llm.url_filter import (
    SITE_RULES, WORD_RULES, UrlRule, judge_urls, judged_pages, site_rule, word_rule)


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule in SITE_RULES:
        site, start = rule.name.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            best = max(best, rule, key=lambda r: len(r.name)) if best else rule
    return host, path, best and best.name, best and best.verdict


def check(rows, urls):
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = plain_verdict(urls[row.page_id])
        assert (row.host, row.path, row["rule"]) == (host, path, rule)
        assert verdict in (None, row.verdict)


def test_all_pages(spark, sf_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    check(judged_pages(spark, sf_dir).collect(), urls)


def test_odd_urls(spark):
    urls = [None, "", "no scheme.org/", "http://", "http://ORG/x", "http://org", "http://a.org?x=/", "http://xorg/",
            "https://EXAMPLE.org/es/1", "https://b.example.org/en/19", "https://example.org/en/2", "http://a.com/fr/://b.com/de/",
            "http://com/de/\n", "http://example.orgs/es/", "http://x.net/Casino/", "http://x.net/casinos", "ftp://É.org/a b",
            "http://a.net/online-casino?x", "http://a.net/online-casino?y"]
    pages = spark.createDataFrame([(i, u, "t", "r") for i, u in enumerate(urls)],
                                  "page_id long, url string, token string, rule string")
    rows = judge_urls(pages, SITE_RULES + WORD_RULES).collect()
    check(rows, urls)
    verdicts = {r.page_id: r.verdict for r in rows}
    assert [verdicts[i] for i in (14, 15, 17, 18)] == ["block", "allow", "block", "block"]
    assert judge_urls(pages.where("false"), SITE_RULES).count() == 0


def test_rules_with_capitals_and_without_tokens(spark):
    urls = ["http://example.org/Wiki/a", "http://example.org/wiki/iki", "http://a.net/x?y", "http://é/ü",
            "http://a.net/Sign-Up/", "http://a.net/sign/up", "http://a.net/%%%"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [site_rule("example.org/Wiki/", "block"), site_rule("é/", "block"), word_rule("Sign-up"),
             UrlRule("%%%$", (), "block")]
    blocked = judge_urls(pages, rules).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in blocked) == [0, 3, 4, 6]
