"""Url rules and host reputations on made-up urls."""

import pytest

from fundtrace.llm import url_filter

RULES = {"shop.test/ads/": "block", "shop.test/": "allow", "test/": "block", "news.test/": "allow"}


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame([(i, u, "h", True) for i, u in enumerate(urls)], "page_id bigint, url string, host string, blocked boolean").repartition(3)


def verdicts(pages, **options):
    rows = url_filter.url_verdicts(pages, RULES, **options).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["page_id"])]


def test_parts_and_rules(pages):
    urls = {
        "HTTP://WWW.Shop.TEST/Ads/1?x=/ads/": ("www.shop.test", "/Ads/1", "shop.test/", "allow"),
        "http://shop.test/ads/1#top": ("shop.test", "/ads/1", "shop.test/ads/", "block"),
        "http://bookshop.test/": ("bookshop.test", "/", "test/", "block"),
        "http://shop.test": ("shop.test", "", None, "block"),
        "ftp://a.example?u=http://shop.test/ads/": ("a.example", "", None, "allow"),
        "a://b://c/d\ne": ("b:", "//c/d\ne", None, "allow"),
        "shop.test/ads/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert verdicts(pages(list(urls)), limit=0.6)[:3] == list(urls.values())[:3]
    assert [v[:3] for v in verdicts(pages(list(urls)))] == [v[:3] for v in urls.values()]
    assert verdicts(pages([])) == []


def test_reputation_shrinks_to_the_domain(spark):
    rows = [("a.bad.example", True)] * 300 + [("b.bad.example", True)] * 2 + [("c.bad.example", None)] + [("d.bad.example", False)] * 300
    rows += [(f"w{i}.good.example", False) for i in range(200)] + [("new.good.example", None), ("x.good.example", True), ("other.co.uk", None)]
    known = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert len(known) == len({h for h, _ in rows})
    share = {h: r["share"] for h, r in known.items()}
    assert share["a.bad.example"] > 0.95 and share["d.bad.example"] < 0.05
    assert share["a.bad.example"] > share["b.bad.example"] > share["c.bad.example"] > share["new.good.example"] < share["x.good.example"]
    assert known["a.bad.example"]["at_least"] > 0.9 and known["b.bad.example"]["at_least"] < known["b.bad.example"]["share"] - 0.1


def test_hosts_of_blocked_pages_are_blocked(pages):
    urls = [f"http://spam.test/p{i}" for i in range(200)] + [f"http://news.test/p{i}" for i in range(200)] + ["http://spam.test?p", "http://news.test?p"]
    assert [v[-1] for v in verdicts(pages(urls))][-2:] == ["block", "allow"]


def test_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "a.b.co.uk:80": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"), "": ("", "")}
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: (r[1], r[2]) for r in frame.select("host", *url_filter.registered_domain(frame.host)).collect()} == hosts
