import random

import pytest

from genosurv.llm import url_filter

SCHEMA = "host string, path string, verdict string"
URLS = "page_id long, url string, rule string, row long"


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min((rest.index(c) for c in "?#" if c in rest), default=len(rest))
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    return rest[:end].translate({c: c + 32 for c in range(65, 91)}), rest[end:cut]


def plain(url, listed):
    """The longest listed URL that covers this one, by trying all of them."""
    host, path = split_url(url)
    fits = []
    for h, p, verdict in listed:
        under = path.startswith(p) if p == "" or p.endswith("/") else path == p
        if under and (host == h or host.endswith("." + h)):
            fits.append((len(h + p), h + p, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def judged(spark, urls, listed):
    pages = spark.createDataFrame([(i, u, "clash", 0) for i, u in enumerate(urls)], URLS)
    rows = url_filter.judge_urls(pages, spark.createDataFrame(listed, SCHEMA)).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


# Invented URLs, odd ones among them.
ODD = [
    None, "", "no scheme", "http://", "http://Example.NET/en/a?x=/de/", "http://example.net", "http://example.net?/en/",
    "http://aexample.net/en/", "http://x.y.example.com/de/1#top", "ftp://net/", "http://.net/x", "http://a.net./x", "x://y://net/",
    "http://a.org/fr/\n2", "http://ORG/fr/", "http://a.org/fr", "http://é.org/fr/é", "http://a.net:80/", "http://" + "a." * 3000 + "net" + "/b" * 3000,
]


def test_rules_match_a_plain_search(spark):
    assert judged(spark, ODD, url_filter.RULES) == {i: plain(u, url_filter.RULES) for i, u in enumerate(ODD)}


@pytest.mark.parametrize(("blocks", "sent"), [(1 << 22, 1_000_000), (2, 1_000_000), (1 << 22, 0)])
def test_long_lists(spark, monkeypatch, blocks, sent):
    """With a fitting filter, one that lets nearly everything pass, and a list that is joined by a shuffle."""
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", blocks)
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", sent)
    pick = random.Random(5)
    host = lambda: ".".join(pick.choice("abcd") for _ in range(pick.randrange(1, 4)))
    path = lambda: "".join("/" + pick.choice("xyz") for _ in range(pick.randrange(4))) + pick.choice(["", "/"])
    listed = {(host(), path()): pick.choice(["allow", "block"]) for _ in range(150)}
    listed = [(*k, v) for k, v in listed.items()]
    urls = [f"http://{host()}{path()}" for _ in range(300)] + ["http://hot.a.b/x/"] * 200
    assert judged(spark, urls, listed) == {i: plain(u, listed) for i, u in enumerate(urls)}


def test_filter_holds_every_key_and_few_others(spark):
    keys = spark.range(5000).selectExpr("concat('k', id) AS key")
    asked = spark.range(20000).selectExpr("id", "concat('k', id) AS key").crossJoin(url_filter.bloom_filter(keys))
    passed = {r.id for r in asked.where(url_filter.may_hold(asked.blocks, asked.key)).select("id").collect()}
    assert passed >= set(range(5000))
    assert len(passed) < 5000 + 0.05 * 15000


def test_empty_tables_and_useless_rules(spark):
    assert judged(spark, [], url_filter.RULES) == {}
    assert judged(spark, ["http://a.net/"], [("", "/", "block"), (None, "/", "block"), ("net", None, "block"), ("net", "/", None)]) == {0: ("a.net", "/", None, "allow")}
    assert judged(spark, ["http://a.net/"], [("net", "/", "allow"), ("NET", "/", "block")]) == {0: ("a.net", "/", "net/", "block")}
