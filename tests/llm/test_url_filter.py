"""URL rules against plain string handling; the model on held-out addresses.
All addresses are made up."""

from __future__ import annotations

import pytest

from buildstock.llm import url_filter
from buildstock.llm.url_filter import Rule

RULES = [Rule("net/", "block"), Rule("site.net/en/", "allow"), Rule("site.com/de/", "block"), Rule("org/fr/", "allow")]
URLS = [
    None, "", "no address", "http://", "HTTP://A.Site.NET/en/x?y#z", "https://site.net", "https://site.net/", "https://site.net/EN/",
    "https://mysite.net/en/1", "ftp://site.com/de/?q=/fr/", "http://site.com#/de/", "http://x.org/fr/a://b/c", "http://org/fr/", "http://É.org/fr/ü",
    "x://y.net/a\nb?c", "//site.net/en/", "http://a.com?u=http://b.net/", "http://long.org/" + "a" * 50_000,
]


def expected(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].partition("?")[0].partition("#")[0]
    fits = []
    for r in RULES:
        own, slash, start = r.address.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            fits.append((len(r.address), r.address, r.verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"http://{name}-{k}.example.org/{k}", int(name in ("casino", "pills")))
            for name in ("casino", "pills", "library", "garden") for k in range(12)]
    return url_filter.train(spark.createDataFrame(rows + [(None, 1), ("http://x.org/", None)], "url string, blocked int"))


def test_rules_equal_plain_string_handling(spark):
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    found = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES, 0.0).collect()}
    assert found == {i: expected(u) for i, u in enumerate(URLS)}


def test_model_judges_new_addresses(spark, model):
    urls = ["https://www.casino-night.example.com/en", "https://cheap-pills.example.com/", "https://library-news.example.com/en", "https://garden.example.com/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + [None])], "page_id long, url string")
    found = {r.row.page_id: r.verdict for r in url_filter.judge_urls(pages, [], model).collect()}
    assert [found[i] for i in range(4)] == ["block", "block", "allow", "allow"]
    assert found[4] in ("allow", "block")
    assert url_filter.judge_urls(pages.filter("false"), RULES, model).collect() == []


def test_labels_of_one_kind_or_none(spark):
    rows = spark.createDataFrame([("http://a.org/", 1)], "url string, blocked int")
    assert url_filter.train(rows) == 1.0
    assert url_filter.train(rows.filter("false")) == 0.0
