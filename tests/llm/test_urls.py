"""URL decisions on random made-up pages against a plain search, and the ways in which pages name one another."""

from __future__ import annotations

import random
from urllib.parse import urljoin, urlsplit

import pytest

from feedlake.llm.urls import filter_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def canonical(to):
    return f'<head><LINK href="{to}" rel="canonical"></head>'


def refresh(to):
    return f"<meta http-equiv='refresh' content='0; URL={to}'>"


def judge(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, spot int")
    return {r["page_id"]: r["verdict"] for r in filter_urls(pages, "page_id", "url", "html").collect()}


def rule_of(url):
    parts = urlsplit(url)
    fits = [(len(r), v) for r, v in RULES for host, path in [r.split("/", 1)]
            if (parts.netloc == host or parts.netloc.endswith("." + host)) and parts.path.startswith("/" + path)]
    return max(fits)[1] if fits else None


def plain_verdicts(pages):
    """Spread every address's rule over all addresses that links join, allowed before blocked."""
    def spot(url):
        parts = urlsplit(url)
        return parts.netloc, parts.path.rstrip("/"), parts.query

    links = [(url, urljoin(url, to)) for _, url, targets in pages for to in targets]
    group = {spot(u): {spot(u)} for u in [p[1] for p in pages] + [x for pair in links for x in pair]}
    for a, b in links:
        a, b = group[spot(a)], group[spot(b)]
        if a is not b:
            a |= b
            for x in b:
                group[x] = a
    ruled = {}
    for url in {x for pair in links for x in pair}:
        ruled.setdefault(spot(url), set()).add(rule_of(url))
    out = {}
    for key, url, _ in pages:
        carried = {v for x in group[spot(url)] for v in ruled.get(x, ())}
        out[key] = rule_of(url) or ("allow" if "allow" in carried else "block" if "block" in carried else "allow")
    return out


@pytest.mark.parametrize("hosts", [["a.info", "b.info", "spam.net", "example.com"], ["a.info", "b.info", "spam.net", "x.org", "www.example.net"]])
def test_random_pages_agree_with_plain_search(spark, hosts):
    dice = random.Random(len(hosts))

    def address():
        return f"http://{dice.choice(hosts)}/{dice.choice(['en', 'de', 'fr'])}/{dice.randrange(12)}" + dice.choice(["", "", "?id=1", "?id=2"])

    pages = []
    for key in range(150):
        targets = [dice.choice([address(), f"/de/{dice.randrange(12)}", f"../fr/{dice.randrange(12)}"]) for _ in range(dice.choice([0, 0, 0, 1, 2]))]
        pages.append((key, address(), targets))
    rows = [(k, u, "<p>" + "".join(tag(t) for tag, t in zip((canonical, refresh), targets)), "own", 1) for k, u, targets in pages]
    assert judge(spark, rows) == plain_verdicts(pages)


def test_pages_without_links_have_no_aliases(spark):
    rows = [(1, "http://spam.net/", "<p>"), (2, "http://a.info/", None), (3, "http://b.info/", '<link rel="canonical">'), (4, None, canonical("http://spam.net/"))]
    assert judge(spark, [(*r, "own", 1) for r in rows]) == {1: "block", 2: "allow", 3: "allow", 4: "allow"}
    assert judge(spark, []) == {}


@pytest.mark.parametrize(("html", "verdict"), [
    (canonical("http://a.info/x/page") + refresh("http://spam.net/"), "block"), (canonical("http://example.com/en/./../de/1"), "block"), (refresh("//spam.net/b"), "block"), (canonical("other.html"), "block"),
    (canonical("?id=7&amp;k=1"), "block"), (canonical("#top"), "allow"), (canonical("mailto:x@spam.net"), "allow"), (canonical("?id=8"), "allow"),
])
def test_ways_to_name_an_address(spark, html, verdict):
    blocked = [(2, "http://a.info/x/other.html", refresh("http://spam.net/1")), (3, "http://a.info/x/page?id=7&k=1", refresh("http://spam.net/2"))]
    rows = [(*r, "own", 1) for r in [(1, "http://a.info/x/page", html), *blocked, *blocked]]
    assert judge(spark, rows)[1] == verdict
