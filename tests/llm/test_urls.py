"""URL verdicts: rules against a plain reading of them, word splitting against all ways to cut a name."""

import re
from itertools import product
from math import log

import pytest
from pyspark.sql import functions as F

from tessera.llm.urls import RULES, judge_addresses, matching_rule, page_verdicts, segment


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path


def plain_rule(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_registered_query_follows_the_rules(spark, sf001):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_verdicts(spark, sf001).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        host, path = plain_parts(pages[r.page_id])
        rule, verdict = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score > 0 else "allow"))


def test_a_name_is_cut_where_its_words_are_most_probable():
    cost = {"the": 2.0, "there": 5.0, "re": 6.0, "rein": 7.0, "in": 3.0, "therein": 11.0, "a": 3.0}
    unknown = max(cost.values()) + log(10)
    for name in ("therein", "there", "inthere", "aintherezq", "zzthe", "q"):
        ways = []
        for cuts in product([0, 1], repeat=len(name) - 1):
            words = re.findall(r"\S+", "".join(c + " " * cut for c, cut in zip(name, (*cuts, 0))))
            ways.append((sum(cost.get(w, unknown + len(w) * log(10)) for w in words), words))
        best = segment(name, cost)
        assert "".join(best) == name
        assert sum(cost.get(w, unknown + len(w) * log(10)) for w in best) == pytest.approx(min(ways)[0])


def test_words_of_unwanted_sites_are_learned(spark):
    # Made-up addresses; "cheap" and "win" are never listed, but stand beside listed words.
    text = "<p>cheap garden tools and news from the town win a walk</p>"
    urls = [f"http://www.{name}.example.com/en/{i}" for i, name in enumerate(["garden-news", "towntools", "walk"] * 20 + ["cheap-pills", "casinowin"] * 3)]
    urls += ["http://wincheap.example.com/en/1", "http://gardentown.example.com/en/2"]
    pages = spark.createDataFrame([(i, u, text, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, score string")
    verdicts = {r.host: r.verdict for r in judge_addresses(pages, rules=()).collect()}
    blocked = {host for host, verdict in verdicts.items() if verdict == "block"}
    assert blocked == {"www.cheap-pills.example.com", "www.casinowin.example.com", "wincheap.example.com"}


def test_odd_addresses(spark):
    urls = [None, "", "no address", "://", "http://", "http://NET/", "HTTP://A.Example.NET/en/x?u=http://b.org/fr/#", "http://example.net?x=/en/", "x://org/fr/\n/é",
            "http://notorg/fr/", "http://" + "ab" * 20000 + ".org/FR/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)] * 2, "page_id long, url string, html string")
    got = judge_addresses(pages).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path) == plain_parts(urls[r.page_id])
        assert (r.rule, r.verdict) == ((plain_rule(r.host, r.path)) if r.rule else (None, "allow"))
    assert judge_addresses(pages.limit(0)).count() == 0
    longest = pages.select(matching_rule(F.lit("a.example.net"), F.lit("/en/1"))["rule"]).first()[0]
    assert longest == "example.net/en/"
