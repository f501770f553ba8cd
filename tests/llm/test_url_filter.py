"""URL rules against plain string work, and the learned verdict on URLs made up for these tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlog.llm import url_filter

URLS = ["http://a.Example.COM/en/1?x=1&y=2#top", "https://www.example.com/en/", "https://WWW.example.com/de",
        "http://b.example.net/fr/a/b", "http://net/es/", "http://internet/es/", "http://x.org", "x.org/a",
        "//net/es/", "a://b://net/es/", "http://example.com?en/", "http://example.com#/en/", "", None,
        "http://É.example.net/es/é", "http://m.www.example.com/en/\n2", "http://example.com" + "/en" * 5000]


def plain_verdict(url):
    """(host, path, rule, its verdict) by splitting the text."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_equal_plain_string_work(spark):
    df = spark.createDataFrame(enumerate(URLS), "id int, url string") \
        .withColumns({"rule": F.lit(1), "suffix": F.lit("kept"), "features": F.lit(2)})
    rows = url_filter.judge_urls(df).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        host, path, rule, verdict = plain_verdict(URLS[r["id"]])
        assert (r["host"], r["path"], r["rule"], r["suffix"]) == (host, path, rule, "kept")
        assert r["verdict"] == (verdict or ("block" if r["score"] >= 0.5 else "allow"))


def test_entropy_and_counts(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string")
    for r in url_filter.lexical_features(df).collect():
        url = r["url"] or ""
        shares = [n / len(url) for n in Counter(url).values()]
        assert r["entropy"] == pytest.approx(-sum(p * math.log(p) for p in shares), abs=1e-9)
        assert r["digit_ratio"] * max(len(url), 1) == pytest.approx(sum(c in "0123456789" for c in url))
    first = url_filter.lexical_features(df.limit(1)).first()
    assert (first["path_depth"], first["parameters"], first["host_labels"]) == (2, 2, 3)


def test_trees_judge_unseen_hosts(spark):
    r = random.Random(3)

    def url(bad):
        name = "".join(r.choice("abcdefghij") for _ in range(8))
        path = "".join(r.choice("0123456789" if bad else "klmnopqrs") for _ in range(20))
        return f"http://{name}.test/{path}" + "?a=1&b=2&c=3" * bad

    rows = [(url(i % 3 == 0), i % 3 == 0) for i in range(900)]
    model = url_filter.learn_urls(spark.createDataFrame(rows[:600] + [(None, True), ("x", None)],
                                                        "url string, blocked boolean"))
    judged = url_filter.judge_urls(spark.createDataFrame(rows[600:], "url string, bad boolean"), (), model)
    assert judged.where((F.col("verdict") == "block") != F.col("bad")).count() <= 6


@pytest.mark.parametrize("urls", [[], ["http://x.org/a", None]])
def test_without_labelled_urls_all_others_are_allowed(spark, urls):
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [r["verdict"] for r in rows] == ["allow"] * len(urls)


def test_examples_of_one_kind(spark):
    df = spark.createDataFrame([("http://a.com/x",), ("http://b.com/y",), ("http://c.org/",)], "url string")
    assert {r["verdict"] for r in url_filter.judge_urls(df).collect()} == {"allow"}
