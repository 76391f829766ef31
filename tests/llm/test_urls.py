from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from basketlens.llm.urls import bloom_filter, judge_urls, keys_of, places

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("net", "", "allow"), ("a.net", "/es/x", "allow"), ("org", "/pa", "block"), ("org", "/pa", "allow"), (None, "/", "block"), ("x", None, "block"),
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h) + len(p), len(h), verdict, h + p)
        for h, p, verdict in RULES
        if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def urls():
    rng = random.Random(2)
    odd = [None, "", "no scheme", "://", "http://", "http://com", "HTTP://WWW.Example.COM/en/A?x=/en/", "http://example.com?q=://b.net/es/", "http://É.Com/", "http://notexample.com/en/", "http://a.net/es/xy#/", "http://org/pa", "ftp://q.org/path/to//x", "http://a.com:80/en/", "http://..com/\n/x"]
    made = ["http://" + ".".join(rng.choices(["www", "example", "a", "m"], k=rng.randint(0, 3)) + [rng.choice(["com", "net", "org", "x"])]) + rng.choice(["", "/", "/en/1", "/es/x/2", "/es", "/pa?z"]) for _ in range(300)]
    return odd + made + made[:20]


def test_matches_test_of_every_rule(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "html") for i, u in enumerate(urls())], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls())}
    # A filter of one block lets nearly everything through; the exact join still decides.
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, blocks=1).collect()} == found


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/"), (None, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, rules).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_filter_holds_all_keys_and_few_others(spark):
    table = bloom_filter(spark.range(5000).selectExpr("concat('key ', id)"), 1024)
    held = lambda key: all(int(table[places(key, 1024)[0]][w]) >> b & 1 for w, b in places(key, 1024)[1])
    assert all(held(f"key {i}") for i in range(5000))
    assert sum(held(f"other {i}") for i in range(5000)) < 100


def test_endless_urls_have_few_keys():
    assert len(keys_of("a." * 100_000 + "com", "/x" * 100_000, 11, 4)) == 5 * 3
    assert keys_of("www.example.com", "/en/a/b", 11, 4) == [f"{h} {f}" for h in ("com", "example.com") for f in ("", "/", "/en/")]


def test_urls_without_rules_spread_over_tasks(spark):
    """With no broadcast, urls that fit no rule must not meet in one partition."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.range(4000).selectExpr("id AS page_id", "concat('http://host', id, '.xyz/') AS url")
    old = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        sizes = judge_urls(pages, rules).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) < 1000
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
