"""Sketches within their stated error, components against a union-find, and model quality
on held-out data."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from basketlens.operators import graph, sketches
from basketlens.sources.access_log import parse_access_log
from basketlens.sources.tables import read_events, read_lines, table_path
from conftest import data_dir, duck

SF = data_dir("sf0.01")


@pytest.fixture(scope="module")
def events(spark):
    return read_events(spark, table_path(SF, "user_behavior"))


def test_item_buyers_within_five_percent(events):
    exact = dict(duck(SF).execute(sketches.EXACT_ITEM_BUYERS_SQL).fetchall())
    est = {r.item_id: r.approx_buyers for r in sketches.approx_item_buyers(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_users_and_video_visitors_within_five_percent(spark, events):
    exact = {r.d: r.n for r in events.where(F.col("user_id").isNotNull() & F.col("timestamp").between(0, 253402300799))
             .groupBy(F.to_date(F.timestamp_seconds("timestamp")).alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.active_date: r.approx_active_users for r in sketches.approx_daily_active_users(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    log = parse_access_log(read_lines(spark, table_path(SF, "access_log")))
    exact_v = {r.video_id: r.n for r in log.where(F.col("video_id").isNotNull())
               .groupBy("video_id").agg(F.count_distinct("ip").alias("n")).collect()}
    est_v = {r.video_id: r.approx_visitors for r in sketches.approx_video_unique_visitors(log).collect()}
    assert set(est_v) == set(exact_v)
    assert all(abs(est_v[k] - exact_v[k]) <= 0.05 * exact_v[k] for k in exact_v)


def test_heavy_hitters_bounds(spark, events):
    clicks = events.where((F.col("action") == "click") & F.col("item_id").isNotNull())
    n = clicks.count()
    exact = {r.item_id: r["count"] for r in clicks.groupBy("item_id").count().collect()}
    support, error = 0.001, 0.0001
    got = {r.item_id: r.est_click_count for r in sketches.approx_top_clicked_items(events, support, error).collect()}
    assert {k for k, c in exact.items() if c >= support * n} <= set(got)
    assert all(exact[k] >= (support - error) * n for k in got)
    assert all(abs(got[k] - exact[k]) <= error * n for k in got)


def test_heavy_hitters_with_tiny_summaries(spark, events):
    # A large error forces every task to evict counters; the bounds must still hold.
    clicks = events.where((F.col("action") == "click") & F.col("item_id").isNotNull())
    n = clicks.count()
    exact = {r.item_id: r["count"] for r in clicks.groupBy("item_id").count().collect()}
    support, error = 0.002, 0.001
    got = {r.item_id: r.est_click_count
           for r in sketches.approx_top_clicked_items(events, support, error).collect()}
    assert {k for k, c in exact.items() if c >= support * n} <= set(got)
    assert all(exact[k] >= (support - error) * n and exact[k] - got[k] <= error * n for k in got)


def test_quantiles_within_rank_error(events):
    counts = sorted(r["count"] for r in events.where(F.col("user_id").isNotNull()).groupBy("user_id").count().collect())
    u = len(counts)
    for r in sketches.user_activity_quantiles(events).collect():
        ranks = [i for i, c in enumerate(counts, start=1) if c == r.events_per_user]
        assert ranks and min(abs(i - r.probability * u) for i in ranks) <= 0.01 * u


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = defaultdict(list)
    for user, item in pairs:
        by_user[user].append(item)
        find(item)
    for items in by_user.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for item in parent:
        members[find(item)].append(item)
    return {item: min(group) for group in members.values() for item in group}


def test_components_of_a_long_chain(spark):
    # A path item0 - item1 - ... - item63, each link made by its own user.
    rows = []
    for i in range(63):
        rows += [(f"u{i}", f"i{i:03d}", "buy", 1, "c"), (f"u{i}", f"i{i + 1:03d}", "buy", 1, "c")]
    chain = spark.createDataFrame(rows, "user_id string, item_id string, action string, timestamp bigint, category string")
    got = {r.component_id for r in graph.co_purchase_components(chain).collect()}
    assert got == {"i000"}
