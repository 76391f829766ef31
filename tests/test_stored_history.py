from __future__ import annotations

import posixpath

import duckdb
import pytest

from basketlens.functions.schema import EVENT_SCHEMA
from basketlens.plans import crawlers

DAY = 86400


def history_rows():
    return [
        ("gone", "i1", "click", 10, "c"), ("gone", "i1", "click", 10, "c"), ("ann", "i1", "buy", 20, None),
        ("ann", "i1", "buy", 20, None), ("gone", "i2", "buy", DAY, "c"), ("ann", "i2", "click", 2 * DAY, "c"),
        ("gone", "i2", "click", 2 * DAY, "c"), ("ann", "i3", "click", 3 * DAY, "c"), ("Gone", "i3", "click", 3 * DAY, "c"),
        (None, "i3", "click", 3 * DAY, "c"), ("gone", "i3", "click", None, "c"), ("ben", "i4", "click", 9 * DAY, "c"),
    ]


def test_categories_also_count_the_events_of_crawlers(spark, scratch_dir):
    # A crawler made up for the test gives the item another category than the one shopper does.
    rows = [("bot", "i1", "click", t, "shoes") for t in range(10)] + [("ann", "i1?from=ad", "click", 50, "hats")] * 2
    crawlers.crawler_free_report_run(spark.createDataFrame(rows, EVENT_SCHEMA), scratch_dir)
    left = spark.read.parquet(posixpath.join(scratch_dir, "clean_events"))
    assert [tuple(r) for r in left.collect()] == [("ann", "i1", "click", 50, "shoes")]


def test_reports_without_events(spark, scratch_dir):
    found = crawlers.crawler_free_report_run(spark.createDataFrame([], EVENT_SCHEMA), scratch_dir)
    assert {r.section for r in found.collect()} <= {"purchase_conversion", "funnel_conversion"}
