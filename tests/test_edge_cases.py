"""Hand-checked results on a small event table with the awkward cases in one place.

Rows (made up for the test): a complete funnel with a next-day repurchase
(u1); a collect without a click and a gap day (u2); a double click that shifts
later steps and activity on both sides of midnight (u3); two events in the
same second (u4); a NULL timestamp and category (u5); a NULL user whose item
has no non-NULL buyer; an unknown action in first position (u6); and another
collect without a click (u7).
"""

from __future__ import annotations

import datetime as dt

import pytest
from basketlens.functions.schema import EVENT_SCHEMA
from basketlens.operators import activity, retention

ROWS = [
    ("u1", "i1", "click", 1698796800, "图书"),
    ("u1", "i1", "collect", 1698796860, "图书"),
    ("u1", "i1", "cart", 1698796920, "图书"),
    ("u1", "i1", "buy", 1698796980, "图书"),
    ("u1", "i1", "buy", 1698912000, "图书"),
    ("u2", "i1", "cart", 1698825600, "图书"),
    ("u2", "i1", "collect", 1698825660, "图书"),
    ("u2", "i1", "buy", 1698969600, "图书"),
    ("u3", "i2", "click", 1698883199, "toys"),
    ("u3", "i2", "click", 1698883200, "toys"),
    ("u3", "i2", "collect", 1698883260, "toys"),
    ("u3", "i2", "cart", 1698883320, "toys"),
    ("u3", "i2", "buy", 1698883380, "toys"),
    ("u4", "i2", "click", 1699041600, "toys"),
    ("u4", "i2", "collect", 1699041600, "toys"),
    ("u5", "i3", "click", None, None),
    (None, "i3", "buy", 1699041600, "garden"),
    ("u6", "i1", "share", 1698912000, "图书"),
    ("u6", "i1", "click", 1698912060, "图书"),
    ("u7", "i2", "cart", 1699041600, "toys"),
    ("u7", "i2", "collect", 1699041660, "toys"),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, EVENT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_action_counts(events):
    assert rows(activity.action_counts(events)) == [
        ("click", 6), ("buy", 5), ("collect", 5), ("cart", 4), ("share", 1)]


def test_purchase_conversion(events):
    assert rows(activity.purchase_conversion(events)) == [(83.33,)]


def test_category_clicks(events):
    assert rows(activity.category_clicks(events)) == [("toys", 3), ("图书", 2), (None, 1)]


def test_hourly_activity(events):
    assert rows(activity.hourly_activity(events)) == [
        (None, 1), ("00", 9), ("08", 5), ("20", 5), ("23", 1)]


def test_day2_retention(events):
    d = dt.date
    assert rows(retention.day2_retention(events)) == [
        (None, 1, 0, 0.0),
        (d(2023, 11, 1), 3, 0, 0.0),
        (d(2023, 11, 2), 3, 2, 66.67),
        (d(2023, 11, 3), 3, 0, 0.0),
    ]


def test_other_time_zone(events):
    hours = dict(rows(activity.hourly_activity(events, tz="Asia/Shanghai")))
    # 1698883199 is 2023-11-02 07:59:59 in Shanghai.
    assert hours["07"] == 1
    dates = {r.active_date for r in retention.daily_active_users(events, tz="Asia/Shanghai").collect()}
    assert dt.date(2023, 11, 4) in dates


def test_session_time_zone_has_no_effect(spark, events):
    before = rows(activity.hourly_activity(events))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows(activity.hourly_activity(events)) == before
        assert rows(retention.day2_retention(events)) == rows(retention.day2_retention(events, "UTC"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_no_buys_and_no_clicks(spark):
    only_clicks = spark.createDataFrame([("u1", "i1", "click", 1, "c")], EVENT_SCHEMA)
    assert rows(activity.purchase_conversion(only_clicks)) == [(0.0,)]
    assert rows(activity.conversion_cross_join(only_clicks)) == []
    assert rows(activity.conversion_scalar_subquery(only_clicks)) == [(None,)]
    only_buys = spark.createDataFrame([("u1", "i1", "buy", 1, "c")], EVENT_SCHEMA)
    assert rows(activity.purchase_conversion(only_buys)) == [(None,)]
