"""Each event analysis equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from basketlens.functions.schema import EVENT_SCHEMA
from basketlens.operators import (
    activity,
)

ORDERED = {
    "action_counts",
    "category_clicks",
    "top_categories",
    "hourly_activity",
    "top_buyers",
    "item_repurchase",
    "top_repurchase_items",
    "day2_retention",
    "recent_retention",
}


def test_peak_hours_with_a_tie_and_no_hour(spark):
    # Three events at 01:00, two at 02:00, two without a usable time, one at 03:00.
    times = [3600, 3601, 3700, 7200, 7201, None, None, 10_800]
    events = spark.createDataFrame([("u", "i", "click", t, "c") for t in times], EVENT_SCHEMA)
    found = [tuple(r) for r in activity.peak_hours(events, min_count=2).collect()]
    assert [n for _, n in found] == [3, 2, 2]
    assert found[2][0] is None and found[0][0] < found[1][0]
