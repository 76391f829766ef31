"""Expose the event table and its derived relations to SQL by name.

The views are session-scoped and replaced on every call, so registering twice
in one session is fine. Each view is the lazy plan of its operator: SQL over a
view is optimised together with the operator's plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import activity, funnel, purchases, retention


def behavior_views(events: DataFrame, tz: str = "UTC") -> dict[str, DataFrame]:
    """The base view and its thirteen derived relations, by view name."""
    return {
        "user_behavior_view": events,
        "action_count_view": activity.action_counts(events),
        "category_click_view": activity.category_clicks(events),
        "hourly_behavior_view": activity.hourly_activity(events, tz),
        "top3_buy_user_view": purchases.top_buyers(events, 3),
        "user_item_behavior_path": funnel.behavior_path(events),
        "valid_funnel_behavior": funnel.funnel_flags(events),
        "funnel_user_count_view": funnel.funnel_user_counts(events),
        "funnel_conversion_view": funnel.funnel_conversion(events),
        "item_user_buy_count_view": purchases.item_user_buy_counts(events),
        "item_repurchase_view": purchases.item_repurchase(events),
        "user_daily_active_view": retention.daily_active_users(events, tz),
        "user_prev_active_view": retention.previous_active_date(events, tz),
        "user_retention_view": retention.day2_retention(events, tz).withColumnRenamed(
            "active_date", "current_date"
        ),
    }


def register_behavior_views(events: DataFrame, prefix: str = "", tz: str = "UTC") -> DataFrame:
    """Register the fourteen views (names prefixed by ``prefix``); return their row counts.

    The returned DataFrame has one row per view: ``view_name`` and ``row_count``,
    each count computed by selecting from the registered view.
    """
    spark = events.sparkSession
    counts = []
    for name, df in behavior_views(events, tz).items():
        full = f"{prefix}{name}"
        df.createOrReplaceTempView(full)
        counts.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(full).alias("view_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)
