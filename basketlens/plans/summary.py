"""Headline figures of all analyses as one long table.

One row per figure: ``section`` (the analysis), ``position`` (the row's rank in
that analysis's order), ``key`` (its grouping value as text), ``metric`` (the
column) and ``value`` (as DOUBLE). Every source is an aggregate bounded by
its group count or a top-k limit, so ranking them needs no large sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.rates import pct
from basketlens.functions.timecols import local_hour
from basketlens.operators import funnel, purchases, retention


def _figures(df: DataFrame, section: str, key: Column | None, metrics, order: list[Column]) -> DataFrame:
    if order:
        ranked = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = df.withColumn("position", F.lit(1))
    key_col = key.cast("string") if key is not None else F.lit(None).cast("string")
    staged = ranked.select(
        F.col("position").cast("int").alias("position"),
        key_col.alias("key"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return staged.unpivot(["position", "key"], list(metrics), "metric", "value").select(
        F.lit(section).alias("section"), "position", "key", "metric", "value"
    )


def summary_table(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """All headline figures: conversion, category clicks, hours, top buyers, funnel,
    top 10 repurchase items and the 10 most recent retention dates.

    The first three come from one count of events by action, category and hour.
    None of them filters that count, so Spark makes it once and uses it again.
    """
    volume = events.groupBy("action", "category", local_hour(F.col("timestamp"), tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    count_of = lambda action: F.coalesce(F.sum(F.when(F.col("action") == action, F.col("n"))), F.lit(0))
    conversion = volume.agg(pct(count_of("buy"), count_of("click")).alias("purchase_conversion_rate"))
    clicks = volume.groupBy("category").agg(count_of("click").alias("click_count")).where(F.col("click_count") > 0)
    hours = volume.groupBy("hour").agg(F.sum("n").alias("total_behavior_count"))
    retention_order = [F.desc_nulls_last("active_date")]
    parts = [
        _figures(conversion, "purchase_conversion", None,
                 ["purchase_conversion_rate"], []),
        _figures(clicks, "category_clicks", F.col("category"),
                 ["click_count"], [F.desc("click_count"), F.asc_nulls_last("category")]),
        _figures(hours, "hourly_activity", F.col("hour"),
                 ["total_behavior_count"], [F.asc_nulls_first("hour")]),
        _figures(purchases.top_buyers(events, 3), "top_buyers", F.col("user_id"),
                 ["buy_count"], [F.desc("buy_count"), F.asc_nulls_last("user_id")]),
        _figures(funnel.funnel_conversion(events), "funnel_conversion", None,
                 ["click_to_collect", "collect_to_cart", "cart_to_buy", "overall_conversion"], []),
        _figures(purchases.top_repurchase_items(events, 10), "top_repurchase_items", F.col("item_id"),
                 ["total_buy_user", "repurchase_user", "repurchase_rate"],
                 [F.desc_nulls_last("repurchase_rate"), F.asc_nulls_last("item_id")]),
        _figures(retention.recent_retention(events, 10, tz), "recent_retention",
                 F.date_format("active_date", "yyyy-MM-dd"),
                 ["current_active_user", "retained_user", "day2_retention_rate"], retention_order),
    ]
    return reduce(DataFrame.unionByName, parts)
