"""The behaviour reports without crawlers and dirty rows, beside the figures that these had distorted."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.activity import purchase_conversion
from basketlens.operators.quality import clean_events, item_categories, repaired_events
from basketlens.operators.shopping import burst_accounts, crowded_users
from basketlens.plans.jobs import behavior_report_run, behavior_reports
from basketlens.sources.reports import read_report

# Compared analyses: the report that holds each one, and its grouping column.
COMPARED = {
    "category_clicks": ("sql_basic_category_click", "category"),
    "hourly_activity": ("sql_basic_hourly_behavior", "hour"),
    "funnel_conversion": ("sql_advanced_funnel", None),
    "day2_retention": ("sql_advanced_retention", "current_date"),
}


def _figures(report: DataFrame, section: str, key: str | None, side: str) -> DataFrame:
    """One row per figure of a report, with its value in column ``side``."""
    values = [
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in report.columns if c != key
    ]
    group = F.col(key) if key else F.lit(None)
    return report.select(
        F.lit(section).alias("section"), group.cast("string").alias("key"), F.explode(F.array(*values)).alias("f")
    ).select("section", "key", "f.metric", F.col("f.value").alias(side))


def _kept(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back, so that Spark knows their size when it plans a join."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def crawler_free_report_run(events: DataFrame, out_dir: str, tz: str = "UTC") -> DataFrame:
    """Write the seven reports from repaired events without crawlers; compare their figures with the raw ones.

    Crawlers are the accounts that ``burst_accounts`` finds in the events as they
    came. They are stored in ``out_dir/crawlers`` and the events used in
    ``out_dir/clean_events``. Returns section, key, metric, ``raw_value`` and
    ``clean_value``; a figure that only one side has is NULL on the other. Clean
    values are read from the written reports.

    Crawlers are few, so once they are known their events are left out while the
    table is read. No item then has most of its events from one account, and the others
    are moved once, by item, to be told from their copies and get their category.
    """
    spark = events.sparkSession
    crowded = _kept(crowded_users(events), posixpath.join(out_dir, "crowded_users"))
    suspects = events.join(crowded, F.xxhash64("user_id") == F.col("user_hash"), "left_semi")
    crawlers = _kept(burst_accounts(suspects), posixpath.join(out_dir, "crawlers"))
    repaired = repaired_events(events)
    people = repaired.join(crawlers, "user_id", "left_anti").repartition("repaired_item_id")
    # One short row per item: looked up by hash, so the events needn't be sorted by item.
    categories = item_categories(repaired).hint("shuffle_hash")
    clean = _kept(clean_events(people, categories=categories), posixpath.join(out_dir, "clean_events"))
    behavior_report_run(clean, out_dir, tz)
    raw = behavior_reports(events, tz)
    sides = [
        _figures(purchase_conversion(events), "purchase_conversion", None, "raw_value"),
        _figures(purchase_conversion(clean), "purchase_conversion", None, "clean_value"),
    ]
    for section, (name, key) in COMPARED.items():
        written = read_report(spark, posixpath.join(out_dir, name), raw[name].schema)
        sides += [_figures(raw[name], section, key, "raw_value"), _figures(written, section, key, "clean_value")]
    # Grouping, unlike a join, lets NULL keys meet.
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    return both.groupBy("section", "key", "metric").agg(
        F.max("raw_value").alias("raw_value"), F.max("clean_value").alias("clean_value")
    )
