"""Per-item and per-user activity profiles and per-category item rankings.

Profiles use one distinct aggregate each (distinct users per item, distinct
items per user), which Spark plans as two partial-aggregation stages keyed by
(group, value) and then by group, so a hot item or crawler account never
holds its raw rows in one task. Active days are counted from distinct
(user, date) pairs and joined on user, rather than a second distinct
aggregate, which would make Spark duplicate every row with ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.schema import STEPS
from basketlens.functions.sqltext import utc_date_sql
from basketlens.operators.retention import active_day_counts


def _action_counts(steps=STEPS):
    per_step = [F.count_if(F.col("action") == F.lit(s)).alias(f"{s}_count") for s in steps]
    known = F.coalesce(F.col("action").isin(*steps), F.lit(False))
    return [*per_step, F.count_if(~known).alias("other_count")]


def item_activity_summary(events: DataFrame, steps=STEPS) -> DataFrame:
    """Per non-NULL item: counts of each step and of other actions, distinct users, first/last time."""
    return events.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        *_action_counts(steps),
        F.count_distinct("user_id").alias("user_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


ITEM_ACTIVITY_SUMMARY_SQL = """
SELECT item_id,
       count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'collect') AS collect_count,
       count(*) FILTER (WHERE action = 'cart') AS cart_count,
       count(*) FILTER (WHERE action = 'buy') AS buy_count,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('click', 'collect', 'cart', 'buy'))
         AS other_count,
       count(DISTINCT user_id) AS user_count,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM user_behavior WHERE item_id IS NOT NULL GROUP BY item_id
"""


def user_activity_summary(events: DataFrame, tz: str = "UTC", steps=STEPS) -> DataFrame:
    """Per non-NULL user: action counts, distinct items, active days in ``tz``, first/last time.

    Active days come from distinct (user, date) pairs, joined on user; both sides
    are aggregates keyed by user, so the join adds no exchange of raw rows.
    """
    users = events.where(F.col("user_id").isNotNull())
    base = users.groupBy("user_id").agg(
        *_action_counts(steps),
        F.count_distinct("item_id").alias("item_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return base.join(active_day_counts(users, tz), "user_id", "left").select(
        "user_id",
        *[f"{s}_count" for s in steps],
        "other_count",
        "item_count",
        F.coalesce(F.col("active_days"), F.lit(0).cast("long")).alias("active_days"),
        "first_ts",
        "last_ts",
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id,
       count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'collect') AS collect_count,
       count(*) FILTER (WHERE action = 'cart') AS cart_count,
       count(*) FILTER (WHERE action = 'buy') AS buy_count,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('click', 'collect', 'cart', 'buy'))
         AS other_count,
       count(DISTINCT item_id) AS item_count,
       count(DISTINCT {utc_date_sql()}) AS active_days,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM user_behavior WHERE user_id IS NOT NULL GROUP BY user_id
"""


def top_items_per_category(events: DataFrame, n: int = 5, action: str = "click") -> DataFrame:
    """For each category (NULL one group), the ``n`` most clicked items; ties by item_id."""
    per_item = (
        events.where((F.col("action") == F.lit(action)) & F.col("item_id").isNotNull())
        .groupBy("category", "item_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    order = Window.partitionBy("category").orderBy(F.desc("click_count"), F.asc("item_id"))
    return (
        per_item.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(n))
        .select("category", "rank", "item_id", "click_count")
    )


TOP_ITEMS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT category, item_id, count(*) AS click_count FROM user_behavior
  WHERE action = 'click' AND item_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category
           ORDER BY click_count DESC, item_id ASC) AS INTEGER) AS rank, item_id, click_count
  FROM c
)
SELECT * FROM r WHERE rank <= 5
"""
