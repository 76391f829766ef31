"""Action totals, purchase conversion, category popularity and hourly activity.

All of these are single-pass aggregations: Spark combines counts map-side
before the shuffle, so a hot key (one crawler account, one category, one
hour) costs one partial row per task instead of moving its raw rows.
Actions and categories are compared exactly: case, spaces and the empty
string all make their own groups, and NULL forms one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.rates import pct
from basketlens.functions.sqltext import pct_sql, utc_date_sql, utc_hour_sql
from basketlens.functions.timecols import local_date, local_hour


def action_counts(events: DataFrame) -> DataFrame:
    """Events per action value, largest first; ties by action, NULL last."""
    return (
        events.groupBy("action")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.desc("total_count"), F.asc_nulls_last("action"))
    )


ACTION_COUNTS_SQL = """
SELECT action, count(*) AS total_count
FROM user_behavior
GROUP BY action
ORDER BY total_count DESC, action ASC NULLS LAST
"""


def _click_buy_totals(events: DataFrame, from_action: str, to_action: str) -> DataFrame:
    return events.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("action") == F.lit(from_action)).alias("clicks"),
        F.count_if(F.col("action") == F.lit(to_action)).alias("buys"),
    )


def purchase_conversion(
    events: DataFrame, from_action: str = "click", to_action: str = "buy"
) -> DataFrame:
    """One row: buy events over click events in percent (events, not users).

    0.0 with clicks but no buys, NULL with no clicks (also on empty input).
    Both totals come from one scan and one global aggregate; no join.
    """
    totals = _click_buy_totals(events, from_action, to_action)
    return totals.select(pct(F.col("buys"), F.col("clicks")).alias("purchase_conversion_rate"))


PURCHASE_CONVERSION_SQL = f"""
SELECT {pct_sql("count(*) FILTER (WHERE action = 'buy')", "count(*) FILTER (WHERE action = 'click')")}
       AS purchase_conversion_rate
FROM user_behavior
"""


def conversion_cross_join(
    events: DataFrame, from_action: str = "click", to_action: str = "buy"
) -> DataFrame:
    """Conversion as a pairing of the buy total with the click total.

    Pairing two one-row totals gives no row when either total is missing, so the
    result is empty unless both actions occur. Computed from one aggregate, then
    filtered, which gives the same rows as the pairing without a join.
    """
    totals = _click_buy_totals(events, from_action, to_action)
    return totals.where((F.col("clicks") > 0) & (F.col("buys") > 0)).select(
        pct(F.col("buys"), F.col("clicks")).alias("purchase_conversion_rate")
    )


CONVERSION_CROSS_JOIN_SQL = f"""
WITH counts AS (SELECT action, count(*) AS total_count FROM user_behavior GROUP BY action)
SELECT {pct_sql("b.total_count", "c.total_count")} AS purchase_conversion_rate
FROM (SELECT total_count FROM counts WHERE action = 'buy') b
CROSS JOIN (SELECT total_count FROM counts WHERE action = 'click') c
"""


def conversion_scalar_subquery(
    events: DataFrame, from_action: str = "click", to_action: str = "buy"
) -> DataFrame:
    """Conversion with both totals looked up as values.

    A missing total is unknown, so no buys or no clicks gives NULL; empty input
    gives no row at all.
    """
    totals = _click_buy_totals(events, from_action, to_action)
    rate = F.when((F.col("clicks") > 0) & (F.col("buys") > 0), pct(F.col("buys"), F.col("clicks")))
    return totals.where(F.col("rows") > 0).select(rate.alias("purchase_conversion_rate"))


CONVERSION_SCALAR_SUBQUERY_SQL = f"""
WITH counts AS (SELECT action, count(*) AS total_count FROM user_behavior GROUP BY action)
SELECT {pct_sql("(SELECT total_count FROM counts WHERE action = 'buy')",
                "(SELECT total_count FROM counts WHERE action = 'click')")} AS purchase_conversion_rate
FROM (SELECT 1 FROM counts LIMIT 1)
"""


def category_clicks(events: DataFrame, action: str = "click") -> DataFrame:
    """Click events per category, most clicked first; ties by category, NULL last."""
    return (
        events.where(F.col("action") == F.lit(action))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .orderBy(F.desc("click_count"), F.asc_nulls_last("category"))
    )


CATEGORY_CLICKS_SQL = """
SELECT category, count(*) AS click_count
FROM user_behavior WHERE action = 'click'
GROUP BY category
ORDER BY click_count DESC, category ASC NULLS LAST
"""


def top_categories(events: DataFrame, n: int = 3, action: str = "click") -> DataFrame:
    """The ``n`` most clicked categories (a top-k sort, planned as TakeOrderedAndProject)."""
    return category_clicks(events, action).limit(n)


TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS click_count
FROM user_behavior WHERE action = 'click'
GROUP BY category
ORDER BY click_count DESC, category ASC NULLS LAST
LIMIT 3
"""


def hourly_activity(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """All events per hour of day in ``tz``, pooled over dates; NULL hour first."""
    return (
        events.groupBy(local_hour(F.col("timestamp"), tz).alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_behavior_count"))
        .orderBy(F.asc_nulls_first("hour"))
    )


HOURLY_ACTIVITY_SQL = f"""
SELECT {utc_hour_sql()} AS hour, count(*) AS total_behavior_count
FROM user_behavior
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
"""


def peak_hours(events: DataFrame, min_count: int = 8000, tz: str = "UTC") -> DataFrame:
    """Hours whose event count reaches ``min_count``, busiest first; ties by hour, NULL last."""
    return (
        hourly_activity(events, tz)
        .where(F.col("total_behavior_count") >= F.lit(min_count))
        .orderBy(F.desc("total_behavior_count"), F.asc_nulls_last("hour"))
    )


PEAK_HOURS_SQL = f"""
SELECT {utc_hour_sql()} AS hour, count(*) AS total_behavior_count
FROM user_behavior
GROUP BY 1
HAVING count(*) >= 8000
ORDER BY 2 DESC, 1 ASC NULLS LAST
"""


def busiest_hours(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """The hour or hours whose event count equals the maximum; every tie is kept.

    The maximum is a scalar subquery over the (at most 25-row) hourly table.
    """
    hourly = hourly_activity(events, tz)
    top = hourly.agg(F.max("total_behavior_count")).scalar()
    return hourly.where(F.col("total_behavior_count") == top).orderBy(F.asc_nulls_first("hour"))


BUSIEST_HOURS_SQL = f"""
WITH h AS (
  SELECT {utc_hour_sql()} AS hour, count(*) AS total_behavior_count
  FROM user_behavior GROUP BY 1
)
SELECT hour, total_behavior_count FROM h
WHERE total_behavior_count = (SELECT max(total_behavior_count) FROM h)
ORDER BY hour ASC NULLS FIRST
"""


def hourly_activity_by_action(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events per (hour of day, action); summing over actions gives hourly_activity."""
    return (
        events.groupBy(local_hour(F.col("timestamp"), tz).alias("hour"), F.col("action"))
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.asc_nulls_first("hour"), F.asc_nulls_last("action"))
    )


HOURLY_ACTIVITY_BY_ACTION_SQL = f"""
SELECT {utc_hour_sql()} AS hour, action, count(*) AS total_count
FROM user_behavior
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS LAST
"""


def daily_action_counts(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events per (calendar date in ``tz``, action); summing over dates gives action_counts."""
    return (
        events.groupBy(local_date(F.col("timestamp"), tz).alias("active_date"), F.col("action"))
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.asc_nulls_first("active_date"), F.asc_nulls_last("action"))
    )


DAILY_ACTION_COUNTS_SQL = f"""
SELECT {utc_date_sql()} AS active_date, action, count(*) AS total_count
FROM user_behavior
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS LAST
"""


def _conversion_by(events: DataFrame, key, name: str, from_action: str, to_action: str) -> DataFrame:
    return (
        events.groupBy(key.alias(name))
        .agg(
            F.count_if(F.col("action") == F.lit(from_action)).alias("click_count"),
            F.count_if(F.col("action") == F.lit(to_action)).alias("buy_count"),
        )
        .withColumn("purchase_conversion_rate", pct(F.col("buy_count"), F.col("click_count")))
    )


def daily_purchase_conversion(
    events: DataFrame, tz: str = "UTC", from_action: str = "click", to_action: str = "buy"
) -> DataFrame:
    """Per date (NULL included): click events, buy events and their percentage."""
    return _conversion_by(
        events, local_date(F.col("timestamp"), tz), "active_date", from_action, to_action
    ).orderBy(F.asc_nulls_first("active_date"))


DAILY_PURCHASE_CONVERSION_SQL = f"""
SELECT {utc_date_sql()} AS active_date,
       count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'buy') AS buy_count,
       {pct_sql("count(*) FILTER (WHERE action = 'buy')", "count(*) FILTER (WHERE action = 'click')")}
         AS purchase_conversion_rate
FROM user_behavior
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
"""


def category_purchase_conversion(
    events: DataFrame, from_action: str = "click", to_action: str = "buy"
) -> DataFrame:
    """Per category value (NULL included): click events, buy events and their percentage."""
    return _conversion_by(events, F.col("category"), "category", from_action, to_action).orderBy(
        F.desc("click_count"), F.asc_nulls_last("category")
    )


CATEGORY_PURCHASE_CONVERSION_SQL = f"""
SELECT category,
       count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'buy') AS buy_count,
       {pct_sql("count(*) FILTER (WHERE action = 'buy')", "count(*) FILTER (WHERE action = 'click')")}
         AS purchase_conversion_rate
FROM user_behavior
GROUP BY category
ORDER BY click_count DESC, category ASC NULLS LAST
"""


def hourly_purchase_conversion(
    events: DataFrame, tz: str = "UTC", from_action: str = "click", to_action: str = "buy"
) -> DataFrame:
    """Per hour of day in ``tz`` (NULL hour included): click events, buy events and their
    percentage, showing when in the day browsing turns into buying."""
    return _conversion_by(
        events, local_hour(F.col("timestamp"), tz), "hour", from_action, to_action
    ).orderBy(F.asc_nulls_first("hour"))


HOURLY_PURCHASE_CONVERSION_SQL = f"""
SELECT {utc_hour_sql()} AS hour,
       count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'buy') AS buy_count,
       {pct_sql("count(*) FILTER (WHERE action = 'buy')", "count(*) FILTER (WHERE action = 'click')")}
         AS purchase_conversion_rate
FROM user_behavior
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
"""
