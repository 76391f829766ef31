"""Daily activity, next-day retention, cohorts and new versus returning users.

Events are first reduced to distinct (user, date) pairs, combined map-side, so a
crawler account with millions of rows contributes at most one row per day of
activity to the shuffle. Windows over a user's pairs then give previous and first
dates. They are bounded by the calendar days in the data, not by how many events
the user has, and nothing is joined with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.rates import pct
from basketlens.functions.sqltext import pct_sql, utc_date_sql
from basketlens.functions.timecols import local_date


def active_day_counts(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per non-NULL user with a dated event: ``active_days``, the number of distinct dates."""
    d = local_date(F.col("timestamp"), tz)
    return (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", d.alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_days"))
    )


def _previous(date: str, *keys: str) -> Column:
    """The latest earlier ``date`` within ``keys``; a NULL date comes first and precedes nothing."""
    return F.lag(date).over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first(date)))


def _retained(date: str, previous: str) -> Column:
    """Rows of a non-NULL user who was also there the day before."""
    next_day = F.coalesce(F.date_diff(date, previous) == 1, F.lit(False))
    return F.count_if(F.col("user_id").isNotNull() & next_day)


def daily_active_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct (user, date) pairs; NULL user and NULL date are values too."""
    d = local_date(F.col("timestamp"), tz)
    return events.select("user_id", d.alias("active_date")).distinct()


DAILY_ACTIVE_USERS_SQL = f"""
SELECT DISTINCT user_id, {utc_date_sql()} AS active_date FROM user_behavior
"""


def previous_active_date(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each (user, active date) pair with the user's latest earlier active date.

    NULL for the user's first date and for a NULL date; NULL users count as one
    user. Days without activity are not filled in.
    """
    return daily_active_users(events, tz).withColumn("prev_active_date", _previous("active_date", "user_id"))


PREVIOUS_ACTIVE_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {utc_date_sql()} AS active_date FROM user_behavior)
SELECT a.user_id, a.active_date,
       (SELECT max(b.active_date) FROM d b
        WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.active_date < a.active_date)
         AS prev_active_date
FROM d a
"""


def day2_retention(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per active date (NULL included): active users, those also active the day before, share.

    The denominator is the users active on that date. The NULL date and the
    first date retain nobody. NULL users are not counted.
    """
    return (
        previous_active_date(events, tz)
        .groupBy("active_date")
        .agg(
            F.count("user_id").alias("current_active_user"),
            _retained("active_date", "prev_active_date").alias("retained_user"),
        )
        .withColumn("day2_retention_rate", pct(F.col("retained_user"), F.col("current_active_user")))
        .orderBy(F.asc_nulls_first("active_date"))
    )


DAY2_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {utc_date_sql()} AS active_date FROM user_behavior),
r AS (
  SELECT a.active_date,
         count(DISTINCT a.user_id) AS current_active_user,
         count(DISTINCT b.user_id) AS retained_user
  FROM d a LEFT JOIN d b
    ON b.user_id = a.user_id AND b.active_date = a.active_date - INTERVAL 1 DAY
  GROUP BY a.active_date
)
SELECT active_date, current_active_user, retained_user,
       {pct_sql("retained_user", "current_active_user")} AS day2_retention_rate
FROM r ORDER BY active_date ASC NULLS FIRST
"""


def recent_retention(events: DataFrame, n: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``n`` latest dates of day2_retention, newest first, the NULL date last."""
    return day2_retention(events, tz).orderBy(F.desc_nulls_last("active_date")).limit(n)


RECENT_RETENTION_SQL = f"""
SELECT * FROM ({DAY2_RETENTION_SQL}) ORDER BY active_date DESC NULLS LAST LIMIT 10
"""


def cohort_retention(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Share of each first-activity cohort active ``day_offset`` days after its first date.

    Only non-NULL users with dated activity take part. The per-cohort table is
    tiny (cohorts times offsets), so the cohort size is read from offset 0 with
    a window over that table alone.
    """
    first = F.min("active_date").over(Window.partitionBy("user_id"))
    dated = (
        daily_active_users(events, tz)
        .where(F.col("user_id").isNotNull() & F.col("active_date").isNotNull())
        .withColumn("cohort_date", first)
        .select("cohort_date", F.date_diff("active_date", "cohort_date").cast("int").alias("day_offset"))
    )
    per_offset = dated.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("active_users"))
    cohort = Window.partitionBy("cohort_date")
    return (
        per_offset.withColumn(
            "cohort_size",
            F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(cohort),
        )
        .withColumn("retention_rate", pct(F.col("active_users"), F.col("cohort_size")))
        .select("cohort_date", "day_offset", "cohort_size", "active_users", "retention_rate")
        .orderBy("cohort_date", "day_offset")
    )


COHORT_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, {utc_date_sql()} AS active_date FROM user_behavior
  WHERE user_id IS NOT NULL AND {utc_date_sql()} IS NOT NULL
), c AS (SELECT user_id, min(active_date) AS cohort_date FROM d GROUP BY user_id),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT c.cohort_date, CAST(d.active_date - c.cohort_date AS INTEGER) AS day_offset,
       s.cohort_size, count(*) AS active_users,
       {pct_sql("count(*)", "s.cohort_size")} AS retention_rate
FROM d JOIN c USING (user_id) JOIN s USING (cohort_date)
GROUP BY 1, 2, 3
"""


def new_and_returning_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per date: distinct non-NULL users, those on their first active date, and the rest."""
    dated = previous_active_date(events, tz).where(F.col("user_id").isNotNull() & F.col("active_date").isNotNull())
    is_first = F.col("prev_active_date").isNull()
    return (
        dated.groupBy("active_date")
        .agg(F.count(F.lit(1)).alias("active_users"), F.count_if(is_first).alias("new_users"))
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
        .orderBy("active_date")
    )


NEW_AND_RETURNING_USERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, {utc_date_sql()} AS active_date FROM user_behavior
  WHERE user_id IS NOT NULL AND {utc_date_sql()} IS NOT NULL
), f AS (SELECT user_id, min(active_date) AS first_date FROM d GROUP BY user_id)
SELECT d.active_date, count(*) AS active_users,
       count(*) FILTER (WHERE d.active_date = f.first_date) AS new_users,
       count(*) FILTER (WHERE d.active_date <> f.first_date) AS returning_users
FROM d JOIN f USING (user_id)
GROUP BY d.active_date
"""


def daily_retention_by_category(events: DataFrame, tz: str = "UTC", action: str = "buy") -> DataFrame:
    """Per (category, date) of buys: buyers, those who bought in the category the day before, and their share.

    NULL category and NULL date are values; the NULL date retains nobody. NULL
    users are not counted.
    """
    buys = events.where(F.col("action") == F.lit(action))
    days = buys.select("category", "user_id", local_date(F.col("timestamp"), tz).alias("active_date")).distinct()
    return (
        days.withColumn("previous", _previous("active_date", "category", "user_id"))
        .groupBy("category", "active_date")
        .agg(F.count("user_id").alias("current_buyer"), _retained("active_date", "previous").alias("retained_buyer"))
        .withColumn("retention_rate", pct(F.col("retained_buyer"), F.col("current_buyer")))
    )


DAILY_RETENTION_BY_CATEGORY_SQL = f"""
WITH d AS (SELECT DISTINCT category, user_id, {utc_date_sql()} AS active_date FROM user_behavior WHERE action = 'buy')
SELECT a.category, a.active_date, count(DISTINCT a.user_id) AS current_buyer,
       count(DISTINCT b.user_id) AS retained_buyer,
       {pct_sql("count(DISTINCT b.user_id)", "count(DISTINCT a.user_id)")} AS retention_rate
FROM d a LEFT JOIN d b
  ON b.user_id = a.user_id AND b.category IS NOT DISTINCT FROM a.category
 AND b.active_date = a.active_date - INTERVAL 1 DAY
GROUP BY a.category, a.active_date
"""


def daily_figures(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per date (NULL included): events, active users, those also active the day before, clicks and buys."""
    per_user = events.groupBy("user_id", local_date(F.col("timestamp"), tz).alias("active_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("action") == "click").alias("click_count"),
        F.count_if(F.col("action") == "buy").alias("buy_count"),
    )
    return (
        per_user.withColumn("previous", _previous("active_date", "user_id"))
        .groupBy("active_date")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("user_id").alias("active_users"),
            _retained("active_date", "previous").alias("retained_users"),
            F.sum("click_count").alias("click_count"),
            F.sum("buy_count").alias("buy_count"),
        )
    )
