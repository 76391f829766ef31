"""Who was active: rolling user counts, totals with all subtotals, and audiences shared between categories."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.joins import null_safe_join
from basketlens.functions.sqltext import utc_date_sql
from basketlens.functions.timecols import local_date
from basketlens.operators.retention import daily_active_users

SPANS = (1, 7, 30)


def rolling_active_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per active date: distinct users of that day, and of the 7 and 30 calendar days that end with it.

    A day of activity makes its user count from that date on, until the span has
    passed or the next active day takes over. So every user and day adds one where it
    starts and takes one away where it ends, and running totals over the dates give
    all spans without comparing users between days.
    """
    days = daily_active_users(events, tz).where(F.col("user_id").isNotNull() & F.col("active_date").isNotNull())
    days = days.withColumn("following", F.lead("active_date").over(Window.partitionBy("user_id").orderBy("active_date")))
    start = F.struct(F.col("active_date").alias("day"), *[F.lit(1).alias(f"d{n}") for n in SPANS], F.lit(1).alias("active"))
    ends = [
        F.struct(
            F.least(F.date_add("active_date", span), "following").alias("day"),
            *[F.lit(-1 if n == span else 0).alias(f"d{n}") for n in SPANS],
            F.lit(0).alias("active"),
        )
        for span in SPANS
    ]
    changes = days.select(F.inline(F.array(start, *ends))).groupBy("day").agg(
        *[F.sum(f"d{n}").alias(f"d{n}") for n in SPANS], F.sum("active").alias("active")
    )
    # One row for each date.
    so_far = Window.orderBy("day")
    totals = changes.select("day", "active", *[F.sum(f"d{n}").over(so_far).alias(f"users_{n}d") for n in SPANS])
    return totals.where(F.col("active") > 0).drop("active").withColumnRenamed("day", "active_date")


ROLLING_ACTIVE_USERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, {utc_date_sql()} AS active_date FROM user_behavior
  WHERE user_id IS NOT NULL AND {utc_date_sql()} IS NOT NULL
), a AS (SELECT DISTINCT active_date FROM d)
SELECT a.active_date, count(DISTINCT user_id) FILTER (WHERE d.active_date = a.active_date) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE d.active_date > a.active_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM a JOIN d ON d.active_date BETWEEN a.active_date - 29 AND a.active_date GROUP BY a.active_date
"""


def activity_cube(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events and distinct users by date, category and action, with all subtotals.

    ``by_date``, ``by_category`` and ``by_action`` tell a NULL value from a subtotal.
    Events are counted without their users, and users by what each of them did: a user's
    distinct dates, categories and actions meet once, and give each subtotal one user.
    """
    chosen = {"by_date": "active_date", "by_category": "category", "by_action": "action"}
    columns = list(chosen.values())
    rows = events.select(local_date(F.col("timestamp"), tz).alias("active_date"), "category", "action", "user_id")
    flags = [(F.grouping(column) == 0).alias(name) for name, column in chosen.items()]
    totals = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).cube(*columns).agg(*flags, F.sum("n").alias("event_count"))
    # The distinct rows of a user are as many as dates, categories and actions allow, however busy the user is.
    seen = rows.where(F.col("user_id").isNotNull()).distinct().groupBy("user_id").agg(
        F.collect_list(F.struct(*columns)).alias("seen")
    )

    def subtotals(choice: tuple[bool, ...]) -> Column:
        """The user's distinct rows with only the chosen columns filled."""
        return F.array_distinct(
            F.transform(
                "seen",
                lambda row: F.struct(
                    *[F.lit(on).alias(name) for on, name in zip(choice, chosen, strict=True)],
                    *[(row[c] if on else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for on, c in zip(choice, columns, strict=True)],
                ),
            )
        )

    each = F.flatten(F.array(*[subtotals(choice) for choice in product((True, False), repeat=3)]))
    keys = [*chosen, *columns]
    users = seen.select(F.inline(each)).groupBy(*keys).agg(F.count(F.lit(1)).alias("user_count"))
    found = null_safe_join(totals, users, keys, "left")
    return found.select(*keys, "event_count", F.coalesce("user_count", F.lit(0).cast("long")).alias("user_count"))


ACTIVITY_CUBE_SQL = f"""
WITH e AS (SELECT {utc_date_sql()} AS active_date, category, action, user_id FROM user_behavior)
SELECT grouping(active_date) = 0 AS by_date, grouping(category) = 0 AS by_category, grouping(action) = 0 AS by_action,
       active_date, category, action, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM e GROUP BY CUBE (active_date, category, action) HAVING count(*) > 0
"""


def category_audience_overlap(events: DataFrame) -> DataFrame:
    """Per pair of categories: users found in both, and in only one of them.

    Users with the same set of categories are counted together first, so pairs are
    formed once for each such set and not for each user. The result has a row for every
    pair of categories, also without shared users.
    """
    seen = events.where(F.col("user_id").isNotNull() & F.col("category").isNotNull()).select("user_id", "category").distinct()
    sets = seen.groupBy("user_id").agg(F.array_sort(F.collect_set("category")).alias("held"))
    sets = sets.groupBy("held").agg(F.count(F.lit(1)).alias("users"))
    single = sets.select(F.explode("held").alias("category"), "users")
    audience = single.groupBy("category").agg(F.sum("users").alias("users"))
    a, b = (audience.select(F.col("category").alias(f"category_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    pair = ["category_a", "category_b"]
    both = sets.select("users", F.explode("held").alias("category_a"), "held").select(
        "users", "category_a", F.explode("held").alias("category_b")
    )
    shared = both.where(F.col("category_a") < F.col("category_b")).groupBy(*pair).agg(F.sum("users").alias("shared_users"))
    n = F.coalesce("shared_users", F.lit(0))
    return (
        a.join(b, F.col("category_a") < F.col("category_b"))
        .join(shared, pair, "left")
        .select(*pair, n.alias("shared_users"), (F.col("users_a") - n).alias("only_a"), (F.col("users_b") - n).alias("only_b"))
    )


CATEGORY_AUDIENCE_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT user_id, category FROM user_behavior WHERE user_id IS NOT NULL AND category IS NOT NULL),
c AS (SELECT category, count(*) AS users FROM s GROUP BY category),
p AS (
  SELECT x.category AS category_a, y.category AS category_b, count(*) AS n
  FROM s x JOIN s y ON x.user_id = y.user_id AND x.category < y.category GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, coalesce(n, 0) AS shared_users,
       a.users - coalesce(n, 0) AS only_a, b.users - coalesce(n, 0) AS only_b
FROM c a JOIN c b ON a.category < b.category
LEFT JOIN p ON p.category_a = a.category AND p.category_b = b.category
"""
