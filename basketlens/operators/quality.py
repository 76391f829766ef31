"""Data-quality checks on the event table: validation labels and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.joins import together
from basketlens.functions.schema import EVENT_COLUMNS, STEPS
from basketlens.functions.timecols import usable

REJECT_REASONS = ("missing_user", "missing_item", "unknown_action", "bad_timestamp")


def reject_reason(steps=STEPS):
    """The first rule an event fails, or NULL for a valid event. Category is not checked."""
    user, item, action, ts = (F.col(c) for c in ("user_id", "item_id", "action", "timestamp"))
    return (
        F.when(user.isNull() | (user == ""), F.lit("missing_user"))
        .when(item.isNull() | (item == ""), F.lit("missing_item"))
        .when(action.isNull() | ~action.isin(*steps), F.lit("unknown_action"))
        .when(ts.isNull() | ~usable(ts), F.lit("bad_timestamp"))
    )


def validate_behavior_events(events: DataFrame, steps=STEPS) -> DataFrame:
    """Every event row (repeats kept) with ``reject_reason``; NULL means the row is valid."""
    return events.select(*EVENT_COLUMNS, reject_reason(steps).alias("reject_reason"))


VALIDATE_BEHAVIOR_EVENTS_SQL = """
SELECT *, CASE
  WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
  WHEN item_id IS NULL OR item_id = '' THEN 'missing_item'
  WHEN action IS NULL OR action NOT IN ('click', 'collect', 'cart', 'buy') THEN 'unknown_action'
  WHEN "timestamp" IS NULL OR "timestamp" NOT BETWEEN -62135596800 AND 253402300799
    THEN 'bad_timestamp'
  END AS reject_reason
FROM user_behavior
"""


def duplicate_behavior_events(events: DataFrame) -> DataFrame:
    """Each full-row value occurring more than once, with its number of copies (NULL = NULL).

    Most rows occur once, so counting them before they are moved would only fill the memory
    of the tasks that read them. They are moved first.
    """
    return (
        together(events, *EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_BEHAVIOR_EVENTS_SQL = """
SELECT user_id, item_id, action, "timestamp", category, count(*) AS copies
FROM user_behavior GROUP BY ALL HAVING count(*) > 1
"""


def repaired_events(events: DataFrame) -> DataFrame:
    """Every event with ``repaired_*`` columns: what could be set right without guessing.

    Tracking suffixes after ``?`` leave the item id, actions lose case and outer
    blanks, and timestamps in milliseconds become seconds.
    """
    ts = F.col("timestamp")
    in_seconds = F.floor(ts / 1000)
    return events.select(
        *EVENT_COLUMNS,
        F.substring_index("item_id", "?", 1).alias("repaired_item_id"),
        F.lower(F.trim("action")).alias("repaired_action"),
        F.when(~usable(ts) & usable(in_seconds), in_seconds).otherwise(ts).alias("repaired_timestamp"),
    )


def item_categories(repaired: DataFrame) -> DataFrame:
    """The most frequent category of each repaired item id; the smaller text wins a tie."""
    counts = (
        repaired.select(F.col("repaired_item_id").alias("item_id"), F.trim("category").alias("category"))
        .where((F.col("category") != "") & F.col("item_id").isNotNull())
        .groupBy("item_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("item_id").agg(F.min(F.struct(-F.col("n"), "category")).alias("c")).select("item_id", "c.category")


def clean_events(repaired: DataFrame, steps=STEPS, categories: DataFrame | None = None) -> DataFrame:
    """The valid ones of ``repaired_events``, each once, with one category per item.

    Give ``categories`` if these should come from more events than the ones to clean;
    by default they are the ``item_categories`` of ``repaired``.
    """
    if categories is None:
        categories = item_categories(repaired)
    valid = (
        repaired.select(
            "user_id",
            F.col("repaired_item_id").alias("item_id"),
            F.col("repaired_action").alias("action"),
            F.col("repaired_timestamp").alias("timestamp"),
        )
        .where(reject_reason(steps).isNull())
        .distinct()
    )
    return valid.join(categories, "item_id", "left").select(*EVENT_COLUMNS)


CLEAN_EVENTS_SQL = """
WITH r AS (
  SELECT user_id, split_part(item_id, '?', 1) AS item_id, lower(trim(action)) AS action,
         CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN "timestamp"
              WHEN floor("timestamp" / 1000) BETWEEN -62135596800 AND 253402300799
              THEN CAST(floor("timestamp" / 1000) AS BIGINT) ELSE "timestamp" END AS ts,
         nullif(trim(category), '') AS category
  FROM user_behavior
), c AS (
  SELECT item_id, category, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category) AS place
  FROM r WHERE category IS NOT NULL GROUP BY item_id, category
)
SELECT DISTINCT r.user_id, r.item_id, r.action, r.ts AS "timestamp", c.category
FROM r LEFT JOIN c ON c.item_id = r.item_id AND c.place = 1
WHERE r.user_id <> '' AND r.item_id <> '' AND r.action IN ('click', 'collect', 'cart', 'buy')
  AND r.ts BETWEEN -62135596800 AND 253402300799
"""
