"""Approximate analyses: distinct counts, heavy hitters and quantiles.

* Distinct counts use Spark's built-in Apache DataSketches HLL sketches
  (``hll_sketch_agg``) with 2^14 buckets, a relative standard error of about
  0.8%, well under the 2% the estimates are promised. Small groups stay in the
  sketch's exact coupon-list mode, so a group of a few users is counted
  exactly. Sketches have a bounded size and merge map-side, so a hot group
  costs one sketch per task.
* Heavy hitters use Spark's built-in frequent-items sketch (``approx_top_k``,
  Apache DataSketches), merged map-side like any aggregate. Tracking
  ``ceil(7 / error)`` items bounds every estimate's error by ``error / 2 * N``;
  keeping estimates of at least ``(support - error / 2) * N`` then returns
  every item with ``support * N`` clicks and none below ``(support - error) * N``.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries, merged
  map-side) over the exact per-user counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.timecols import local_date

# log2 of the number of HLL buckets: relative standard error about 1.04 / sqrt(2^14).
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``col`` in a group, as DOUBLE."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_item_buyers(events: DataFrame, action: str = "buy", lg_k: int = HLL_LG_K) -> DataFrame:
    """Per bought item (exact set): estimated distinct non-NULL buyers."""
    return (
        events.where(
            (F.col("action") == F.lit(action))
            & F.col("user_id").isNotNull()
            & F.col("item_id").isNotNull()
        )
        .groupBy("item_id")
        .agg(approx_distinct("user_id", lg_k).alias("approx_buyers"))
    )


EXACT_ITEM_BUYERS_SQL = """
SELECT item_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_buyers
FROM user_behavior
WHERE action = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id
"""


def approx_daily_active_users(events: DataFrame, tz: str = "UTC", lg_k: int = HLL_LG_K) -> DataFrame:
    """Per non-NULL active date (exact set): estimated distinct non-NULL users."""
    d = local_date(F.col("timestamp"), tz)
    return (
        events.select("user_id", d.alias("active_date"))
        .where(F.col("active_date").isNotNull())
        .groupBy("active_date")
        .agg(approx_distinct("user_id", lg_k).alias("approx_active_users"))
    )


def approx_video_unique_visitors(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per video (exact set): estimated distinct non-NULL client addresses."""
    return (
        log.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(approx_distinct("ip", lg_k).alias("approx_visitors"))
    )


# Largest number of items the frequent-items sketch may track.
MAX_TRACKED_ITEMS = 1_000_000


def approx_top_clicked_items(
    events: DataFrame, support: float = 0.001, error: float = 0.0001, action: str = "click"
) -> DataFrame:
    """Items holding at least ``support`` of all clicks, with estimated click counts.

    N counts rows whose action is exactly ``action`` and whose item is not
    NULL. Every item with at least ``support * N`` clicks is returned, none with
    fewer than ``(support - error) * N``, and each estimate is within
    ``error * N`` of the true count. N and the sketch come from one aggregate.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    tracked = math.ceil(7.0 / error)
    if tracked > MAX_TRACKED_ITEMS:
        raise ValueError(f"error must be at least {7.0 / MAX_TRACKED_ITEMS:g}")
    # At most this many items can have an estimate above the cut below.
    k = min(math.floor(1.0 / (support - error)) + 1, tracked)
    clicks = events.where((F.col("action") == F.lit(action)) & F.col("item_id").isNotNull())
    summary = clicks.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(item_id, {k}, {tracked})").alias("top"),
    )
    cut = F.lit(support - error / 2.0) * F.col("n")
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= cut)
        .select(F.col("t.item").alias("item_id"), F.col("t.count").cast("double").alias("est_click_count"))
    )


def user_activity_quantiles(
    events: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of events per non-NULL user, rank error about 1 / accuracy."""
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    probs = [float(p) for p in probabilities]
    q = per_user.agg(
        F.percentile_approx("events", probs, accuracy).alias("q")
    )
    labels = F.array(*[F.lit(p) for p in probs])
    return q.select(F.posexplode("q").alias("i", "v")).select(
        F.element_at(labels, F.col("i") + 1).cast("double").alias("probability"),
        F.col("v").cast("double").alias("events_per_user"),
    )
