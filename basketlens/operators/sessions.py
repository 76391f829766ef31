"""Inactivity-gap sessions per user.

A new session starts where the time since the user's previous event exceeds
``gap_seconds``; an equal gap stays in the session.

Rather than sorting every event of a user in one window (a crawler account
would then sit in a single task), time is cut into slices ``gap_seconds``
wide. Two events in one slice are less than ``gap_seconds`` apart, so a slice
never splits; two non-empty slices with an empty slice between them are more
than ``gap_seconds`` apart, so they never join. Sessions are therefore runs of
consecutive non-empty slices in which each slice starts within
``gap_seconds`` of the previous slice's last event. Each (user, slice) is
first reduced to (first, last, rows, buys) with partial aggregation, and only
these per-slice summaries are ordered per user: at most one row per slice of
activity, whatever the user's event count.

The same slice summaries are what the streaming job keeps, so batch and
stream share ``sessions_from_slices``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.timecols import usable

SLICE_COLUMNS = ("user_id", "slice", "first_ts", "last_ts", "event_count", "buy_count")


def time_slice(gap_seconds: int) -> Column:
    """Number of the slice that ``timestamp`` lies in; slices are as wide as the gap."""
    return F.floor(F.col("timestamp") / F.lit(max(int(gap_seconds), 1)))


def session_slices(events: DataFrame, gap_seconds: int = 1800, buy_action: str = "buy") -> DataFrame:
    """Per (user, time slice): first and last timestamp, rows and buy rows."""
    used = events.where(F.col("user_id").isNotNull() & usable(F.col("timestamp")))
    return used.groupBy("user_id", time_slice(gap_seconds).alias("slice")).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("action") == F.lit(buy_action)).alias("buy_count"),
    )


def numbered_slices(slices: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-(user, slice) summaries with ``session``, the number of the user's session from 1."""
    order = Window.partitionBy("user_id").orderBy("slice")
    prev_slice = F.lag("slice").over(order)
    prev_last = F.lag("last_ts").over(order)
    starts = (
        prev_slice.isNull()
        | (prev_slice != F.col("slice") - 1)
        | (F.col("first_ts") - prev_last > F.lit(int(gap_seconds)))
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = slices.withColumn("opens", starts.cast("int"))
    return opened.withColumn("session", F.sum("opens").over(running)).drop("opens")


def sessions_from_slices(slices: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions from per-(user, slice) summaries: user, start, end, rows and buys."""
    return (
        numbered_slices(slices, gap_seconds)
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("buy_count").alias("buy_count"),
        )
        .drop("session")
    )


def user_sessions(events: DataFrame, gap_seconds: int = 1800, buy_action: str = "buy") -> DataFrame:
    """One row per session: user_id, session_start, session_end, event_count, buy_count."""
    return sessions_from_slices(session_slices(events, gap_seconds, buy_action), gap_seconds)


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, "timestamp" AS ts, action FROM user_behavior
  WHERE user_id IS NOT NULL AND "timestamp" BETWEEN -62135596800 AND 253402300799
), g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800
                 THEN 0 ELSE 1 END AS new_session
  FROM e
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE action = 'buy') AS buy_count
FROM s GROUP BY user_id, sid
"""
