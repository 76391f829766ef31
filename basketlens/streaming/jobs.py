"""Structured Streaming jobs over arriving event files and log files.

Sources are folders that new Parquet files land in: event files with the five
event columns, or line files with one ``line`` column (raw CSV lines or raw
access-log lines). Each job takes the source folder and a working folder; the
working folder holds the stream's checkpoint (progress and state) and its
sinks. By default a job runs with ``trigger(availableNow=True)``: it processes
every file present, up to ``files_per_batch`` at a time, and stops, which suits scheduled
incremental runs; pass ``processing_time`` (such as ``"1 minute"``) to keep it
running, and find it in ``spark.streams.active`` to stop it.

No job uses a watermark, on purpose: rows may arrive days late and none may be
dropped for lateness. State therefore holds every group seen, which is bounded
by the groups' key space (actions, hours, categories, videos, user-slices)
except for the daily users, whose state is the set of (date, user) pairs they must
remember to be exact. So state is kept on the executors' disks, in RocksDB with a bounded
cache, unless the session names another
``spark.sql.streaming.stateStore.providerClass``. Repeated
events are found without state, by the dates of the rows already stored.

Each job returns the final result read back from its sink, as a DataFrame.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.joins import together
from basketlens.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA, as_events
from basketlens.functions.timecols import SECONDS_PER_HOUR, local_date, usable
from basketlens.operators.sessions import SLICE_COLUMNS, session_slices, sessions_from_slices
from basketlens.plans.jobs import is_loadable, load_reason
from basketlens.sources.access_log import parse_access_log
from basketlens.sources.behavior_csv import parse_behavior_lines
from basketlens.streaming.sinks import latest_rows, new_rows_sink, run_available, stored_rows, versioned_sink

LINE_SCHEMA = "line STRING"

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would look up every key once more.
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# New files that one micro-batch takes at most; the rest wait for the next one.
FILES_PER_BATCH = 1000


def event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Events from Parquet files arriving in ``source_dir``, a bounded number per micro-batch."""
    raw = (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return as_events(raw)


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Text lines (column ``line``) from Parquet files arriving in ``source_dir``."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; a provider that the session names stays."""
    chosen = spark.conf.get(f"{STATE_STORE}.providerClass", None)
    added = {} if chosen else {k: v for k, v in STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _start(writer, work_dir: str, name: str, processing_time: str | None):
    """Start the stream with its checkpoint under ``work_dir``.

    Without ``processing_time`` the stream processes every file present and
    stops. With it, the stream keeps running on that trigger interval; this
    returns once the files present have been processed, so the sink exists
    and the returned result can be read (and read again as it grows).
    """
    writer = writer.option("checkpointLocation", posixpath.join(work_dir, "checkpoints", name))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    # A stream takes over the settings of its session when it starts.
    with _state_on_disk(SparkSession.active()):
        query = writer.trigger(**trigger).start()
    if processing_time:
        query.processAllAvailable()
        return query
    run_available(query)
    return query


def _updating_aggregate(agg: DataFrame, work_dir: str, name: str, processing_time) -> str:
    sink = posixpath.join(work_dir, name)
    writer = agg.writeStream.outputMode("update").foreachBatch(versioned_sink(sink))
    _start(writer, work_dir, name, processing_time)
    return sink


def _append_files(df: DataFrame, work_dir: str, name: str, processing_time) -> str:
    sink = posixpath.join(work_dir, name)
    writer = df.writeStream.outputMode("append").format("parquet").option("path", sink)
    _start(writer, work_dir, name, processing_time)
    return sink


def streaming_action_counts(
    spark, source_dir, work_dir, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Running event totals per action value (exact text; NULL one group)."""
    agg = event_stream(spark, source_dir, files_per_batch).groupBy("action").agg(F.count(F.lit(1)).alias("total_count"))
    sink = _updating_aggregate(agg, work_dir, "action_counts", processing_time)
    return latest_rows(spark.read.parquet(sink), ["action"])


def streaming_category_clicks(
    spark, source_dir, work_dir, action="click", processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Running click counts per category value (exact text; NULL one group)."""
    agg = (
        event_stream(spark, source_dir, files_per_batch)
        .where(F.col("action") == F.lit(action))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    sink = _updating_aggregate(agg, work_dir, "category_clicks", processing_time)
    return latest_rows(spark.read.parquet(sink), ["category"])


def streaming_hourly_event_windows(
    spark, source_dir, work_dir, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Events per UTC hour window (epoch seconds of its start) and action, late rows included."""
    ts = F.col("timestamp")
    # Tumbling one-hour event-time windows; they align to the epoch, so to UTC hours.
    hour = F.window(F.timestamp_seconds(ts), f"{SECONDS_PER_HOUR} seconds")
    agg = (
        event_stream(spark, source_dir, files_per_batch)
        .where(usable(ts))
        .groupBy(hour.alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(F.unix_seconds(F.col("w.start")).alias("window_start"), "action", "event_count")
    )
    sink = _updating_aggregate(agg, work_dir, "hourly_windows", processing_time)
    return latest_rows(spark.read.parquet(sink), ["window_start", "action"])


def streaming_video_visits(
    spark, source_dir, work_dir, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Running requests and traffic per video over arriving access-log lines."""
    agg = (
        parse_access_log(line_stream(spark, source_dir, files_per_batch))
        .where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(F.count(F.lit(1)).alias("visit_count"), F.sum("traffic").alias("total_traffic"))
    )
    sink = _updating_aggregate(agg, work_dir, "video_visits", processing_time)
    return latest_rows(spark.read.parquet(sink), ["video_id"])


def streaming_user_sessions(
    spark, source_dir, work_dir, gap_seconds=1800, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Inactivity-gap sessions; late rows join or merge sessions.

    The stream keeps per-(user, time slice) summaries (see ``operators.sessions``),
    which late rows simply update; sessions are assembled from the latest
    summaries when read, so they equal the batch sessions over the same rows.
    """
    agg = session_slices(event_stream(spark, source_dir, files_per_batch), gap_seconds)
    sink = _updating_aggregate(agg, work_dir, "session_slices", processing_time)
    # A user's slices are few, and sessions need them together.
    versions = together(spark.read.parquet(sink), "user_id")
    slices = latest_rows(versions, ["user_id", "slice"]).select(*SLICE_COLUMNS)
    return sessions_from_slices(slices, gap_seconds)


def streaming_dedup_events(
    spark, source_dir, work_dir, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Each distinct event row once (all five columns equal, NULL equal to NULL).

    The sink itself is what the stream remembers: it is stored by date, and a repeated
    row has the date of the first one, however late it comes. So a micro-batch is
    compared with the stored rows of its own dates only.
    """
    sink = posixpath.join(work_dir, "distinct_events")
    stream = event_stream(spark, source_dir, files_per_batch)
    _start(stream.writeStream.foreachBatch(new_rows_sink(sink)), work_dir, "distinct_events", processing_time)
    return stored_rows(spark, sink).select(*EVENT_COLUMNS)


def streaming_daily_active_users(
    spark, source_dir, work_dir, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Distinct non-NULL users per UTC date, each user counted once per date.

    The stream appends each (date, user) pair the first time it is seen; the
    per-date counts are an aggregate over those pairs when read.
    """
    pairs = (
        event_stream(spark, source_dir, files_per_batch)
        .where(F.col("user_id").isNotNull() & usable(F.col("timestamp")))
        .select(local_date(F.col("timestamp")).alias("active_date"), "user_id")
        .dropDuplicates(["active_date", "user_id"])
    )
    sink = _append_files(pairs, work_dir, "active_pairs", processing_time)
    return (
        spark.read.schema("active_date DATE, user_id STRING")
        .parquet(sink)
        .groupBy("active_date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def streaming_cart_reminders(
    spark, source_dir, work_dir, wait_seconds=86400, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Items put in the basket and not bought within ``wait_seconds``: user_id, item_id, cart_time.

    The stream keeps the cart and purchase times of each user and item, by slices of
    ``wait_seconds``, so a hot pair has no endless list. A purchase belongs to its own
    slice and the one before, whose carts it can still answer. Whenever a slice
    changes, its reminders are written anew, so a late purchase withdraws one.
    """
    ts, action = F.col("timestamp"), F.col("action")
    named = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    own = F.floor(ts / wait_seconds)
    slices = F.when(action == "buy", F.array(own, own - 1)).otherwise(F.array(own))
    times = lambda of: F.collect_set(F.when(action == of, ts))
    agg = (
        event_stream(spark, source_dir, files_per_batch)
        .where(named & usable(ts) & action.isin("cart", "buy"))
        .withColumn("slice", F.explode(slices))
        .groupBy("user_id", "item_id", "slice")
        .agg(times("cart").alias("carts"), times("buy").alias("buys"))
        .where(F.size("carts") > 0)
    )
    answered = lambda cart: F.exists("buys", lambda buy: buy.between(cart, cart + wait_seconds))
    reminders = agg.select("user_id", "item_id", "slice", F.filter("carts", lambda cart: ~answered(cart)).alias("open"))
    sink = _updating_aggregate(reminders, work_dir, "cart_reminders", processing_time)
    keys = ["user_id", "item_id", "slice"]
    latest = latest_rows(together(spark.read.parquet(sink), *keys), keys)
    return latest.select("user_id", "item_id", F.explode("open").alias("cart_time"))


def streaming_behavior_ingest(
    spark, source_dir, work_dir, processing_time=None, files_per_batch=FILES_PER_BATCH
) -> DataFrame:
    """Parse arriving raw behaviour CSV lines; valid rows to the event sink, rejects to quarantine.

    Each micro-batch writes its rows to ``events/epoch=<id>`` and
    ``quarantine/epoch=<id>``, replacing them, so a replayed batch overwrites
    its own output and no row is lost or written twice.
    """
    events_sink = posixpath.join(work_dir, "events")
    quarantine_sink = posixpath.join(work_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behavior_lines(batch).persist()
        try:
            parsed.where(is_loadable()).write.mode("overwrite").parquet(
                posixpath.join(events_sink, f"epoch={batch_id}")
            )
            parsed.where(~is_loadable()).withColumn("reject_reason", load_reason()).write.mode(
                "overwrite"
            ).parquet(posixpath.join(quarantine_sink, f"epoch={batch_id}"))
        finally:
            parsed.unpersist()

    writer = line_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(write)
    _start(writer, work_dir, "behavior_ingest", processing_time)
    return spark.read.parquet(events_sink).select(*EVENT_COLUMNS)


# Reference SQL for the final results of the streams (DuckDB, over the stored tables).

STREAMING_HOURLY_EVENT_WINDOWS_SQL = """
SELECT "timestamp" - (("timestamp" % 3600) + 3600) % 3600 AS window_start, action,
       count(*) AS event_count
FROM user_behavior
WHERE "timestamp" BETWEEN -62135596800 AND 253402300799
GROUP BY 1, 2
"""

STREAMING_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS active_date,
       count(DISTINCT user_id) AS active_users
FROM user_behavior
WHERE user_id IS NOT NULL AND "timestamp" BETWEEN -62135596800 AND 253402300799
GROUP BY 1
"""

STREAMING_DEDUP_EVENTS_SQL = """
SELECT DISTINCT user_id, item_id, action, "timestamp", category FROM user_behavior
"""

STREAMING_CART_REMINDERS_SQL = """
WITH e AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND "timestamp" BETWEEN -62135596800 AND 253402300799
)
SELECT DISTINCT user_id, item_id, "timestamp" AS cart_time FROM e c
WHERE action = 'cart' AND NOT EXISTS (
  SELECT 1 FROM e b WHERE b.action = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
   AND b."timestamp" BETWEEN c."timestamp" AND c."timestamp" + 86400)
"""
