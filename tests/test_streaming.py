"""Streaming jobs: the final sinks equal the batch results, also across a restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from basketlens.functions.schema import EVENT_SCHEMA
from basketlens.operators import activity, sessions
from basketlens.sources.access_log import parse_access_log
from basketlens.sources.tables import read_events, read_lines, table_path
from basketlens.operators import videos
from basketlens.streaming import jobs
from conftest import assert_same_rows, data_dir, duck

SF = data_dir("sf0.01")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def stage(df, folder, first, count, parts):
    """Write rows [first, first + count) of ``df`` (in stored order) as ``parts`` files."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    w = indexed.orderBy("_i").limit(first + count).orderBy(F.desc("_i")).limit(count).drop("_i")
    w.repartition(parts).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def events(spark):
    return read_events(spark, table_path(SF, "user_behavior")).cache()


def run_in_two_waves(spark, table, job, tmp, **kwargs):
    """Run ``job`` over the first half of ``table``, stop, add the rest, run again."""
    source, work = os.path.join(tmp, "in"), os.path.join(tmp, "work")
    n = table.count()
    stage(table, source, 0, n // 2, 2)
    job(spark, source, work, **kwargs).collect()
    stage(table, source, n // 2, n - n // 2, 3)
    return job(spark, source, work, **kwargs)


@pytest.mark.parametrize("files_per_batch", [1, 2, 1000])
def test_action_counts_across_restart(spark, events, scratch_dir, files_per_batch):
    got = run_in_two_waves(spark, events, jobs.streaming_action_counts, scratch_dir, files_per_batch=files_per_batch)
    assert bag(got) == bag(activity.action_counts(events))


def test_sessions_across_restart(spark, events, scratch_dir):
    got = run_in_two_waves(spark, events, jobs.streaming_user_sessions, scratch_dir)
    assert bag(got) == bag(sessions.user_sessions(events))


def test_dedup_across_restart(spark, events, scratch_dir):
    got = run_in_two_waves(spark, events, jobs.streaming_dedup_events, scratch_dir)
    assert bag(got) == bag(events.distinct())


def test_repeats_are_found_without_state(spark, scratch_dir):
    source, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    # Invented rows: two days, a time in milliseconds and no time at all.
    rows = [("u", "i", "buy", t, None) for t in (100_000, 200_000, 1_750_000_000_000, None)]
    for wave in (rows[:1] * 2, rows, rows[1:]):
        spark.createDataFrame(wave, EVENT_SCHEMA).write.mode("append").parquet(source)
        got = jobs.streaming_dedup_events(spark, source, work)
    assert bag(got) == Counter(rows)
    assert not os.path.exists(os.path.join(work, "checkpoints", "distinct_events", "state"))


def test_daily_users_and_windows(spark, events, scratch_dir):
    users = run_in_two_waves(spark, events, jobs.streaming_daily_active_users, os.path.join(scratch_dir, "u"))
    want = (
        events.where(F.col("user_id").isNotNull() & F.col("timestamp").between(0, 253402300799))
        .select(F.to_date(F.timestamp_seconds("timestamp")).alias("d"), "user_id")
        .distinct()
        .groupBy("d")
        .count()
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    assert old == "UTC"
    assert bag(users) == bag(want)
    windows = run_in_two_waves(spark, events, jobs.streaming_hourly_event_windows, os.path.join(scratch_dir, "w"))
    assert sum(r.event_count for r in windows.collect()) == events.where(
        F.col("timestamp").between(-62135596800, 253402300799)).count()


def test_video_visits(spark, scratch_dir):
    lines = read_lines(spark, table_path(SF, "access_log"))
    got = run_in_two_waves(spark, lines, jobs.streaming_video_visits, scratch_dir)
    assert bag(got) == bag(videos.video_visits(parse_access_log(lines)))


def test_cart_reminders_across_restart(spark, events, scratch_dir):
    got = run_in_two_waves(spark, events, jobs.streaming_cart_reminders, scratch_dir)
    assert_same_rows(got, duck(SF), jobs.STREAMING_CART_REMINDERS_SQL)


def test_late_purchase_withdraws_a_reminder(spark, scratch_dir):
    source, work = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "work")
    waves = [[("u", "i", "cart", 100_000, "c"), ("u", "j", "cart", 100_000, "c")], [("u", "i", "buy", 186_400, "c")]]
    left = []
    for number, rows in enumerate(waves):
        spark.createDataFrame(rows, EVENT_SCHEMA).write.mode("append").parquet(source)
        left.append(sorted(r.item_id for r in jobs.streaming_cart_reminders(spark, source, work).collect()))
    assert left == [["i", "j"], ["j"]]


def test_state_is_kept_on_disk_unless_the_session_says_otherwise(spark, events, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    stage(events, source, 0, 1000, 2)
    setting = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    for name, chosen, want in (("disk", None, "RocksDB"), ("memory", in_memory, "HDFSBacked")):
        if chosen:
            spark.conf.set(setting, chosen)
        try:
            work = os.path.join(scratch_dir, name)
            jobs.streaming_action_counts(spark, source, work)
            assert spark.conf.get(setting, None) == chosen
        finally:
            spark.conf.unset(setting)
        with open(os.path.join(work, "checkpoints", "action_counts", "offsets", "0")) as offsets:
            assert f"{want}StateStoreProvider" in offsets.read()
