"""Batch jobs that write tables and report folders.

Each job takes its output locations as arguments and returns a lazy DataFrame
that reads back what it wrote, so the returned rows are exactly the persisted
ones. Writes replace their target (whole folder, or only the partition of
one input file), which makes every job safe to rerun after a stop part-way.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.joins import null_safe_join
from basketlens.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA, STEPS, as_events
from basketlens.functions.timecols import local_date
from basketlens.operators import activity, funnel, purchases, retention, videos
from basketlens.operators.quality import clean_events, reject_reason, repaired_events, validate_behavior_events
from basketlens.sources.access_log import LOG_COLUMNS, parse_access_log
from basketlens.sources.behavior_csv import read_behavior_csv_permissive
from basketlens.sources.reports import read_report, write_report

# Report folder names and the analysis each one holds.
BEHAVIOR_REPORTS = (
    "sql_basic_action_count",
    "sql_basic_category_click",
    "sql_basic_hourly_behavior",
    "sql_advanced_top3_user",
    "sql_advanced_funnel",
    "sql_advanced_repurchase",
    "sql_advanced_retention",
)


def behavior_reports(events: DataFrame, tz: str = "UTC") -> dict[str, DataFrame]:
    """The seven report DataFrames by folder name."""
    return {
        "sql_basic_action_count": activity.action_counts(events),
        "sql_basic_category_click": activity.category_clicks(events),
        "sql_basic_hourly_behavior": activity.hourly_activity(events, tz),
        "sql_advanced_top3_user": purchases.top_buyers(events, 3),
        "sql_advanced_funnel": funnel.funnel_conversion(events),
        "sql_advanced_repurchase": purchases.item_repurchase(events),
        "sql_advanced_retention": retention.day2_retention(events, tz).withColumnRenamed(
            "active_date", "current_date"
        ),
    }


def _manifest(spark: SparkSession, written: dict[str, tuple[str, T.StructType]]) -> DataFrame:
    counts = [
        read_report(spark, path, schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name, (path, schema) in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def behavior_report_run(
    events: DataFrame, out_dir: str, tz: str = "UTC", single_file: bool = True, show_conversion: bool = False
) -> DataFrame:
    """Write the seven behaviour reports under ``out_dir``; return (report, row_count).

    ``single_file`` puts each report in one part file (the main runner); with
    ``False`` a report may have several parts, each with the header line. The
    input is read once per report with only the columns that report needs, and
    the seven writes run as concurrent jobs; any failure is raised.
    """
    spark = events.sparkSession
    if show_conversion:
        activity.purchase_conversion(events).show()
    reports = behavior_reports(events, tz)
    written = {name: (posixpath.join(out_dir, name), df.schema) for name, df in reports.items()}
    # The seven writes are independent Spark jobs; submitting them together lets the
    # scheduler overlap one report's single-task final stage with the others' work.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = [
            pool.submit(write_report, df, written[name][0], True, single_file)
            for name, df in reports.items()
        ]
        for future in futures:
            future.result()
    return _manifest(spark, written)


def video_report_run(log: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """Write the ``n`` most requested videos to ``out_dir/popular_videos``; return its rows."""
    spark = log.sparkSession
    report = videos.popular_videos(log, n)
    path = posixpath.join(out_dir, "popular_videos")
    write_report(report, path, header=True, single_file=True)
    return read_report(spark, path, report.schema)


def split_behavior_events(events: DataFrame, out_dir: str) -> DataFrame:
    """Write every event once under ``out_dir``, split into ``status=clean`` (valid rows) and
    ``status=quarantine`` (rows with their reject reason), in one pass over the input.

    Each partition folder is a table of its own. Returns every row read back with
    its ``reject_reason`` (NULL for clean rows).
    """
    spark = events.sparkSession
    status = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    validate_behavior_events(events).withColumn("status", status).write.mode("overwrite").partitionBy(
        "status"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir).select(*EVENT_COLUMNS, "reject_reason")


def is_loadable(steps=STEPS):
    """Ingest rule: user, item, action and timestamp present, and the action is a funnel step."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.coalesce(F.col("action").isin(*steps), F.lit(False))
    )


def load_reason(steps=STEPS):
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("item_id").isNull(), F.lit("missing_item"))
        .when(~F.coalesce(F.col("action").isin(*steps), F.lit(False)), F.lit("unknown_action"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
    )


def file_id(spark: SparkSession, path: str) -> str:
    """Names a file, or a folder of part files, by paths, sizes and times of change; contents aren't read."""
    part = F.concat_ws("|", "path", "length", F.col("modificationTime").cast("double"))
    files = spark.read.format("binaryFile").load(path).select(part.alias("part"))
    return files.agg(F.sha2(F.array_join(F.array_sort(F.collect_list("part")), "\n"), 256)).first()[0][:32]


def ingest_behavior_file(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    quarantine_path: str,
    load_id: str | None = None,
) -> DataFrame:
    """Append one behaviour CSV file to the event table, quarantining rejected rows.

    The event table and the quarantine are Parquet folders partitioned by
    ``load_id`` (default: ``file_id``, so files of one name in different folders, or
    a file with new content, are loads of their own). Loading writes only that
    load's folder, replacing it, so loading the same file again adds nothing and a
    rerun after a stop leaves the same tables as one clean run; earlier loads are
    untouched. Returns the rows this file added.
    """
    load = f"load_id={load_id or file_id(spark, csv_path)}"
    # One file's rows feed two writes; keep the parsed rows instead of parsing twice.
    parsed = read_behavior_csv_permissive(spark, csv_path).persist()
    try:
        parsed.where(is_loadable()).write.mode("overwrite").parquet(posixpath.join(table_path, load))
        rejected = parsed.where(~is_loadable()).withColumn("reject_reason", load_reason())
        rejected.write.mode("overwrite").parquet(posixpath.join(quarantine_path, load))
    finally:
        parsed.unpersist()
    return as_events(spark.read.schema(EVENT_SCHEMA).parquet(posixpath.join(table_path, load)))


def event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The event table written by ``ingest_behavior_file``: all loads, five columns."""
    return spark.read.schema(
        T.StructType([*EVENT_SCHEMA.fields, T.StructField("load_id", T.StringType())])
    ).parquet(table_path).select(*EVENT_COLUMNS)


def curate_behavior_events(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the repaired, valid events, each once, to ``out_dir/clean``, and the rest to ``out_dir/quarantine``.

    The clean table is partitioned by ``active_date`` (UTC), so single days can be
    read alone. Rejected rows are kept as they came, with the reason. A rerun
    replaces both tables. Returns the clean rows read back.
    """
    spark = events.sparkSession
    repaired = repaired_events(events)
    clean = posixpath.join(out_dir, "clean")
    dated = clean_events(repaired).withColumn("active_date", local_date(F.col("timestamp")))
    # Rows meet by date before the write, and large dates are split again: few files, none of them huge.
    dated.hint("rebalance", "active_date").write.mode("overwrite").partitionBy("active_date").parquet(clean)
    judged = repaired.select(
        F.struct(*EVENT_COLUMNS).alias("row"),
        "user_id",
        *[F.col(f"repaired_{c}").alias(c) for c in ("item_id", "action", "timestamp")],
    ).withColumn("reject_reason", reject_reason())
    rejected = judged.where(F.col("reject_reason").isNotNull()).select("row.*", "reject_reason")
    rejected.write.mode("overwrite").parquet(posixpath.join(out_dir, "quarantine"))
    return clean_event_table(spark, out_dir).select(*EVENT_COLUMNS)


def clean_event_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean events written by ``curate_behavior_events``, with their ``active_date``."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("active_date", T.DateType())])
    return spark.read.schema(schema).parquet(posixpath.join(out_dir, "clean"))


METRICS_SCHEMA = (
    "event_count BIGINT, active_users BIGINT, retained_users BIGINT, click_count BIGINT, buy_count BIGINT, active_date DATE"
)


def _store_daily_metrics(figures: DataFrame, metrics_path: str) -> None:
    """Replace the stored figures of the dates in ``figures``; all other dates keep their files."""
    figures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("active_date").parquet(
        metrics_path
    )


def daily_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The stored figures per date, the NULL date included."""
    stored = spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)
    return stored.select("active_date", *[c for c in stored.columns if c != "active_date"])


def start_daily_metrics(events: DataFrame, metrics_path: str, tz: str = "UTC") -> DataFrame:
    """Store the figures of every date of an event history; ``refresh_daily_metrics`` keeps them up to date."""
    _store_daily_metrics(retention.daily_figures(events, tz), metrics_path)
    return daily_metrics(events.sparkSession, metrics_path)


def update_daily_metrics(history: DataFrame, changed: DataFrame, metrics_path: str, tz: str = "UTC") -> None:
    """Store anew the figures of the dates ``changed.d``, and of the ones after them; ``history`` has its date in ``d``."""
    touched = changed.select(F.explode(F.array("d", F.date_add("d", 1))).alias("active_date")).distinct()
    # The day before a touched date tells who came back on it.
    needed = touched.select(F.explode(F.array("active_date", F.date_sub("active_date", 1))).alias("d")).distinct()
    figures = retention.daily_figures(null_safe_join(history, needed, ["d"], "left_semi"), tz)
    _store_daily_metrics(null_safe_join(figures, touched, ["active_date"], "left_semi"), metrics_path)


def refresh_daily_metrics(
    spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str, metrics_path: str, tz: str = "UTC"
) -> DataFrame:
    """Load a day's file into the event table and bring the stored figures per date up to date.

    A late event changes its own date, and who was retained on the date after; only
    these dates are computed again, from all their events, and replaced. So loading
    a file again, or starting over after a stop, leaves the same tables.
    """
    added = ingest_behavior_file(spark, csv_path, table_path, quarantine_path)
    day = local_date(F.col("timestamp"), tz)
    changed = added.select(day.alias("d")).distinct()
    update_daily_metrics(event_table(spark, table_path).withColumn("d", day), changed, metrics_path, tz)
    return daily_metrics(spark, metrics_path)


def access_log_ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse log lines once and write them under ``out_dir``: well-formed lines as typed rows
    in ``status=typed``, the others in ``status=quarantine`` with ``line`` unchanged.

    Returns the typed rows read back.
    """
    spark = lines.sparkSession
    parsed = parse_access_log(lines)
    status = F.when(F.col("well_formed"), F.lit("typed")).otherwise(F.lit("quarantine"))
    parsed.select("line", *LOG_COLUMNS, status.alias("status")).write.mode("overwrite").partitionBy(
        "status"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir).where(F.col("status") == "typed").select(*LOG_COLUMNS)


def log_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines written by ``access_log_ingest``."""
    return spark.read.parquet(out_dir).where(F.col("status") == "quarantine").select("line")
