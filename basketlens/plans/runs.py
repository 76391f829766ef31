"""Runnable analyses over a folder of stored tables.

Each function takes a SparkSession and a folder holding the Parquet tables
(``user_behavior``, ``behavior_drop``, ``access_log``), runs one analysis or
job with its default parameters, and returns its result as a DataFrame. Jobs
that write files put them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import (
    activity,
    audiences,
    baskets,
    funnel,
    graph,
    journeys,
    models,
    profiles,
    purchases,
    quality,
    retention,
    sessions,
    shopping,
    sketches,
    videos,
)
from basketlens.plans import crawlers, erasure, jobs, summary, views
from basketlens.plans.storage import job_dir
from basketlens.sources.access_log import parse_access_log
from basketlens.sources.reports import read_report, write_report
from basketlens.sources.tables import (
    ACCESS_LOG_TABLE,
    EVENTS_TABLE,
    read_events,
    read_lines,
    table_path,
)


def events_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_events(spark, table_path(sf_dir, EVENTS_TABLE))


def log_lines_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_lines(spark, table_path(sf_dir, ACCESS_LOG_TABLE))


def parsed_log_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_access_log(log_lines_of(spark, sf_dir))


# Event analyses.

def run_action_counts(spark, sf_dir):
    return activity.action_counts(events_of(spark, sf_dir))


def run_purchase_conversion(spark, sf_dir):
    return activity.purchase_conversion(events_of(spark, sf_dir))


def run_conversion_cross_join(spark, sf_dir):
    return activity.conversion_cross_join(events_of(spark, sf_dir))


def run_conversion_scalar_subquery(spark, sf_dir):
    return activity.conversion_scalar_subquery(events_of(spark, sf_dir))


def run_category_clicks(spark, sf_dir):
    return activity.category_clicks(events_of(spark, sf_dir))


def run_top_categories(spark, sf_dir):
    return activity.top_categories(events_of(spark, sf_dir))


def run_hourly_activity(spark, sf_dir):
    return activity.hourly_activity(events_of(spark, sf_dir))


def run_peak_hours(spark, sf_dir):
    return activity.peak_hours(events_of(spark, sf_dir))


def run_busiest_hours(spark, sf_dir):
    return activity.busiest_hours(events_of(spark, sf_dir))


def run_hourly_activity_by_action(spark, sf_dir):
    return activity.hourly_activity_by_action(events_of(spark, sf_dir))


def run_daily_action_counts(spark, sf_dir):
    return activity.daily_action_counts(events_of(spark, sf_dir))


def run_daily_purchase_conversion(spark, sf_dir):
    return activity.daily_purchase_conversion(events_of(spark, sf_dir))


def run_category_purchase_conversion(spark, sf_dir):
    return activity.category_purchase_conversion(events_of(spark, sf_dir))


def run_hourly_purchase_conversion(spark, sf_dir):
    return activity.hourly_purchase_conversion(events_of(spark, sf_dir))


def run_top_buyers(spark, sf_dir):
    return purchases.top_buyers(events_of(spark, sf_dir))


def run_item_user_buy_counts(spark, sf_dir):
    return purchases.item_user_buy_counts(events_of(spark, sf_dir))


def run_item_repurchase(spark, sf_dir):
    return purchases.item_repurchase(events_of(spark, sf_dir))


def run_top_repurchase_items(spark, sf_dir):
    return purchases.top_repurchase_items(events_of(spark, sf_dir))


def run_repurchase_by_category(spark, sf_dir):
    return purchases.repurchase_by_category(events_of(spark, sf_dir))


def run_behavior_path(spark, sf_dir):
    return funnel.behavior_path(events_of(spark, sf_dir))


def run_funnel_flags(spark, sf_dir):
    return funnel.funnel_flags(events_of(spark, sf_dir))


def run_funnel_user_counts(spark, sf_dir):
    return funnel.funnel_user_counts(events_of(spark, sf_dir))


def run_funnel_conversion(spark, sf_dir):
    return funnel.funnel_conversion(events_of(spark, sf_dir))


def run_category_funnel_conversion(spark, sf_dir):
    return funnel.category_funnel_conversion(events_of(spark, sf_dir))


def run_session_funnel(spark, sf_dir):
    return funnel.session_funnel(events_of(spark, sf_dir))


def run_abandoned_carts(spark, sf_dir):
    return shopping.abandoned_carts(events_of(spark, sf_dir))


def run_time_to_purchase(spark, sf_dir):
    return shopping.time_to_purchase(events_of(spark, sf_dir))


def run_burst_accounts(spark, sf_dir):
    return shopping.burst_accounts(events_of(spark, sf_dir))


def run_ordered_funnel_user_counts(spark, sf_dir):
    return funnel.ordered_funnel_user_counts(events_of(spark, sf_dir))


def run_daily_active_users(spark, sf_dir):
    return retention.daily_active_users(events_of(spark, sf_dir))


def run_previous_active_date(spark, sf_dir):
    return retention.previous_active_date(events_of(spark, sf_dir))


def run_day2_retention(spark, sf_dir):
    return retention.day2_retention(events_of(spark, sf_dir))


def run_recent_retention(spark, sf_dir):
    return retention.recent_retention(events_of(spark, sf_dir))


def run_daily_retention_by_category(spark, sf_dir):
    return retention.daily_retention_by_category(events_of(spark, sf_dir))


def run_cohort_retention(spark, sf_dir):
    return retention.cohort_retention(events_of(spark, sf_dir))


def run_new_and_returning_users(spark, sf_dir):
    return retention.new_and_returning_users(events_of(spark, sf_dir))


def run_item_activity_summary(spark, sf_dir):
    return profiles.item_activity_summary(events_of(spark, sf_dir))


def run_user_activity_summary(spark, sf_dir):
    return profiles.user_activity_summary(events_of(spark, sf_dir))


def run_top_items_per_category(spark, sf_dir):
    return profiles.top_items_per_category(events_of(spark, sf_dir))


def run_user_sessions(spark, sf_dir):
    return sessions.user_sessions(events_of(spark, sf_dir))


def run_validate_behavior_events(spark, sf_dir):
    return jobs.split_behavior_events(events_of(spark, sf_dir), job_dir(spark, "validated_events"))


def run_curate_behavior_events(spark, sf_dir):
    return jobs.curate_behavior_events(events_of(spark, sf_dir), job_dir(spark, "curated_events"))


def run_duplicate_behavior_events(spark, sf_dir):
    return quality.duplicate_behavior_events(events_of(spark, sf_dir))


def run_summary_table(spark, sf_dir):
    return summary.summary_table(events_of(spark, sf_dir))


def run_register_behavior_views(spark, sf_dir):
    return views.register_behavior_views(events_of(spark, sf_dir))


def run_behavior_report_run(spark, sf_dir):
    return jobs.behavior_report_run(events_of(spark, sf_dir), job_dir(spark, "behavior_reports"))


def run_behavior_report_run_multipart(spark, sf_dir):
    return jobs.behavior_report_run(
        events_of(spark, sf_dir),
        job_dir(spark, "behavior_reports_multipart"),
        single_file=False,
        show_conversion=True,
    )


def run_crawler_free_report_run(spark, sf_dir):
    return crawlers.crawler_free_report_run(events_of(spark, sf_dir), job_dir(spark, "crawler_free_reports"))


def run_erase_accounts(spark, sf_dir):
    work = job_dir(spark, "erased_accounts")
    history, metrics = posixpath.join(work, "history"), posixpath.join(work, "metrics")
    erasure.store_event_history(events_of(spark, sf_dir), history, metrics)
    return erasure.erase_accounts(spark, history, metrics, posixpath.join(work, "erasure"))


def run_write_report_csv(spark, sf_dir):
    report = activity.action_counts(events_of(spark, sf_dir))
    path = posixpath.join(job_dir(spark, "action_count_report"), "sql_basic_action_count")
    write_report(report, path, header=True, single_file=False)
    return read_report(spark, path, report.schema)


def run_write_report_single_file(spark, sf_dir):
    report = activity.hourly_activity(events_of(spark, sf_dir))
    path = posixpath.join(job_dir(spark, "hourly_report"), "sql_basic_hourly_behavior")
    write_report(report, path, header=True, single_file=True)
    return read_report(spark, path, report.schema)


# Sketches, baskets and models.

def run_approx_item_buyers(spark, sf_dir):
    return sketches.approx_item_buyers(events_of(spark, sf_dir))


def run_approx_top_clicked_items(spark, sf_dir):
    return sketches.approx_top_clicked_items(events_of(spark, sf_dir))


def run_user_activity_quantiles(spark, sf_dir):
    return sketches.user_activity_quantiles(events_of(spark, sf_dir))


def run_approx_daily_active_users(spark, sf_dir):
    return sketches.approx_daily_active_users(events_of(spark, sf_dir))


def run_frequent_item_pairs(spark, sf_dir):
    return baskets.frequent_item_pairs(events_of(spark, sf_dir))


def run_co_purchase_rules(spark, sf_dir):
    return baskets.co_purchase_rules(events_of(spark, sf_dir))


def run_co_purchase_components(spark, sf_dir):
    return graph.co_purchase_components(events_of(spark, sf_dir))


def run_user_segments(spark, sf_dir):
    return models.user_segments(events_of(spark, sf_dir))


def run_item_recommendations(spark, sf_dir):
    return models.item_recommendations(events_of(spark, sf_dir))


def run_purchase_propensity(spark, sf_dir):
    return models.purchase_propensity(events_of(spark, sf_dir))


def run_rolling_active_users(spark, sf_dir):
    return audiences.rolling_active_users(events_of(spark, sf_dir))


def run_activity_cube(spark, sf_dir):
    return audiences.activity_cube(events_of(spark, sf_dir))


def run_category_audience_overlap(spark, sf_dir):
    return audiences.category_audience_overlap(events_of(spark, sf_dir))


def run_purchase_attribution(spark, sf_dir):
    return journeys.purchase_attribution(events_of(spark, sf_dir))


def run_time_to_next_purchase(spark, sf_dir):
    return journeys.time_to_next_purchase(events_of(spark, sf_dir))


def run_purchase_path_patterns(spark, sf_dir):
    return journeys.purchase_path_patterns(events_of(spark, sf_dir))


def run_similar_items(spark, sf_dir):
    return baskets.similar_items(events_of(spark, sf_dir))


# Access log analyses.

def run_read_access_log(spark, sf_dir):
    return parsed_log_of(spark, sf_dir).drop("line", "well_formed")


def run_popular_videos(spark, sf_dir):
    return videos.popular_videos(parsed_log_of(spark, sf_dir))


def run_top_traffic_videos(spark, sf_dir):
    return videos.top_traffic_videos(parsed_log_of(spark, sf_dir))


def run_daily_top_videos(spark, sf_dir):
    return videos.daily_top_videos(parsed_log_of(spark, sf_dir))


def run_video_unique_visitors(spark, sf_dir):
    return videos.video_unique_visitors(parsed_log_of(spark, sf_dir))


def run_video_traffic_by_hour(spark, sf_dir):
    return videos.video_traffic_by_hour(parsed_log_of(spark, sf_dir))


def run_video_traffic_anomalies(spark, sf_dir):
    return videos.video_traffic_anomalies(parsed_log_of(spark, sf_dir))


def run_approx_video_unique_visitors(spark, sf_dir):
    return sketches.approx_video_unique_visitors(parsed_log_of(spark, sf_dir))


def run_malformed_log_lines(spark, sf_dir):
    return videos.malformed_log_lines(parsed_log_of(spark, sf_dir))


def run_access_log_ingest(spark, sf_dir):
    return jobs.access_log_ingest(log_lines_of(spark, sf_dir), job_dir(spark, "access_log"))


def run_video_report_run(spark, sf_dir):
    return jobs.video_report_run(parsed_log_of(spark, sf_dir), job_dir(spark, "video_report"))
