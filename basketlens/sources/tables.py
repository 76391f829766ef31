"""Readers for the stored tables the jobs start from.

Every reader is lazy and selects only named columns, so Catalyst prunes the
Parquet scan to what a job needs and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.schema import as_events

EVENTS_TABLE = "user_behavior"
DROP_TABLE = "behavior_drop"
ACCESS_LOG_TABLE = "access_log"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The behaviour-event table stored as Parquet at ``path``, typed to the five columns."""
    return as_events(spark.read.parquet(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw text lines (column ``line``) stored as Parquet at ``path``."""
    return spark.read.parquet(path).select(F.col("line").cast("string"))
