"""Small helpers shared by the text operators: free column names, stored steps, numbered and kept rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.plans.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(col: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(col, UPPER, UPPER.lower())


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, lengthened until no column has it (Spark compares names without case)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for each row, and the name of that column."""
    name = free_name(docs.columns, "row")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows", "zstd"), name


def keep_rows(own: DataFrame, name: str, rows: DataFrame) -> DataFrame:
    """Rows of ``own`` whose number, in column ``name``, is in column ``row`` of ``rows``; the number is dropped."""
    return own.join(rows.select(F.col("row").alias(name)), name, "left_semi").drop(name)
