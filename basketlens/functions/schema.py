"""The behaviour-event data model shared by every job.

An event table has five nullable columns in a fixed order. Nothing about the
values is enforced: actions outside the four funnel steps, NULLs and header
rows read as data all stay in the table, and each analysis states how it
treats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_COLUMNS = ("user_id", "item_id", "action", "timestamp", "category")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

# The four funnel steps, in funnel order: view, add to favourites, add to basket, purchase.
STEPS = ("click", "collect", "cart", "buy")

# Rank used to order events that share a second: the steps in funnel order, then anything else.
OTHER_ACTION_RANK = len(STEPS) + 1


def step_rank(action: Column, steps=STEPS) -> Column:
    """1-based funnel position of an exactly matching step, else len(steps) + 1."""
    expr = F.lit(len(steps) + 1)
    for i, step in reversed(list(enumerate(steps, start=1))):
        expr = F.when(action == F.lit(step), F.lit(i)).otherwise(expr)
    return expr


def as_events(df: DataFrame) -> DataFrame:
    """Select and type the five event columns, by name, in their fixed order."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields]
    )
