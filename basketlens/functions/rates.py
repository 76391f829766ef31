"""Percentages and deterministic ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double, rounded half up to two decimals.

    Divides first and then scales, so 23 of 160 gives 14.37. Spark rounds a double
    on its shortest decimal form. A zero (or NULL) denominator gives NULL instead
    of an error.
    """
    return F.round(F.try_divide(numerator, denominator) * F.lit(100), 2)
