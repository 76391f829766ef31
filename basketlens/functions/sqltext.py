"""DuckDB SQL fragments used by the reference SQL that tests compare the jobs with.

The reference SQL runs over DuckDB views named after the stored tables. These
fragments spell the shared definitions (usable timestamp, UTC hour and date,
rounded percentage) once, in DuckDB's dialect, and on purpose by a different
route than the Spark expressions: timestamps via ``make_timestamp`` and
rounding via the decimal form of the double.
"""

from __future__ import annotations


def usable_ts_sql(ts: str = '"timestamp"') -> str:
    return f"({ts} BETWEEN -62135596800 AND 253402300799)"


def utc_hour_sql(ts: str = '"timestamp"') -> str:
    return f"(CASE WHEN {usable_ts_sql(ts)} THEN strftime(make_timestamp({ts} * 1000000), '%H') END)"


def utc_date_sql(ts: str = '"timestamp"') -> str:
    return f"(CASE WHEN {usable_ts_sql(ts)} THEN CAST(make_timestamp({ts} * 1000000) AS DATE) END)"


def pct_sql(n: str, d: str) -> str:
    """100 * n / d rounded half up on the shortest decimal form of the double; NULL when d = 0."""
    return (
        f"CAST(round(CAST(CAST(({n}) / NULLIF({d}, 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2)"
        " AS DOUBLE)"
    )
