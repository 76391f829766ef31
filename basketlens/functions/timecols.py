"""Calendar columns derived from epoch-second timestamps.

Timestamps are BIGINT seconds after 1970-01-01 00:00 UTC. A value is usable
when it is non-NULL and its instant falls within the years 1 to 9999 (UTC);
millisecond values land tens of thousands of years ahead and are not usable.
Dates and hours are taken in an explicit zone, never the session zone, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second of the years 1 to 9999 in UTC.
MIN_USABLE_SECOND = -62135596800
MAX_USABLE_SECOND = 253402300799

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "ETC/GMT", "+00:00")


def usable(ts: Column) -> Column:
    """True when ``ts`` is a timestamp in seconds within the years 1 to 9999."""
    return ts.between(MIN_USABLE_SECOND, MAX_USABLE_SECOND)


def usable_or_null(ts: Column) -> Column:
    return F.when(usable(ts), ts)


def _wall_clock(ts: Column, tz: str) -> Column:
    """TIMESTAMP_NTZ of the wall-clock time in ``tz``; independent of the session zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    utc = F.timestamp_add("SECOND", usable_or_null(ts), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of the instant in ``tz``; NULL for an unusable timestamp."""
    if _is_utc(tz):
        # Integer arithmetic: no timestamp objects, and exact for every usable second.
        days = F.floor(usable_or_null(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
        return F.date_from_unix_date(days)
    return F.to_date(_wall_clock(ts, tz))


def local_hour(ts: Column, tz: str = "UTC") -> Column:
    """Two-digit hour of day, '00' to '23', in ``tz``; NULL for an unusable timestamp."""
    if _is_utc(tz):
        hour = F.floor(F.pmod(usable_or_null(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR))
    else:
        hour = F.hour(_wall_clock(ts, tz))
    return F.lpad(hour.cast("string"), 2, "0")
