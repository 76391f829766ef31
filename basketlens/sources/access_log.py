"""Web access log lines of the course-video site, turned into typed fields.

A line is ``date time url traffic ip``. Tokens are separated by runs of spaces
or tabs and surrounding whitespace is ignored. Parsing never fails: a field
that does not have its expected shape becomes NULL, and a missing token is
NULL. Every step is a built-in string or regex expression, so parsing runs
inside whole-stage code generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.tables import read_lines

_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_DIGITS = r"^[0-9]+$"
# A video page URL: "scheme://host" then exactly /video/<digits> or /video/<digits>/,
# optionally followed by a query string or fragment.
_VIDEO_URL = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/video/([0-9]+)/?(?:[?#].*)?$"
# The same test on a whole line, with the URL as its third space- or tab-separated token,
# so a filter on the video id needs one regex per line and no tokenizing.
_VIDEO_LINE = (
    r"^[ \t]*[^ \t]+[ \t]+[^ \t]+[ \t]+"
    r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?# \t]*/video/([0-9]+)/?(?:[?#][^ \t]*)?(?:[ \t]|$)"
)

LOG_COLUMNS = ("log_date", "log_time", "url", "traffic", "ip", "video_id")


def _tokens(line: Column) -> Column:
    trimmed = F.regexp_replace(line, r"^[ \t]+|[ \t]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t]+")
    )


def _token(tokens: Column, i: int) -> Column:
    return F.try_element_at(tokens, F.lit(i))


def _digits_to_long(s: Column) -> Column:
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def video_id_of(url: Column) -> Column:
    """The N of a /video/N (or /video/N/) page URL, else NULL. Case and query string count."""
    digits = F.regexp_extract(url, _VIDEO_URL, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


# The first token of a line when it has the shape yyyy-MM-dd.
_DATE_LINE = r"^[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ \t]|$)"


def log_date_of_line(line: Column) -> Column:
    """The line's first token as a DATE when it is a valid yyyy-MM-dd date, else NULL."""
    text = F.regexp_extract(line, _DATE_LINE, 1)
    # Year 0 is no calendar year, and Python has no such date.
    return F.when((text != "") & ~text.startswith("0000"), F.try_to_date(text, "yyyy-MM-dd"))


def video_id_of_line(line: Column) -> Column:
    """The video id of a log line's URL token (see ``video_id_of``), read from the whole line."""
    digits = F.regexp_extract(line, _VIDEO_LINE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_valid_time(s: Column) -> Column:
    return F.coalesce(s.rlike(_TIME), F.lit(False))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed log fields for every line (repeats kept); also keeps ``line`` and ``well_formed``.

    ``well_formed`` holds when the line has exactly five tokens, a valid
    yyyy-MM-dd date, a valid HH:mm:ss time, and digits or '-' as traffic.
    """
    tokenized = lines.select("line", _tokens(F.col("line")).alias("_t"))
    t = F.col("_t")
    tm, url, traffic = _token(t, 2), _token(t, 3), _token(t, 4)
    log_date = log_date_of_line(F.col("line"))
    well_formed = (
        (F.size(t) == 5)
        & log_date.isNotNull()
        & is_valid_time(tm)
        & (traffic.rlike(_DIGITS) | (traffic == "-"))
    )
    return tokenized.select(
        "line",
        log_date.alias("log_date"),
        tm.alias("log_time"),
        url.alias("url"),
        _digits_to_long(traffic).alias("traffic"),
        _token(t, 5).alias("ip"),
        video_id_of_line(F.col("line")).alias("video_id"),
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
    )


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """The access-log line table at ``path`` as typed fields, one row per line."""
    return parse_access_log(read_lines(spark, path)).select(*LOG_COLUMNS)


def read_access_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw access-log text files at ``path`` (one line per row) as typed fields."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_access_log(lines).select(*LOG_COLUMNS)
