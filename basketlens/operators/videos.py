"""Video popularity from the parsed access log.

Inputs are the typed rows of ``parse_access_log``. A few videos take a large
share of requests, so every count is a partial-then-final aggregation; per-day
rankings use ``row_number() <= n``, which Spark plans with a partial
``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.sources.access_log import is_valid_time


def _video_rows(log: DataFrame) -> DataFrame:
    return log.where(F.col("video_id").isNotNull())


def video_visits(log: DataFrame) -> DataFrame:
    """Per video: requests (repeats counted) and summed non-NULL traffic (NULL if none)."""
    return _video_rows(log).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("visit_count"), F.sum("traffic").alias("total_traffic")
    )


def popular_videos(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested videos; ties by smaller video_id."""
    return video_visits(log).orderBy(F.desc("visit_count"), F.asc("video_id")).limit(n)


def top_traffic_videos(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` videos that served the most bytes (known traffic only), with their requests.

    Videos whose every request has unknown traffic are left out; ties by smaller video_id.
    """
    return (
        video_visits(log)
        .where(F.col("total_traffic").isNotNull())
        .orderBy(F.desc("total_traffic"), F.asc("video_id"))
        .limit(n)
    )


def daily_top_videos(log: DataFrame, n: int = 3) -> DataFrame:
    """For each log date, the ``n`` most requested videos with their rank from 1."""
    per_day = (
        _video_rows(log)
        .where(F.col("log_date").isNotNull())
        .groupBy("log_date", "video_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    order = Window.partitionBy("log_date").orderBy(F.desc("visit_count"), F.asc("video_id"))
    return (
        per_day.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(n))
        .select("log_date", "rank", "video_id", "visit_count")
    )


def video_unique_visitors(log: DataFrame) -> DataFrame:
    """Per video: requests and exact distinct client addresses (non-NULL ip text)."""
    per_ip = (
        _video_rows(log)
        .groupBy("video_id", "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_ip.groupBy("video_id").agg(
        F.sum("n").alias("visit_count"), F.count("ip").alias("visitor_count")
    )


def video_traffic_by_hour(log: DataFrame) -> DataFrame:
    """Video requests and summed traffic per hour of log_time ('00' to '23', NULL if invalid)."""
    hour = F.when(is_valid_time(F.col("log_time")), F.substring("log_time", 1, 2))
    return (
        _video_rows(log)
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("request_count"), F.sum("traffic").alias("total_traffic"))
        .orderBy(F.asc_nulls_first("hour"))
    )


def video_traffic_anomalies(log: DataFrame, limit: float = 4.0) -> DataFrame:
    """Hours of a date with far more or fewer video requests than usual for that hour of day.

    Usual is the median over all dates with requests, an hour without any counting
    as 0. An hour is reported when its distance from that is over ``limit`` times the
    median distance. Requests are counted first; what follows has 24 rows for each date.
    """
    hour = F.when(is_valid_time(F.col("log_time")), F.substring("log_time", 1, 2))
    timed = _video_rows(log).select("log_date", hour.alias("hour")).dropna()
    counts = timed.groupBy("log_date", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0")))
    grid = counts.select("log_date").distinct().withColumn("hour", hours).join(counts, ["log_date", "hour"], "left")
    each = Window.partitionBy("hour")
    judged = grid.select("log_date", "hour", F.coalesce("n", F.lit(0)).alias("request_count"))
    judged = judged.withColumn("usual_count", F.median("request_count").over(each))
    distance = F.abs(F.col("request_count") - F.col("usual_count"))
    judged = judged.withColumn("deviation", F.median(distance).over(each))
    return judged.where(distance > limit * F.col("deviation"))


def malformed_log_lines(parsed: DataFrame) -> DataFrame:
    """Lines of ``parse_access_log`` output that are not well formed, unchanged."""
    return parsed.where(~F.col("well_formed")).select("line")


def well_formed_log_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the well-formed lines of ``parse_access_log`` output."""
    return parsed.where(F.col("well_formed")).drop("line", "well_formed")


# DuckDB reading of the access log with the same token rules, for the reference SQL below.
PARSED_LOG_SQL = r"""
WITH tok AS (
  SELECT line,
         CASE WHEN regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+')
         END AS t
  FROM access_log
), f AS (
  SELECT line, t, t[1] AS d, t[2] AS tm, t[3] AS url, t[4] AS tr, t[5] AS ip FROM tok
), typed AS (
  SELECT line,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS log_date,
         tm AS log_time, url,
         CASE WHEN regexp_full_match(tr, '[0-9]+') THEN TRY_CAST(tr AS BIGINT) END AS traffic,
         ip,
         TRY_CAST(NULLIF(regexp_extract(
             regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#]*)?', 1),
             '^/video/([0-9]+)/?$', 1), '') AS BIGINT) AS video_id,
         len(t) = 5 AS five,
         tm, tr
  FROM f
)
SELECT line, log_date, log_time, url, traffic, ip, video_id,
       coalesce(five AND log_date IS NOT NULL
                AND regexp_full_match(tm, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                AND (regexp_full_match(tr, '[0-9]+') OR tr = '-'), false) AS well_formed
FROM typed
"""

READ_ACCESS_LOG_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT log_date, log_time, url, traffic, ip, video_id FROM p
"""

POPULAR_VIDEOS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT video_id, count(*) AS visit_count, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM p WHERE video_id IS NOT NULL
GROUP BY video_id ORDER BY visit_count DESC, video_id ASC LIMIT 10
"""

DAILY_TOP_VIDEOS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
c AS (
  SELECT log_date, video_id, count(*) AS visit_count FROM p
  WHERE video_id IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL
), r AS (
  SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date
           ORDER BY visit_count DESC, video_id ASC) AS INTEGER) AS rank, video_id, visit_count
  FROM c
)
SELECT * FROM r WHERE rank <= 3
"""

VIDEO_UNIQUE_VISITORS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT video_id, count(*) AS visit_count, count(DISTINCT ip) AS visitor_count
FROM p WHERE video_id IS NOT NULL GROUP BY video_id
"""

VIDEO_TRAFFIC_BY_HOUR_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT CASE WHEN regexp_full_match(log_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN substr(log_time, 1, 2) END AS hour,
       count(*) AS request_count, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM p WHERE video_id IS NOT NULL GROUP BY 1
"""

MALFORMED_LOG_LINES_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT line FROM p WHERE NOT well_formed
"""

ACCESS_LOG_INGEST_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT log_date, log_time, url, traffic, ip, video_id FROM p WHERE well_formed
"""

VIDEO_VISITS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT video_id, count(*) AS visit_count, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM p WHERE video_id IS NOT NULL GROUP BY video_id
"""

TOP_TRAFFIC_VIDEOS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT video_id, count(*) AS visit_count, CAST(sum(traffic) AS BIGINT) AS total_traffic
FROM p WHERE video_id IS NOT NULL
GROUP BY video_id HAVING sum(traffic) IS NOT NULL
ORDER BY total_traffic DESC, video_id ASC LIMIT 10
"""

VIDEO_TRAFFIC_ANOMALIES_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
v AS (
  SELECT log_date, substr(log_time, 1, 2) AS hour FROM p
  WHERE video_id IS NOT NULL AND log_date IS NOT NULL
    AND regexp_full_match(log_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), g AS (
  SELECT d.log_date, h.hour, (SELECT count(*) FROM v WHERE v.log_date = d.log_date AND v.hour = h.hour) AS request_count
  FROM (SELECT DISTINCT log_date FROM v) d, (SELECT format('{{:02d}}', range) AS hour FROM range(24)) h
), u AS (SELECT hour, median(request_count) AS usual_count FROM g GROUP BY hour),
m AS (
  SELECT hour, any_value(usual_count) AS usual_count, median(abs(request_count - usual_count)) AS deviation
  FROM g JOIN u USING (hour) GROUP BY hour
)
SELECT log_date, hour, request_count, usual_count, deviation
FROM g JOIN m USING (hour) WHERE abs(request_count - usual_count) > 4 * deviation
"""
