"""Feed quality: per landing file counts of bad, repaired, dropped, repeated and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import epoch_seconds
from ..sources.feeds import file_date
from .od import Feeds
from .feed_sql import GPS_PARSED_CTE, METER_PARSED_CTE, with_ctes

# Lines whose texts one task compares.
TASK_LINES = 200_000


def _feed_lines(fd: Feeds) -> DataFrame:
    """Both parsed feeds in one shape: feed, src_file, recv_ts, value, status, event time."""
    gps = fd.gps.select(F.lit("gps").alias("feed"), "src_file", "recv_ts", "value", "status", F.col("fix_ts").alias("event_ts"))
    meter = fd.meter.select(
        F.lit("meter").alias("feed"), "src_file", "recv_ts", "value", "status", F.col("dropoff_ts").alias("event_ts")
    )
    return gps.unionByName(meter)


def quality_summary(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Counts per feed and landing file.

    A task that counts different texts holds them all. With ``tasks``, lines are
    first dealt out by text to that many, so that each holds a bounded share.
    """
    s = F.col("status")
    if tasks:
        lines = lines.select("feed", "src_file", "value", "status").repartition(tasks, "feed", "src_file", "value")
    return lines.groupBy("feed", "src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == "bad", 1)).alias("bad"),
        F.count(F.when(s == "repaired", 1)).alias("repaired"),
        F.count(F.when(s == "dropped", 1)).alias("dropped"),
        (F.count(F.lit(1)) - F.countDistinct("value")).alias("repeats"),
    )


def lateness(lines: DataFrame) -> DataFrame:
    good = lines.where(F.col("status") != "bad")
    late = F.to_date("event_ts") < file_date(F.col("src_file"))
    delay = epoch_seconds(F.col("recv_ts")) - epoch_seconds(F.col("event_ts"))
    return good.groupBy("feed", "src_file").agg(
        F.count(F.lit(1)).alias("good_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(delay).alias("max_delay_s"),
    )


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, bad, repaired, dropped and repeated lines per feed and landing file."""
    fd = Feeds.at(spark, root)
    lines = fd.gps_raw.count() + fd.meter_raw.count()
    return quality_summary(_feed_lines(fd), tasks=max(8, lines // TASK_LINES))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Good lines, lines of an earlier day and the longest landing delay per file."""
    return lateness(_feed_lines(Feeds.at(spark, root)))


# ---------------------------------------------------------------- DuckDB statements of the same rules

_LINES = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE).rstrip() + """
, lines AS (
  SELECT 'gps' AS feed, src_file, recv_ts, value, status, fix_ts AS event_ts FROM gps_lines
  UNION ALL
  SELECT 'meter', src_file, recv_ts, value, status, dropoff_ts FROM meter_lines
)
"""

FEED_QUALITY_SUMMARY_SQL = _LINES + """
SELECT feed, src_file, count(*) AS lines, count(*) FILTER (WHERE status = 'bad') AS bad,
       count(*) FILTER (WHERE status = 'repaired') AS repaired,
       count(*) FILTER (WHERE status = 'dropped') AS dropped,
       count(*) - count(DISTINCT value) AS repeats
FROM lines GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = _LINES + """
SELECT feed, src_file, count(*) AS good_lines,
       count(*) FILTER (WHERE CAST(event_ts AS DATE) < strptime(regexp_extract(src_file, '([0-9]{8})', 1), '%Y%m%d')::DATE) AS late_lines,
       max(CAST(floor(epoch(recv_ts)) AS BIGINT) - CAST(epoch(event_ts) AS BIGINT)) AS max_delay_s
FROM lines WHERE status <> 'bad' GROUP BY 1, 2
"""
