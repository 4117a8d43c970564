"""Analyses of the cleaned GPS tracks alone.

All of them work on the distinct cleaned fixes of every date, ordered per
plate by ``(fix_ts, lon, lat)``. Consecutive-fix work goes through
:mod:`tripflow.operators.sequence`, so a plate with a very long track is
split over time buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import NANSHAN, Box, haversine_km
from ..functions.timecols import hour_start, seconds_between
from ..operators.sequence import DEFAULT_BUCKET_S, prefix_combine, previous_row, time_bucket
from ..operators.zones import with_zone
from ..sources import feeds
from .od import Feeds
from .feed_sql import GPS_PARSED_CTE, haversine_sql, with_ctes

# An implied speed above this, in km/h, marks an impossible jump.
MAX_FIX_SPEED_KMH = 150.0
# Two fixes in the same second further apart than this, in km, are a jump.
MAX_SAME_SECOND_KM = 0.1
# Silences longer than this, in seconds, are signal gaps.
SIGNAL_GAP_S = 600
# Silences longer than this, in seconds, end a reporting session.
SESSION_GAP_S = 1800
# Consecutive in-region fixes at most this far apart, in seconds, count as dwelling.
DWELL_MAX_STEP_S = 300


def fix_pairs(fixes: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each fix with the plate's previous fix as ``prev`` (null for the first)."""
    return previous_row(
        fixes, ["plate"], ["fix_ts", "lon", "lat"], [], time_bucket(F.col("fix_ts"), bucket_s)
    )


def speed_outliers(fixes: DataFrame) -> DataFrame:
    pairs = fix_pairs(fixes).where(F.col("prev").isNotNull())
    km = haversine_km(F.col("prev.lon"), F.col("prev.lat"), F.col("lon"), F.col("lat"))
    dt_s = seconds_between(F.col("prev.fix_ts"), F.col("fix_ts"))
    return (
        pairs.select(
            "plate",
            F.col("prev.fix_ts").alias("from_ts"),
            F.col("prev.lon").alias("from_lon"),
            F.col("prev.lat").alias("from_lat"),
            F.col("fix_ts").alias("to_ts"),
            F.col("lon").alias("to_lon"),
            F.col("lat").alias("to_lat"),
            km.alias("km"),
            dt_s.alias("_dt"),
        )
        .withColumn("speed_kmh", F.when(F.col("_dt") > 0, F.col("km") / (F.col("_dt") / 3600.0)))
        .where(
            ((F.col("_dt") > 0) & (F.col("speed_kmh") > MAX_FIX_SPEED_KMH))
            | ((F.col("_dt") == 0) & (F.col("km") > MAX_SAME_SECOND_KM))
        )
        .drop("_dt")
    )


def signal_gaps(fixes: DataFrame, min_gap_s: int = SIGNAL_GAP_S) -> DataFrame:
    times = fixes.select("plate", "fix_ts").distinct()
    pairs = previous_row(times, ["plate"], ["fix_ts"], [], time_bucket(F.col("fix_ts")))
    gap = seconds_between(F.col("prev.fix_ts"), F.col("fix_ts"))
    return pairs.where(gap > min_gap_s).select(
        "plate",
        F.col("prev.fix_ts").alias("gap_start"),
        F.col("fix_ts").alias("gap_end"),
        gap.alias("gap_s"),
    )


def sessions(fixes: DataFrame, max_silence_s: int = SESSION_GAP_S) -> DataFrame:
    pairs = fix_pairs(fixes)
    starts = F.when(
        F.col("prev").isNull() | (seconds_between(F.col("prev.fix_ts"), F.col("fix_ts")) > max_silence_s),
        F.col("fix_ts"),
    )
    marked = prefix_combine(
        pairs.withColumn("_start", starts).drop("prev"),
        ["plate"],
        ["fix_ts", "lon", "lat"],
        time_bucket(F.col("fix_ts")),
        F.col("_start"),
        "last",
        "session_start",
    )
    return marked.groupBy("plate", "session_start").agg(
        F.max("fix_ts").alias("session_end"), F.count(F.lit(1)).alias("n_fixes")
    )


def latest_positions(fixes: DataFrame) -> DataFrame:
    """Each plate's last fix by ``(fix_ts, lon, lat)``; an aggregate, combined map-side."""
    last = fixes.groupBy("plate").agg(F.max(F.struct("fix_ts", "lon", "lat")).alias("_f"))
    return last.select("plate", "_f.fix_ts", "_f.lon", "_f.lat")


def region_presence(fixes: DataFrame, box: Box = NANSHAN) -> DataFrame:
    return (
        fixes.where(box.contains(F.col("lon"), F.col("lat")))
        .groupBy(hour_start(F.col("fix_ts")).alias("hour_start"))
        .agg(F.countDistinct("plate").alias("vehicles"), F.count(F.lit(1)).alias("fixes"))
    )


def region_dwell(fixes: DataFrame, box: Box = NANSHAN, max_step_s: int = DWELL_MAX_STEP_S) -> DataFrame:
    pairs = fix_pairs(fixes).where(F.col("prev").isNotNull())
    step = seconds_between(F.col("prev.fix_ts"), F.col("fix_ts"))
    both_in = box.contains(F.col("prev.lon"), F.col("prev.lat")) & box.contains(F.col("lon"), F.col("lat"))
    return (
        pairs.where(both_in & (step <= max_step_s))
        .groupBy("plate", F.to_date("prev.fix_ts").alias("fix_date"))
        .agg(F.sum(step).alias("inside_s"))
        .where(F.col("inside_s") > 0)
    )


def daily_tracks(fixes: DataFrame) -> DataFrame:
    """One row per plate and day with the day's fixes in time order.

    A track is one array, as long as a plate's reports of a day; the track of a
    plate that many devices share holds them all.
    """
    return (
        fixes.groupBy("plate", F.to_date("fix_ts").alias("fix_date"))
        .agg(F.array_sort(F.collect_list(F.struct("fix_ts", "lon", "lat"))).alias("track"))
        .select("plate", "fix_date", F.size("track").cast("bigint").alias("n_fixes"), "track")
    )


def zone_hour_vehicles(fixes: DataFrame, zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plates per zone and hour (HyperLogLog++, relative error ``rsd``)."""
    zoned = with_zone(fixes, "lon", "lat", zones).where(F.col("zone_id").isNotNull())
    return zoned.groupBy("zone_id", hour_start(F.col("fix_ts")).alias("hour_start")).agg(
        F.approx_count_distinct("plate", rsd).cast("double").alias("vehicles_est")
    )


# ---------------------------------------------------------------- queries


def _fixes(spark: SparkSession, root: str) -> DataFrame:
    return Feeds.at(spark, root, meter=False).fixes()


def gps_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive fixes of a plate implying an impossible jump."""
    return speed_outliers(_fixes(spark, root))


def gps_signal_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences over ten minutes between consecutive fix times of a plate."""
    return signal_gaps(_fixes(spark, root))


def gps_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Reporting sessions separated by silences over thirty minutes."""
    return sessions(_fixes(spark, root))


def last_known_position(spark: SparkSession, root: str) -> DataFrame:
    """Each plate's latest fix, whatever order the lines landed in."""
    return latest_positions(_fixes(spark, root))


def region_vehicle_presence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles and fixes inside the region box per hour."""
    return region_presence(_fixes(spark, root))


def region_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each plate spent inside the region box per day."""
    return region_dwell(_fixes(spark, root))


def vehicle_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each plate's time-ordered distinct fixes of each day."""
    return daily_tracks(_fixes(spark, root))


def approx_vehicles_per_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per zone and hour, from GPS."""
    return zone_hour_vehicles(_fixes(spark, root), feeds.zones(spark, root))


def approx_heavy_plates(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Plates carrying at least ``support`` of all raw GPS lines.

    Counts are exact: a per-plate count is an aggregation combined map-side,
    so its shuffle holds one row per plate and partition whatever the skew.
    """
    raw = feeds.gps_feed(spark, root)
    plate = F.substring_index(F.coalesce(F.col("value"), F.lit("")), ",", 1)
    counts = raw.groupBy(plate.alias("plate")).agg(F.count(F.lit(1)).alias("_n"))
    total = raw.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(support) * total).select(
        "plate", F.col("_n").cast("double").alias("est_lines")
    )


# ---------------------------------------------------------------- DuckDB statements of the same rules

_FIXES = with_ctes(GPS_PARSED_CTE)
_ORDERED = _FIXES.rstrip() + """
, ordered AS (
  SELECT plate, fix_ts, lon, lat,
    lag(fix_ts) OVER w AS p_ts, lag(lon) OVER w AS p_lon, lag(lat) OVER w AS p_lat
  FROM fixes WINDOW w AS (PARTITION BY plate ORDER BY fix_ts, lon, lat)
)
"""

GPS_SPEED_OUTLIERS_SQL = _ORDERED + f"""
SELECT plate, from_ts, from_lon, from_lat, to_ts, to_lon, to_lat, km,
       CASE WHEN dt > 0 THEN km / (dt / 3600.0) END AS speed_kmh
FROM (SELECT plate, p_ts AS from_ts, p_lon AS from_lon, p_lat AS from_lat, fix_ts AS to_ts, lon AS to_lon,
             lat AS to_lat, {haversine_sql('p_lon', 'p_lat', 'lon', 'lat')} AS km,
             date_diff('second', p_ts, fix_ts) AS dt
      FROM ordered WHERE p_ts IS NOT NULL)
WHERE (dt > 0 AND km / (dt / 3600.0) > 150) OR (dt = 0 AND km > 0.1)
"""

GPS_SIGNAL_GAPS_SQL = _FIXES + """
SELECT plate, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_s FROM (
  SELECT plate, lag(fix_ts) OVER (PARTITION BY plate ORDER BY fix_ts) AS gap_start, fix_ts AS gap_end
  FROM (SELECT DISTINCT plate, fix_ts FROM fixes)
) WHERE date_diff('second', gap_start, gap_end) > 600
"""

GPS_SESSIONS_SQL = _ORDERED + """
SELECT plate, min(fix_ts) AS session_start, max(fix_ts) AS session_end, count(*) AS n_fixes FROM (
  SELECT *, sum(CASE WHEN p_ts IS NULL OR date_diff('second', p_ts, fix_ts) > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY plate ORDER BY fix_ts, lon, lat ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered
) GROUP BY plate, sid
"""

LAST_KNOWN_POSITION_SQL = _FIXES + """
SELECT plate, fix_ts, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY plate ORDER BY fix_ts DESC, lon DESC, lat DESC) AS rn FROM fixes
) WHERE rn = 1
"""

REGION_VEHICLE_PRESENCE_SQL = _FIXES + """
SELECT date_trunc('hour', fix_ts) AS hour_start, count(DISTINCT plate) AS vehicles, count(*) AS fixes
FROM fixes WHERE lon BETWEEN 113.902 AND 113.99 AND lat BETWEEN 22.481 AND 22.555 GROUP BY 1
"""

REGION_DWELL_TIME_SQL = _ORDERED + """
SELECT plate, CAST(p_ts AS DATE) AS fix_date, sum(date_diff('second', p_ts, fix_ts)) AS inside_s
FROM ordered
WHERE p_ts IS NOT NULL AND date_diff('second', p_ts, fix_ts) <= 300
  AND lon BETWEEN 113.902 AND 113.99 AND lat BETWEEN 22.481 AND 22.555
  AND p_lon BETWEEN 113.902 AND 113.99 AND p_lat BETWEEN 22.481 AND 22.555
GROUP BY 1, 2 HAVING sum(date_diff('second', p_ts, fix_ts)) > 0
"""
