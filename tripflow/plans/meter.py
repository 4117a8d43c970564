"""Analyses of the cleaned taximeter trips alone (no GPS needed).

"Trips of every date" are the cleaned trips of each drop-off date, which
equals cleaning all dates at once: the date filter and the distinct both
depend on the drop-off only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import seconds_between
from ..operators import cleaning
from ..operators.sequence import SPAN_BUCKET_S, prefix_combine, time_bucket, top_k
from .od import SERVICE_DATE, Feeds
from .feed_sql import METER_PARSED_CTE, with_ctes

# A break longer than this, in seconds, between trips starts a new shift.
SHIFT_BREAK_S = 7200
# Number of vehicles named per day by the earnings ranking.
TOP_VEHICLES = 20

TRIP_FIELDS = cleaning.TRIP_COLUMNS[1:]


def _duration() -> Column:
    return seconds_between(F.col("pickup_ts"), F.col("dropoff_ts"))


def all_trips(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_trips(Feeds.at(spark, root, gps=False).meter, None)


def daily_stats(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("dropoff_ts").alias("service_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("plate").alias("vehicles"),
        F.sum(F.col("fare_minor") / 100).alias("fare_total"),
        F.sum(F.col("distance_m") / 1000).alias("distance_km_total"),
        F.avg(_duration()).alias("mean_duration_s"),
    )


def vehicle_days(trips: DataFrame) -> DataFrame:
    d = _duration()
    return trips.groupBy("plate", F.to_date("dropoff_ts").alias("service_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_minor") / 100).alias("fare_total"),
        F.sum(F.col("distance_m") / 1000).alias("paid_km"),
        F.sum(F.col("empty_distance_m") / 1000).alias("empty_km"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("hired_s"),
    )


def speed_profile(trips: DataFrame) -> DataFrame:
    d = _duration()
    return (
        trips.where(d > 0)
        .groupBy(F.hour("pickup_ts").alias("pickup_hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg((F.col("distance_m") / 1000) / (d / 3600.0)).alias("mean_speed_kmh"),
            F.avg(d).alias("mean_duration_s"),
        )
    )


def overlaps(trips: DataFrame) -> DataFrame:
    """Pairs of one plate's trips running at the same time.

    Each trip is matched only against trips of the same plate whose pickup
    falls inside it (the later pickup of an overlapping pair always lies
    inside the earlier-starting trip), through an equi-join on plate and
    pickup hour: every trip is listed under each hour it spans, so the
    candidate set is exactly the overlapping pairs' neighbourhood and not all
    pairs of a plate. Ties in pickup time are ordered by the remaining fields.
    """
    good = trips.where(_duration() > 0).withColumn("_key", F.struct(*TRIP_FIELDS))
    spans = good.select(
        "plate",
        F.col("_key").alias("_a"),
        "pickup_ts",
        "dropoff_ts",
        F.explode(
            F.sequence(time_bucket(F.col("pickup_ts"), SPAN_BUCKET_S), time_bucket(F.col("dropoff_ts"), SPAN_BUCKET_S))
        ).alias("_h"),
    )
    starts = good.select(
        "plate",
        F.col("_key").alias("_b"),
        F.col("pickup_ts").alias("b_pickup_ts"),
        F.col("dropoff_ts").alias("b_dropoff_ts"),
        time_bucket(F.col("pickup_ts"), SPAN_BUCKET_S).alias("_h"),
    )
    pairs = spans.join(starts, ["plate", "_h"]).where(
        (F.col("_a") < F.col("_b"))
        & (F.col("b_pickup_ts") < F.col("dropoff_ts"))
        & (F.col("pickup_ts") < F.col("b_dropoff_ts"))
    )
    return pairs.select(
        "plate",
        F.col("pickup_ts").alias("a_pickup_ts"),
        F.col("dropoff_ts").alias("a_dropoff_ts"),
        "b_pickup_ts",
        "b_dropoff_ts",
        seconds_between(
            F.greatest("pickup_ts", "b_pickup_ts"), F.least("dropoff_ts", "b_dropoff_ts")
        ).alias("overlap_s"),
    )


def shifts(trips: DataFrame, break_s: int = SHIFT_BREAK_S) -> DataFrame:
    order = ["pickup_ts", "dropoff_ts", *TRIP_FIELDS[2:]]
    bucket = time_bucket(F.col("pickup_ts"))
    with_latest = prefix_combine(
        trips, ["plate"], order, bucket, F.col("dropoff_ts"), "max", "_latest_before", inclusive=False
    )
    starts = F.when(
        F.col("_latest_before").isNull()
        | (seconds_between(F.col("_latest_before"), F.col("pickup_ts")) > break_s),
        F.col("pickup_ts"),
    )
    marked = prefix_combine(with_latest, ["plate"], order, bucket, starts, "last", "shift_start")
    return marked.groupBy("plate", "shift_start").agg(
        F.max("dropoff_ts").alias("shift_end"),
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_minor") / 100).alias("fare_total"),
    )


def top_earners(vehicle_daily: DataFrame, k: int = TOP_VEHICLES) -> DataFrame:
    """The ``k`` plates with the highest revenue per day (ties by plate)."""
    ranked = top_k(
        vehicle_daily, ["service_date"], [F.desc("fare_total"), F.asc("plate")], k, "vehicle_rank", "plate"
    )
    return ranked.select("service_date", "vehicle_rank", "plate", "fare_total", "trips")


def empty_share(trips: DataFrame) -> DataFrame:
    g = trips.groupBy(
        F.to_date("dropoff_ts").alias("service_date"), F.hour("pickup_ts").alias("pickup_hour")
    ).agg(
        F.sum(F.col("empty_distance_m") / 1000).alias("empty_km"),
        F.sum(F.col("distance_m") / 1000).alias("paid_km"),
    )
    total = F.col("empty_km") + F.col("paid_km")
    return g.withColumn("empty_share", F.when(total != 0, F.col("empty_km") / total))


def duration_percentiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup hour.

    ``percentile_approx`` keeps a bounded summary per group and merges
    summaries map-side; ``accuracy`` bounds the rank error by 1/accuracy.
    """
    d = _duration()
    return trips.groupBy(F.hour("pickup_ts").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(d, 0.5, accuracy).cast("double").alias("duration_p50_s"),
        F.percentile_approx(d, 0.9, accuracy).cast("double").alias("duration_p90_s"),
    )


def trip_lists(trips: DataFrame) -> DataFrame:
    """Each plate's trips of the day in order, as one array."""
    rec = F.struct(*TRIP_FIELDS)
    return (
        trips.groupBy("plate")
        .agg(F.array_sort(F.collect_list(rec)).alias("trips"))
        .select("plate", F.size("trips").cast("bigint").alias("n_trips"), "trips")
    )


def fare_rule_classes(parsed_meter: DataFrame) -> DataFrame:
    def cls(c: Column) -> Column:
        return F.when(c == "repaired", "unscaled").otherwise(c)

    return (
        parsed_meter.where(F.col("status") != "bad")
        .groupBy(
            cls(F.col("status")).alias("lexical_class"),
            cls(F.col("numeric_status")).alias("numeric_class"),
        )
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# ---------------------------------------------------------------- queries


def daily_trip_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trips, vehicles, revenue, paid distance and mean duration per day."""
    return daily_stats(all_trips(spark, root))


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per plate and day: trips, revenue, paid and empty km, seconds under hire."""
    return vehicle_days(all_trips(spark, root))


def hourly_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean paid-trip speed and duration by pickup hour."""
    return speed_profile(all_trips(spark, root))


def trip_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one plate's metered trips that overlap in time."""
    return overlaps(all_trips(spark, root))


def trip_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Working shifts: runs of trips without a break of over two hours."""
    return shifts(all_trips(spark, root))


def top_earning_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest-earning plates of each day."""
    return top_earners(vehicle_days(all_trips(spark, root)))


def empty_running_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of driven distance covered empty, per day and pickup hour."""
    return empty_share(all_trips(spark, root))


def approx_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per pickup hour."""
    return duration_percentiles(all_trips(spark, root))


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each plate's cleaned trips of the service day, ordered."""
    return trip_lists(Feeds.at(spark, root, gps=False).trips(SERVICE_DATE))


def fare_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Meter lines counted by their lexical and numeric fare-rule class."""
    return fare_rule_classes(Feeds.at(spark, root, gps=False).meter)


# ---------------------------------------------------------------- DuckDB statements of the same rules

_ALL = with_ctes(METER_PARSED_CTE)

DAILY_TRIP_STATS_SQL = _ALL + """
SELECT CAST(dropoff_ts AS DATE) AS service_date, count(*) AS trips, count(DISTINCT plate) AS vehicles,
       sum(fare_minor / 100) AS fare_total, sum(distance_m / 1000) AS distance_km_total,
       avg(date_diff('second', pickup_ts, dropoff_ts)) AS mean_duration_s
FROM all_trips GROUP BY 1
"""

VEHICLE_DAILY_SUMMARY_SQL = _ALL + """
SELECT plate, CAST(dropoff_ts AS DATE) AS service_date, count(*) AS trips,
       sum(fare_minor / 100) AS fare_total, sum(distance_m / 1000) AS paid_km,
       sum(empty_distance_m / 1000) AS empty_km,
       coalesce(sum(CASE WHEN date_diff('second', pickup_ts, dropoff_ts) > 0
                         THEN date_diff('second', pickup_ts, dropoff_ts) END), 0) AS hired_s
FROM all_trips GROUP BY 1, 2
"""

HOURLY_SPEED_PROFILE_SQL = _ALL + """
SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg((distance_m / 1000) / (date_diff('second', pickup_ts, dropoff_ts) / 3600.0)) AS mean_speed_kmh,
       avg(date_diff('second', pickup_ts, dropoff_ts)) AS mean_duration_s
FROM all_trips WHERE date_diff('second', pickup_ts, dropoff_ts) > 0 GROUP BY 1
"""

TOP_EARNING_VEHICLES_SQL = with_ctes(METER_PARSED_CTE) + """
SELECT service_date, vehicle_rank, plate, fare_total, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_date ORDER BY fare_total DESC, plate) AS INTEGER) AS vehicle_rank
  FROM (SELECT plate, CAST(dropoff_ts AS DATE) AS service_date, sum(fare_minor / 100) AS fare_total, count(*) AS trips
        FROM all_trips GROUP BY 1, 2)
) WHERE vehicle_rank <= 20
"""

EMPTY_RUNNING_SHARE_SQL = _ALL + """
SELECT service_date, pickup_hour, empty_km, paid_km,
       CASE WHEN empty_km + paid_km <> 0 THEN empty_km / (empty_km + paid_km) END AS empty_share
FROM (SELECT CAST(dropoff_ts AS DATE) AS service_date, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
             sum(empty_distance_m / 1000) AS empty_km, sum(distance_m / 1000) AS paid_km
      FROM all_trips GROUP BY 1, 2)
"""

FARE_RULE_AUDIT_SQL = _ALL + """
SELECT CASE WHEN status = 'repaired' THEN 'unscaled' ELSE status END AS lexical_class,
       CASE WHEN numeric_status = 'repaired' THEN 'unscaled' ELSE numeric_status END AS numeric_class,
       count(*) AS lines
FROM meter_lines WHERE status <> 'bad' GROUP BY 1, 2
"""

TRIP_OVERLAPS_SQL = _ALL + """
, good AS (SELECT * FROM all_trips WHERE date_diff('second', pickup_ts, dropoff_ts) > 0)
SELECT a.plate, a.pickup_ts AS a_pickup_ts, a.dropoff_ts AS a_dropoff_ts,
       b.pickup_ts AS b_pickup_ts, b.dropoff_ts AS b_dropoff_ts,
       date_diff('second', greatest(a.pickup_ts, b.pickup_ts), least(a.dropoff_ts, b.dropoff_ts)) AS overlap_s
FROM good a JOIN good b ON a.plate = b.plate
 AND (a.pickup_ts, a.dropoff_ts, a.unit_price_minor, a.distance_m, a.meter_time, a.fare_minor, a.empty_distance_m)
   < (b.pickup_ts, b.dropoff_ts, b.unit_price_minor, b.distance_m, b.meter_time, b.fare_minor, b.empty_distance_m)
 AND a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
"""
