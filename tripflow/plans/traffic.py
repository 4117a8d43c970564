"""Traffic as the taxis see it: speeds, drive times and rides without a taximeter line.

All of it works on *probes*: one row per plate and second with the hire flag that
the device sent. Work along a plate's timeline is split over time buckets, so a
plate shared by very many devices never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import band_of_hour
from ..functions.geo import NANSHAN, Box, haversine_km, on_earth
from ..functions.timecols import hour_start, seconds_between
from ..operators import cleaning
from ..operators.reach import least_costs
from ..operators.sequence import prefix_combine, previous_row, time_bucket
from ..operators.zones import with_zone
from ..sources import feeds
from .feed_sql import (
    GPS_PARSED_CTE,
    METER_PARSED_CTE,
    NEAREST_ENDS_CTE,
    OD_FROM_MATCHED,
    TRIPS_ALL_DAYS_CTE,
    haversine_sql,
    with_ctes,
    zone_of_sql,
)
from .matching import ALL_DATES
from .od import Feeds, all_dates_od

# Field of a GPS line with the hire flag, and its two values.
HIRE_FIELD, OCCUPIED, VACANT = 7, "1", "0"
# A move joins two probes at most this far apart, in seconds, at no more than this speed.
MOVE_MAX_S = 300
MOVE_MAX_KMH = 150.0
# Map cells per degree.
CELLS_PER_DEGREE = 100
# Occupied probes further apart than this, in seconds, belong to different rides.
RIDE_MAX_SILENCE_S = 600
# Shorter rides, in seconds, are left out.
RIDE_MIN_S = 120


def probes(parsed_gps: DataFrame) -> DataFrame:
    """``plate, fix_ts, lon, lat, occupied``: one row per plate and second with a hire flag.

    Cleaned and repaired lines count when their position is on the map and the
    flag is known. A second is occupied if any of its lines is; it is placed at
    its first position by longitude, then latitude.
    """
    flag = F.trim(F.get(F.split("value", ",", HIRE_FIELD + 2), HIRE_FIELD))
    lines = cleaning.located_lines(parsed_gps, flag.alias("_flag")).where(
        F.col("_flag").isin(OCCUPIED, VACANT) & on_earth(F.col("lon"), F.col("lat"))
    )
    return (
        lines.groupBy("plate", "fix_ts")
        .agg(F.min(F.struct("lon", "lat")).alias("_p"), F.max(F.col("_flag") == OCCUPIED).alias("occupied"))
        .select("plate", "fix_ts", "_p.lon", "_p.lat", "occupied")
    )


def moves(seen: DataFrame, max_s: int = MOVE_MAX_S, max_kmh: float = MOVE_MAX_KMH) -> DataFrame:
    """Moves of occupied taxis from one probe to the next, placed where and when they begin.

    ``plate, fix_ts, cell_x, cell_y, km, drive_s``; longer silences and
    impossible speeds are left out.
    """
    pairs = previous_row(seen, ["plate"], ["fix_ts"], ["lon", "lat", "occupied"], time_bucket(F.col("fix_ts")))
    prev = F.col("prev")
    steps = pairs.where(prev["occupied"] & F.col("occupied")).select(
        "plate",
        prev["fix_ts"].alias("fix_ts"),
        F.floor(prev["lon"] * CELLS_PER_DEGREE).alias("cell_x"),
        F.floor(prev["lat"] * CELLS_PER_DEGREE).alias("cell_y"),
        haversine_km(prev["lon"], prev["lat"], F.col("lon"), F.col("lat")).alias("km"),
        seconds_between(prev["fix_ts"], F.col("fix_ts")).alias("drive_s"),
    )
    return steps.where((F.col("drive_s") <= max_s) & (F.col("km") / F.col("drive_s") * 3600 <= max_kmh))


def speed_map(driven: DataFrame) -> DataFrame:
    """Vehicles, kilometres, seconds and mean speed per map cell and hour."""
    return (
        driven.groupBy("cell_x", "cell_y", hour_start(F.col("fix_ts")).alias("hour_start"))
        .agg(F.countDistinct("plate").alias("vehicles"), F.sum("km").alias("km"), F.sum("drive_s").alias("drive_s"))
        .withColumn("speed_kmh", F.col("km") / F.col("drive_s") * 3600)
    )


def reach_times(driven: DataFrame, start: Box = NANSHAN) -> DataFrame:
    """Least seconds from the cells of ``start`` to every cell that can be reached, per hour band.

    Ways lead through cells that share a side, each crossed at the band's mean
    speed there. Cells without movement in a band are closed in it.
    """
    speeds = (
        driven.groupBy(band_of_hour(F.hour("fix_ts")).alias("band"), "cell_x", "cell_y")
        .agg((F.sum("km") / F.sum("drive_s")).alias("km_s"))
        .where(F.col("km_s") > 0)
    )

    def middle(cell: str, step: int = 0):
        return (F.col(cell) + 0.5 + step) / CELLS_PER_DEGREE

    lon, lat = middle("cell_x"), middle("cell_y")
    cells = speeds.select(
        "band",
        F.col("cell_x").alias("x"),
        F.col("cell_y").alias("y"),
        (haversine_km(lon, lat, middle("cell_x", 1), lat) / 2 / F.col("km_s")).alias("across_x"),
        (haversine_km(lon, lat, lon, middle("cell_y", 1)) / 2 / F.col("km_s")).alias("across_y"),
        start.contains(lon, lat).alias("start"),
    )
    return least_costs(cells, "band").select(
        "band", F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), F.col("cost").alias("reach_s")
    )


def rides(seen: DataFrame, max_silence_s: int = RIDE_MAX_SILENCE_S) -> DataFrame:
    """Unbroken runs of occupied probes: ``plate, ride_start, ride_end, duration_s, probes``."""
    pairs = previous_row(seen, ["plate"], ["fix_ts"], ["occupied"], time_bucket(F.col("fix_ts")))
    goes_on = F.col("prev.occupied") & (seconds_between(F.col("prev.fix_ts"), F.col("fix_ts")) <= max_silence_s)
    begins = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("fix_ts"))
    occupied = pairs.where("occupied").select("plate", "fix_ts", begins.alias("_begins"))
    marked = prefix_combine(
        occupied, ["plate"], ["fix_ts"], time_bucket(F.col("fix_ts")), F.col("_begins"), "last", "ride_start"
    )
    return (
        marked.groupBy("plate", "ride_start")
        .agg(F.max("fix_ts").alias("ride_end"), F.count(F.lit(1)).alias("probes"))
        .select(
            "plate", "ride_start", "ride_end", seconds_between(F.col("ride_start"), F.col("ride_end")).alias("duration_s"), "probes"
        )
    )


def uncovered(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """``runs`` (``plate, ride_start, ride_end``) that share no moment with a span of their plate.

    ``spans`` has ``plate, begins, ends``. Of the spans begun by a ride's end,
    the last to end decides: a running maximum, so no ride meets its plate's spans.
    """
    ride = F.struct(*[c for c in runs.columns if c != "plate"])
    events = spans.select(
        "plate", F.col("begins").alias("_at"), F.lit(0).alias("_kind"), F.col("ends").alias("_until")
    ).unionByName(
        runs.select("plate", F.col("ride_end").alias("_at"), F.lit(1).alias("_kind"), ride.alias("_ride")),
        allowMissingColumns=True,
    )
    timeline = prefix_combine(
        events, ["plate"], ["_at", "_kind"], time_bucket(F.col("_at")), F.col("_until"), "max", "_covered_until"
    )
    open_ride = F.col("_covered_until").isNull() | (F.col("_covered_until") < F.col("_ride.ride_start"))
    return timeline.where((F.col("_kind") == 1) & open_ride).select("plate", "_ride.*")


def unmetered(seen: DataFrame, parsed_meter: DataFrame, min_s: int = RIDE_MIN_S) -> DataFrame:
    """Rides of at least ``min_s`` seconds that no taximeter line of the plate touches.

    A line counts by its two valid times alone, whichever comes first.
    """
    spans = parsed_meter.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()).select(
        "plate", F.least("pickup_ts", "dropoff_ts").alias("begins"), F.greatest("pickup_ts", "dropoff_ts").alias("ends")
    )
    return uncovered(rides(seen).where(F.col("duration_s") >= min_s), spans)


def supply_and_demand(seen: DataFrame, od: DataFrame, zones: DataFrame) -> DataFrame:
    """Vacant vehicles against pickups per zone and hour; a missing side counts 0."""
    vacant = (
        with_zone(seen.where(~F.col("occupied")), "lon", "lat", zones)
        .groupBy("zone_id", hour_start(F.col("fix_ts")).alias("hour_start"))
        .agg(F.countDistinct("plate").alias("vacant_vehicles"))
    )
    wanted = (
        with_zone(od, "pickup_lon", "pickup_lat", zones)
        .groupBy("zone_id", hour_start(F.col("pickup_ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )
    both = vacant.where(F.col("zone_id").isNotNull()).join(
        wanted.where(F.col("zone_id").isNotNull()), ["zone_id", "hour_start"], "full_outer"
    )
    return both.fillna(0, ["vacant_vehicles", "pickups"]).withColumn(
        "pickups_per_vehicle", F.when(F.col("vacant_vehicles") > 0, F.col("pickups") / F.col("vacant_vehicles"))
    )


# ---------------------------------------------------------------- queries


def traffic_speed_map(spark: SparkSession, root: str) -> DataFrame:
    """How fast occupied taxis move in each map cell and hour."""
    return speed_map(moves(probes(Feeds.at(spark, root, meter=False).gps)))


def region_reach_times(spark: SparkSession, root: str) -> DataFrame:
    """Drive time from the region to every part of the city in each hour band."""
    return reach_times(moves(probes(Feeds.at(spark, root, meter=False).gps)))


def unmetered_rides(spark: SparkSession, root: str) -> DataFrame:
    """Rides that GPS reports as occupied but no taximeter line covers."""
    fd = Feeds.at(spark, root)
    return unmetered(probes(fd.gps), fd.meter)


def zone_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Vacant taxis against pickups per zone and hour, over all service dates."""
    fd = Feeds.at(spark, root)
    return supply_and_demand(probes(fd.gps), all_dates_od(fd, ALL_DATES), feeds.zones(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same rules

PROBES_CTE = """
flagged AS (
  SELECT CASE WHEN status = 'repaired' THEN substr(plate, 1, 7) ELSE plate END AS plate, fix_ts,
         CASE WHEN status = 'repaired' THEN lon * 10 ELSE lon END AS lon,
         CASE WHEN status = 'repaired' THEN lat * 10 ELSE lat END AS lat,
         trim(string_split(value, ',')[8]) AS flag
  FROM gps_lines WHERE status IN ('normal', 'repaired')
),
probes AS (
  SELECT plate, fix_ts, bool_or(flag = '1') AS occupied, min({'lon': lon, 'lat': lat}) AS p
  FROM flagged
  WHERE flag IN ('0', '1') AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
  GROUP BY plate, fix_ts
),
steps AS (
  SELECT plate, fix_ts, occupied, p.lon AS lon, p.lat AS lat,
         lag(fix_ts) OVER w AS prev_ts, lag(occupied) OVER w AS prev_occupied,
         lead(fix_ts) OVER w AS next_ts, lead(occupied) OVER w AS next_occupied, lead(p) OVER w AS next_p
  FROM probes WINDOW w AS (PARTITION BY plate ORDER BY fix_ts)
)
"""

TRAFFIC_SPEED_MAP_SQL = with_ctes(GPS_PARSED_CTE, PROBES_CTE).rstrip() + f"""
, driven AS (
  SELECT *, {haversine_sql('lon', 'lat', 'next_p.lon', 'next_p.lat')} AS km, date_diff('second', fix_ts, next_ts) AS s
  FROM steps WHERE occupied AND next_occupied
)
SELECT CAST(floor(lon * 100) AS BIGINT) AS cell_x, CAST(floor(lat * 100) AS BIGINT) AS cell_y,
       date_trunc('hour', fix_ts) AS hour_start, count(DISTINCT plate) AS vehicles, sum(km) AS km,
       CAST(sum(s) AS BIGINT) AS drive_s, sum(km) / sum(s) * 3600 AS speed_kmh
FROM driven WHERE s <= 300 AND km / s * 3600 <= 150 GROUP BY 1, 2, 3
"""

UNMETERED_RIDES_SQL = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, PROBES_CTE).rstrip() + """
, numbered AS (
  SELECT plate, fix_ts, occupied,
         sum(CASE WHEN occupied AND prev_occupied AND date_diff('second', prev_ts, fix_ts) <= 600 THEN 0 ELSE 1 END)
           OVER (PARTITION BY plate ORDER BY fix_ts) AS ride
  FROM steps
),
rides AS (
  SELECT plate, min(fix_ts) AS ride_start, max(fix_ts) AS ride_end, count(*) AS probes
  FROM numbered WHERE occupied GROUP BY plate, ride
)
SELECT plate, ride_start, ride_end, date_diff('second', ride_start, ride_end) AS duration_s, probes FROM rides r
WHERE date_diff('second', ride_start, ride_end) >= 120 AND NOT EXISTS (
  SELECT 1 FROM meter_lines m
  WHERE m.plate = r.plate AND least(m.pickup_ts, m.dropoff_ts) <= r.ride_end
    AND greatest(m.pickup_ts, m.dropoff_ts) >= r.ride_start AND m.pickup_ts IS NOT NULL AND m.dropoff_ts IS NOT NULL)
"""

ZONE_SUPPLY_DEMAND_SQL = with_ctes(
    GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ALL_DAYS_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED, PROBES_CTE
).rstrip() + f"""
, supply AS (
  SELECT {zone_of_sql('p.lon', 'p.lat')} AS zone_id, date_trunc('hour', fix_ts) AS hour_start, count(DISTINCT plate) AS n
  FROM probes WHERE NOT occupied GROUP BY 1, 2
),
demand AS (
  SELECT {zone_of_sql('pickup_lon', 'pickup_lat')} AS zone_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n
  FROM od GROUP BY 1, 2
)
SELECT coalesce(s.zone_id, d.zone_id) AS zone_id, coalesce(s.hour_start, d.hour_start) AS hour_start,
       coalesce(s.n, 0) AS vacant_vehicles, coalesce(d.n, 0) AS pickups,
       CASE WHEN s.n > 0 THEN coalesce(d.n, 0) / s.n END AS pickups_per_vehicle
FROM (SELECT * FROM supply WHERE zone_id IS NOT NULL) s
FULL OUTER JOIN (SELECT * FROM demand WHERE zone_id IS NOT NULL) d ON s.zone_id = d.zone_id AND s.hour_start = d.hour_start
"""
