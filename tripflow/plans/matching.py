"""Analyses of how trips meet the GPS tracks: match quality, paths, coverage.

Paths need the fixes that fall inside a trip's time span: a range join. It is run as an equi-join on plate and hour bucket (each trip is
listed under every hour it spans) followed by the exact time test, so each
fix meets only the few trips of its own vehicle and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.timecols import seconds_between
from ..operators import cleaning
from ..operators.sequence import SPAN_BUCKET_S, prefix_combine, previous_row, running_sums, time_bucket
from ..operators.timematch import last_probe_fix, nearest_fix
from ..sources import sinks
from .od import NEAREST, OD_COLUMNS, SERVICE_DATE, Feeds, all_dates_od, od_measures
from .feed_sql import (
    GPS_PARSED_CTE,
    LAST_PROBE_ENDS_CTE,
    METER_PARSED_CTE,
    NEAREST_ENDS_CTE,
    OD_COLUMN_LIST,
    OD_FROM_MATCHED,
    TRIPS_ALL_DAYS_CTE,
    TRIPS_ON_DAY_CTE,
    haversine_sql,
    with_ctes,
)

TRIP_COLUMNS = cleaning.TRIP_COLUMNS
SIDES = ("pickup", "dropoff")
# A matched fix further than this from the meter time, in seconds, is stale.
STALE_GAP_S = 300
# Trips faster than this, in km/h, cannot be right.
MAX_TRIP_SPEED_KMH = 120.0
# Match-gap buckets: inclusive upper bound in seconds and label; larger gaps are '>3600'.
GAP_BUCKETS = (
    (0, "0"),
    (30, "1-30"),
    (120, "31-120"),
    (600, "121-600"),
    (3600, "601-3600"),
)
GAP_OVER_LAST = ">3600"
# The service dates of the landed data.
ALL_DATES = ("2014-05-24", "2014-05-25", "2014-05-26")


def _abs_gap(a: Column, b: Column) -> Column:
    return F.abs(seconds_between(a, b))


def with_gaps(matched: DataFrame) -> DataFrame:
    """Matched trips with ``pickup_gap_s`` and ``dropoff_gap_s``."""
    return matched.withColumn(
        "pickup_gap_s", _abs_gap(F.col("pickup_ts"), F.col("pickup_fix_ts"))
    ).withColumn("dropoff_gap_s", _abs_gap(F.col("dropoff_ts"), F.col("dropoff_fix_ts")))


def gap_profile(matched: DataFrame) -> DataFrame:
    sides = F.explode(
        F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_gap_s").alias("gap")) for s in SIDES])
    )
    g = F.col("_e.gap")
    label = None
    for upper, name in GAP_BUCKETS:
        label = F.when(g <= upper, name) if label is None else label.when(g <= upper, name)
    label = label.otherwise(GAP_OVER_LAST)
    return (
        with_gaps(matched)
        .select(sides.alias("_e"))
        .groupBy(F.col("_e.side").alias("side"), label.alias("gap_bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def stale_matches(matched: DataFrame, limit_s: int = STALE_GAP_S) -> DataFrame:
    od = od_measures(with_gaps(matched), ["pickup_gap_s", "dropoff_gap_s"])
    return od.where((F.col("pickup_gap_s") > limit_s) | (F.col("dropoff_gap_s") > limit_s))


def implausible(od: DataFrame, max_kmh: float = MAX_TRIP_SPEED_KMH) -> DataFrame:
    d = F.col("duration_s")
    def zero(s: str) -> Column:
        return (F.col(f"{s}_lon") == 0) & (F.col(f"{s}_lat") == 0)

    flagged = od.select(
        *OD_COLUMNS,
        (d <= 0).alias("nonpositive_duration"),
        (zero("pickup") | zero("dropoff")).alias("zero_position"),
        ((d > 0) & (F.col("distance_km") / (d / 3600.0) > max_kmh)).alias("too_fast"),
    )
    return flagged.where(F.col("nonpositive_duration") | F.col("zero_position") | F.col("too_fast"))


def mode_diff(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Trip ends where the nearest fix and the last-probe fix differ."""
    instants = (
        trips.select("plate", F.col("pickup_ts").alias("t"))
        .unionByName(trips.select("plate", F.col("dropoff_ts").alias("t")))
        .distinct()
    )
    near = nearest_fix(instants, fixes).select(
        "plate", "t", F.col("fix_ts").alias("near_fix_ts"), F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat")
    )
    probe = last_probe_fix(instants, fixes).select(
        "plate", "t", F.col("fix_ts").alias("probe_fix_ts"), F.col("lon").alias("probe_lon"), F.col("lat").alias("probe_lat")
    )
    differ = near.join(probe, ["plate", "t"]).where(
        ~F.col("near_fix_ts").eqNullSafe(F.col("probe_fix_ts"))
        | ~F.col("near_lon").eqNullSafe(F.col("probe_lon"))
        | ~F.col("near_lat").eqNullSafe(F.col("probe_lat"))
    )
    sides = F.explode(
        F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_ts").alias("t")) for s in SIDES])
    )
    ends = trips.select(*TRIP_COLUMNS, sides.alias("_e")).select(*TRIP_COLUMNS, "_e.side", "_e.t")
    return ends.join(differ, ["plate", "t"]).select(
        *TRIP_COLUMNS,
        "side",
        "near_fix_ts", "near_lon", "near_lat",
        _abs_gap(F.col("t"), F.col("near_fix_ts")).alias("near_gap_s"),
        "probe_fix_ts", "probe_lon", "probe_lat",
        _abs_gap(F.col("t"), F.col("probe_fix_ts")).alias("probe_gap_s"),
    )


def fixes_during(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each trip with each of its plate's fixes in ``[pickup_ts, dropoff_ts]``."""
    spans = trips.where(F.col("dropoff_ts") >= F.col("pickup_ts")).select(
        *TRIP_COLUMNS,
        F.explode(F.sequence(time_bucket(F.col("pickup_ts"), SPAN_BUCKET_S), time_bucket(F.col("dropoff_ts"), SPAN_BUCKET_S))).alias("_h"),
    )
    fx = fixes.select(
        F.col("plate").alias("_plate"), "fix_ts", "lon", "lat", time_bucket(F.col("fix_ts"), SPAN_BUCKET_S).alias("_fh")
    )
    return spans.join(
        fx,
        (spans["plate"] == fx["_plate"])
        & (spans["_h"] == fx["_fh"])
        & fx["fix_ts"].between(spans["pickup_ts"], spans["dropoff_ts"]),
    ).drop("_plate", "_h", "_fh")


def trips_with_fixes(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Trips whose plate has at least one fix."""
    return trips.join(fixes.select("plate").distinct(), "plate", "left_semi")


def path_lengths(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Metered against GPS path length per trip with positive duration.

    Each step between consecutive fixes counts once where it begins and once
    where it ends. The steps that ended by the drop-off, less those begun
    before the pickup, are the path inside the trip, so running sums at the
    trip's two ends are enough and no fix is listed per trip.
    """
    good = trips_with_fixes(trips.where(seconds_between(F.col("pickup_ts"), F.col("dropoff_ts")) > 0), fixes)
    track = previous_row(fixes.select("plate", "fix_ts", "lon", "lat"), ["plate"], ["fix_ts", "lon", "lat"], [], time_bucket(F.col("fix_ts")))
    # Decimals add up exactly, so a path without movement is exactly zero.
    none = F.lit(0).cast("decimal(20,14)")
    km = haversine_km(F.col("prev.lon"), F.col("prev.lat"), F.col("lon"), F.col("lat"))
    step = F.when(F.col("prev").isNotNull(), km.cast("decimal(20,14)")).otherwise(none)
    here = F.struct(F.col("fix_ts").alias("at"), F.lit(1).alias("n"), step.alias("ended"), none.alias("begun"))
    there = F.struct(F.col("prev.fix_ts").alias("at"), F.lit(0).alias("n"), none.alias("ended"), step.alias("begun"))
    events = (
        track.select("plate", F.explode(F.array(here, there)).alias("e"))
        .where(F.col("e.at").isNotNull())
        .groupBy("plate", F.col("e.at").alias("at"))
        .agg(F.sum("e.n").alias("n"), F.sum("e.ended").alias("ended"), F.sum("e.begun").alias("begun"))
    )
    # Fixes of a second come after a pickup in it and before a drop-off.
    trip = F.struct(*TRIP_COLUMNS)
    sides = F.explode(F.array(*[F.struct(F.col(f"{s}_ts").alias("at"), F.lit(k).alias("kind")) for s, k in (("pickup", 0), ("dropoff", 2))]))
    ends = good.select("plate", trip.alias("trip"), sides.alias("e")).select("plate", "e.at", "e.kind", "trip")
    timeline = ends.unionByName(events.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    timeline = running_sums(
        timeline, ["plate"], ["at", "kind"], time_bucket(F.col("at")), {f"all_{c}": c for c in ("n", "ended", "begun")}
    )
    at_pickup, at_dropoff = F.col("kind") == 0, F.col("kind") == 2
    per_trip = (
        timeline.where(F.col("kind") != 1)
        .groupBy("trip")
        .agg(
            (F.max(F.when(at_dropoff, F.col("all_n"))) - F.max(F.when(at_pickup, F.col("all_n")))).alias("n_fixes"),
            (F.max(F.when(at_dropoff, F.col("all_ended"))) - F.max(F.when(at_pickup, F.col("all_begun")))).alias("km"),
        )
    )
    out = per_trip.select(
        "trip.*",
        F.col("n_fixes").cast("bigint").alias("n_fixes"),
        # Without fixes inside, the difference is the step that spans the whole trip, below zero.
        F.when(F.col("n_fixes") > 0, F.col("km").cast("double")).otherwise(0.0).alias("gps_km"),
        (F.col("trip.distance_m") / 1000).alias("meter_km"),
    )
    return out.withColumn("ratio", F.when(F.col("gps_km") != 0, F.col("meter_km") / F.col("gps_km")))


def trajectories(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each trip (of a plate with fixes) with the ordered fixes recorded while it ran."""
    base = trips_with_fixes(trips, fixes)
    paths = (
        fixes_during(base, fixes)
        .groupBy(*TRIP_COLUMNS)
        .agg(F.array_sort(F.collect_list(F.struct("fix_ts", "lon", "lat"))).alias("path"))
    )
    empty = F.array().cast("array<struct<fix_ts:timestamp_ntz,lon:double,lat:double>>")
    return base.join(paths, TRIP_COLUMNS, "left").select(
        *TRIP_COLUMNS, F.coalesce(F.col("path"), empty).alias("path")
    )


def occupancy(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per plate and fix date: fixes, fixes taken during a metered trip, and their share.

    A fix is taken during a trip when, of the trips begun by then, the last to
    end has not ended before it: a running maximum over trips and fixes.
    """
    begun = trips.where(F.col("dropoff_ts") >= F.col("pickup_ts")).select(
        "plate", F.col("pickup_ts").alias("at"), F.lit(0).alias("kind"), F.col("dropoff_ts").alias("until")
    )
    seen = fixes.select(
        "plate", F.col("fix_ts").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("until")
    )
    timeline = prefix_combine(
        begun.unionByName(seen), ["plate"], ["at", "kind"], time_bucket(F.col("at")), F.col("until"), "max", "busy_until"
    )
    return (
        timeline.where(F.col("kind") == 1)
        .groupBy("plate", F.to_date("at").alias("fix_date"))
        .agg(F.count(F.lit(1)).alias("fixes"), F.count_if(F.col("busy_until") >= F.col("at")).alias("occupied"))
        .withColumn("share", F.col("occupied") / F.col("fixes"))
    )


def deadheads(od_rows: DataFrame) -> DataFrame:
    """The vacant stretch between each drop-off and the plate's next pickup."""
    order = ["pickup_ts", "dropoff_ts"] + [c for c in OD_COLUMNS if c not in ("plate", "pickup_ts", "dropoff_ts")]
    rows = od_rows.select(*OD_COLUMNS).distinct()
    pairs = previous_row(rows, ["plate"], order, [], time_bucket(F.col("pickup_ts"))).where(
        F.col("prev").isNotNull()
    )
    return pairs.select(
        "plate",
        F.col("prev.dropoff_ts").alias("prev_dropoff_ts"),
        F.col("pickup_ts").alias("next_pickup_ts"),
        seconds_between(F.col("prev.dropoff_ts"), F.col("pickup_ts")).alias("idle_s"),
        haversine_km(
            F.col("prev.dropoff_lon"), F.col("prev.dropoff_lat"), F.col("pickup_lon"), F.col("pickup_lat")
        ).alias("straight_km"),
    )


def coverage(fixes: DataFrame, trips: DataFrame) -> DataFrame:
    """Plates found in only one of the two feeds, with their fix and trip counts."""
    g = fixes.groupBy("plate").agg(F.count(F.lit(1)).alias("n_fixes"))
    m = trips.groupBy("plate").agg(F.count(F.lit(1)).alias("n_trips"))
    both = g.join(m, "plate", "full_outer")
    return both.where(F.col("n_fixes").isNull() | F.col("n_trips").isNull()).select(
        "plate",
        F.col("n_fixes").isNotNull().alias("in_gps"),
        F.coalesce(F.col("n_fixes"), F.lit(0)).cast("bigint").alias("n_fixes"),
        F.coalesce(F.col("n_trips"), F.lit(0)).cast("bigint").alias("n_trips"),
    )


# ---------------------------------------------------------------- queries


def match_mode_diff(spark: SparkSession, root: str) -> DataFrame:
    """Trip ends where the nearest-fix and last-probe matches pick different fixes."""
    fd = Feeds.at(spark, root)
    return mode_diff(fd.trips(SERVICE_DATE), fd.fixes())


def match_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips per side and time-gap bucket of the matched fix."""
    return gap_profile(Feeds.at(spark, root).matched(SERVICE_DATE, NEAREST))


def stale_match_trips(spark: SparkSession, root: str) -> DataFrame:
    """OD rows located from a fix more than five minutes off the meter time."""
    return stale_matches(Feeds.at(spark, root).matched(SERVICE_DATE, NEAREST))


def implausible_trips(spark: SparkSession, root: str) -> DataFrame:
    """OD rows with a non-positive duration, a zero position or an impossible speed."""
    return implausible(Feeds.at(spark, root).od(SERVICE_DATE, NEAREST))


def meter_vs_gps_distance(spark: SparkSession, root: str) -> DataFrame:
    """Metered distance against the GPS path length driven during each trip."""
    fd = Feeds.at(spark, root)
    # The paths read the track several times; it is parsed once.
    return path_lengths(fd.trips(SERVICE_DATE), sinks.stored(fd.fixes(), "fixes"))


def trip_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Each trip with its ordered GPS path."""
    fd = Feeds.at(spark, root)
    return trajectories(fd.trips(SERVICE_DATE), fd.fixes())


def gps_occupancy_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each plate's daily fixes taken while a metered trip ran."""
    fd = Feeds.at(spark, root)
    return occupancy(cleaning.clean_trips(fd.meter, None), fd.fixes())


def deadhead_segments(spark: SparkSession, root: str) -> DataFrame:
    """Idle time and straight-line distance between consecutive trips of a plate."""
    return deadheads(all_dates_od(Feeds.at(spark, root), ALL_DATES))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Plates present in only one of the two feeds."""
    fd = Feeds.at(spark, root)
    return coverage(fd.fixes(), fd.trips(SERVICE_DATE))


# ---------------------------------------------------------------- DuckDB statements of the same rules

_NEAREST_OD = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED)

STALE_MATCH_TRIPS_SQL = _NEAREST_OD + f"""
SELECT {OD_COLUMN_LIST},
       abs(date_diff('second', pickup_ts, pickup_fix_ts)) AS pickup_gap_s,
       abs(date_diff('second', dropoff_ts, dropoff_fix_ts)) AS dropoff_gap_s
FROM od
WHERE abs(date_diff('second', pickup_ts, pickup_fix_ts)) > 300
   OR abs(date_diff('second', dropoff_ts, dropoff_fix_ts)) > 300
"""

IMPLAUSIBLE_TRIPS_SQL = _NEAREST_OD + f"""
SELECT * FROM (
  SELECT {OD_COLUMN_LIST}, duration_s <= 0 AS nonpositive_duration,
    (pickup_lon = 0 AND pickup_lat = 0) OR (dropoff_lon = 0 AND dropoff_lat = 0) AS zero_position,
    duration_s > 0 AND distance_km / (duration_s / 3600.0) > 120 AS too_fast
  FROM od
) WHERE nonpositive_duration OR zero_position OR too_fast
"""

MATCH_GAP_PROFILE_SQL = _NEAREST_OD + """
SELECT side, CASE WHEN gap <= 0 THEN '0' WHEN gap <= 30 THEN '1-30' WHEN gap <= 120 THEN '31-120'
                  WHEN gap <= 600 THEN '121-600' WHEN gap <= 3600 THEN '601-3600' ELSE '>3600' END AS gap_bucket,
       count(*) AS trips
FROM (SELECT 'pickup' AS side, abs(date_diff('second', pickup_ts, pickup_fix_ts)) AS gap FROM od
      UNION ALL SELECT 'dropoff', abs(date_diff('second', dropoff_ts, dropoff_fix_ts)) FROM od)
GROUP BY 1, 2
"""

FEED_COVERAGE_SQL = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE) + """
SELECT coalesce(g.plate, m.plate) AS plate, g.n IS NOT NULL AS in_gps,
       coalesce(g.n, 0) AS n_fixes, coalesce(m.n, 0) AS n_trips
FROM (SELECT plate, count(*) AS n FROM fixes GROUP BY 1) g
FULL OUTER JOIN (SELECT plate, count(*) AS n FROM trips GROUP BY 1) m ON g.plate = m.plate
WHERE g.plate IS NULL OR m.plate IS NULL
"""

MATCH_MODE_DIFF_SQL = (
    with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, LAST_PROBE_ENDS_CTE).rstrip()
    + """
, near_ranked AS (
  SELECT e.plate, e.t, x.fix_ts, x.lon, x.lat,
    row_number() OVER (PARTITION BY e.plate, e.t
                       ORDER BY abs(date_diff('second', e.t, x.fix_ts)), x.fix_ts, x.lon, x.lat) AS rn
  FROM ends e JOIN fixes x ON x.plate = e.plate
),
near AS (SELECT plate, t, fix_ts, lon, lat FROM near_ranked WHERE rn = 1),
sides AS (
  SELECT *, 'pickup' AS side, pickup_ts AS t FROM trips
  UNION ALL SELECT *, 'dropoff' AS side, dropoff_ts AS t FROM trips
)
SELECT s.plate, s.pickup_ts, s.dropoff_ts, s.unit_price_minor, s.distance_m, s.meter_time, s.fare_minor,
       s.empty_distance_m, s.side,
       n.fix_ts AS near_fix_ts, n.lon AS near_lon, n.lat AS near_lat,
       abs(date_diff('second', s.t, n.fix_ts)) AS near_gap_s,
       p.fix_ts AS probe_fix_ts, p.lon AS probe_lon, p.lat AS probe_lat,
       abs(date_diff('second', s.t, p.fix_ts)) AS probe_gap_s
FROM sides s JOIN near n ON n.plate = s.plate AND n.t = s.t
JOIN matched p ON p.plate = s.plate AND p.t = s.t
WHERE n.fix_ts <> p.fix_ts OR n.lon <> p.lon OR n.lat <> p.lat
"""
)

DEADHEAD_SEGMENTS_SQL = (
    with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ALL_DAYS_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED).rstrip()
    + f"""
, rows_ AS (SELECT DISTINCT {OD_COLUMN_LIST} FROM od),
ordered AS (
  SELECT *, lag(dropoff_ts) OVER w AS p_ts, lag(dropoff_lon) OVER w AS p_lon, lag(dropoff_lat) OVER w AS p_lat
  FROM rows_ WINDOW w AS (PARTITION BY plate ORDER BY pickup_ts, dropoff_ts, pickup_lon, pickup_lat,
                          dropoff_lon, dropoff_lat, distance_km, fare, duration_s)
)
SELECT plate, p_ts AS prev_dropoff_ts, pickup_ts AS next_pickup_ts,
       date_diff('second', p_ts, pickup_ts) AS idle_s,
       {haversine_sql('p_lon', 'p_lat', 'pickup_lon', 'pickup_lat')} AS straight_km
FROM ordered WHERE p_ts IS NOT NULL
"""
)

GPS_OCCUPANCY_SHARE_SQL = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE) + """
SELECT plate, fix_date, count(*) AS fixes, count(*) FILTER (WHERE occ) AS occupied,
       count(*) FILTER (WHERE occ) / count(*) AS share
FROM (SELECT f.plate, CAST(f.fix_ts AS DATE) AS fix_date,
             EXISTS (SELECT 1 FROM all_trips t WHERE t.plate = f.plate
                     AND f.fix_ts BETWEEN t.pickup_ts AND t.dropoff_ts) AS occ
      FROM fixes f)
GROUP BY 1, 2
"""

METER_VS_GPS_DISTANCE_SQL = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE).rstrip() + f"""
, good AS (SELECT * FROM trips WHERE date_diff('second', pickup_ts, dropoff_ts) > 0
           AND plate IN (SELECT plate FROM fixes)),
path AS (
  SELECT g.*, x.fix_ts, x.lon, x.lat,
    lag(x.lon) OVER w AS p_lon, lag(x.lat) OVER w AS p_lat
  FROM good g JOIN fixes x ON x.plate = g.plate AND x.fix_ts BETWEEN g.pickup_ts AND g.dropoff_ts
  WINDOW w AS (PARTITION BY g.plate, g.pickup_ts, g.dropoff_ts, g.unit_price_minor, g.distance_m, g.meter_time,
               g.fare_minor, g.empty_distance_m ORDER BY x.fix_ts, x.lon, x.lat)
),
per_trip AS (
  SELECT plate, pickup_ts, dropoff_ts, unit_price_minor, distance_m, meter_time, fare_minor, empty_distance_m,
         count(*) AS n_fixes,
         coalesce(sum(CASE WHEN p_lon IS NOT NULL THEN {haversine_sql('p_lon', 'p_lat', 'lon', 'lat')} END), 0.0) AS gps_km
  FROM path GROUP BY ALL
)
SELECT g.*, coalesce(p.n_fixes, 0) AS n_fixes, coalesce(p.gps_km, 0.0) AS gps_km, g.distance_m / 1000 AS meter_km,
       CASE WHEN coalesce(p.gps_km, 0.0) <> 0 THEN (g.distance_m / 1000) / p.gps_km END AS ratio
FROM good g LEFT JOIN per_trip p USING (plate, pickup_ts, dropoff_ts, unit_price_minor, distance_m, meter_time,
                                        fare_minor, empty_distance_m)
"""
