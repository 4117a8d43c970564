"""The origin-destination (OD) table: each cleaned trip located at both ends.

A taximeter records when a trip began and ended but not where; GPS records
where a vehicle was. Each trip's pickup and drop-off instants are matched in
time against the same plate's fixes, and the meter's distance, fare and
duration are derived alongside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import to_integer, to_number, to_wallclock
from ..functions.timecols import seconds_between
from ..operators import cleaning
from ..operators.timematch import last_probe_fix, nearest_fix
from ..sources import feeds, sinks
from .feed_sql import (
    GPS_PARSED_CTE,
    LAST_PROBE_ENDS_CTE,
    METER_PARSED_CTE,
    NEAREST_ENDS_CTE,
    OD_COLUMN_LIST,
    OD_FROM_MATCHED,
    TRIPS_ON_DAY_CTE,
    with_ctes,
)

SERVICE_DATE = dt.date(2014, 5, 25)
NEAREST = "nearest"
LAST_PROBE = "last_probe"

OD_COLUMNS = [
    "plate",
    "pickup_ts",
    "pickup_lon",
    "pickup_lat",
    "dropoff_ts",
    "dropoff_lon",
    "dropoff_lat",
    "distance_km",
    "fare",
    "duration_s",
]


def match_ends(
    trips: DataFrame, fixes: DataFrame, match: str = NEAREST
) -> DataFrame:
    """Trips with the fix matched to each end.

    Adds ``pickup_fix_ts, pickup_lon, pickup_lat`` and the same for the
    drop-off. Trips whose plate has no fix are dropped. Each trip becomes two
    lookup rows that carry the trip through the match, and the two ends are
    put back together by one aggregation on the trip, so the trips and the
    tracks are each read once.
    """
    matcher = {NEAREST: nearest_fix, LAST_PROBE: last_probe_fix}.get(match)
    if matcher is None:
        raise ValueError(f"unknown match {match!r}")
    trip_fields = [c for c in trips.columns if c != "plate"]
    ends = trips.select(
        "plate",
        *trip_fields,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_side"), F.col("pickup_ts").alias("t")),
                F.struct(F.lit(1).alias("_side"), F.col("dropoff_ts").alias("t")),
            )
        ).alias("_e"),
    ).select("plate", *[F.col(c).alias(f"_trip_{c}") for c in trip_fields], "_e._side", "_e.t")
    matched = matcher(ends, fixes, by="plate", on="t")
    fix = F.struct("fix_ts", "lon", "lat")
    whole = matched.groupBy("plate", *[f"_trip_{c}" for c in trip_fields]).agg(
        F.max(F.when(F.col("_side") == 0, fix)).alias("_p"),
        F.max(F.when(F.col("_side") == 1, fix)).alias("_d"),
    )
    return whole.where(F.col("_p").isNotNull() & F.col("_d").isNotNull()).select(
        "plate",
        *[F.col(f"_trip_{c}").alias(c) for c in trip_fields],
        F.col("_p.fix_ts").alias("pickup_fix_ts"),
        F.col("_p.lon").alias("pickup_lon"),
        F.col("_p.lat").alias("pickup_lat"),
        F.col("_d.fix_ts").alias("dropoff_fix_ts"),
        F.col("_d.lon").alias("dropoff_lon"),
        F.col("_d.lat").alias("dropoff_lat"),
    )


def od_measures(matched: DataFrame, extra=()) -> DataFrame:
    """Project matched trips to the OD columns (km, fare, signed duration) plus ``extra``."""
    return matched.select(
        "plate",
        "pickup_ts",
        "pickup_lon",
        "pickup_lat",
        "dropoff_ts",
        "dropoff_lon",
        "dropoff_lat",
        (F.col("distance_m") / 1000).alias("distance_km"),
        (F.col("fare_minor") / 100).alias("fare"),
        seconds_between(F.col("pickup_ts"), F.col("dropoff_ts")).alias("duration_s"),
        *extra,
    )


def build_od(
    trips: DataFrame, fixes: DataFrame, match: str = NEAREST
) -> DataFrame:
    """OD rows, one per trip row whose plate has fixes (repeats kept)."""
    return od_measures(match_ends(trips, fixes, match))


class Feeds:
    """Parsed feeds of one data folder, shared by the queries built on them."""

    def __init__(self, gps_raw: DataFrame | None, meter_raw: DataFrame | None):
        self.gps_raw = gps_raw
        self.meter_raw = meter_raw
        self.gps = cleaning.parse_gps(gps_raw) if gps_raw is not None else None
        self.meter = cleaning.parse_meter(meter_raw) if meter_raw is not None else None

    @classmethod
    def read(cls, spark: SparkSession, gps_path: str | None, meter_path: str | None) -> "Feeds":
        return cls(
            feeds.read_feed(spark, gps_path) if gps_path else None,
            feeds.read_feed(spark, meter_path) if meter_path else None,
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str, gps: bool = True, meter: bool = True) -> "Feeds":
        """The feeds of a folder of Parquet tables (either may be left out)."""
        return cls.read(
            spark,
            feeds.table_path(root, feeds.GPS_FEED) if gps else None,
            feeds.table_path(root, feeds.METER_FEED) if meter else None,
        )

    def fixes(self) -> DataFrame:
        return cleaning.distinct_fixes(self.gps)

    def trips(self, service_date=SERVICE_DATE, fare_rule: str = cleaning.LEXICAL) -> DataFrame:
        return cleaning.clean_trips(self.meter, service_date, fare_rule)

    def od(self, service_date=SERVICE_DATE, match: str = NEAREST) -> DataFrame:
        return build_od(self.trips(service_date), self.fixes(), match)

    def matched(self, service_date=SERVICE_DATE, match: str = NEAREST) -> DataFrame:
        return match_ends(self.trips(service_date), self.fixes(), match)


def all_dates_od(fd: Feeds, dates, match: str = NEAREST) -> DataFrame:
    """OD rows of several service dates together, with ``service_date``.

    Trips are cleaned per drop-off date, which is the same as cleaning all
    dates at once and keeping those dates; the tracks are matched in one pass.
    """
    dates = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    trips = cleaning.clean_trips(fd.meter, None).where(F.to_date("dropoff_ts").isin(dates))
    od = match_ends(trips, fd.fixes(), match)
    return od_measures(od).withColumn("service_date", F.to_date("dropoff_ts"))


def od_line() -> Column:
    """Text form of an OD row: ``plate;t,lon,lat;t,lon,lat;km,fare,seconds``.

    Times print as ``yyyy-MM-dd HH:mm:ss``; doubles print in a form that
    reads back to the same value.
    """

    def ts(c: str):
        # Zoneless times print as they are; formatting them would pass through the session's time zone.
        return F.substring(F.col(c).cast("timestamp_ntz").cast("string"), 1, 19)

    def num(c: str):
        return F.col(c).cast("string")

    return F.concat_ws(
        ";",
        F.col("plate"),
        F.concat_ws(",", ts("pickup_ts"), num("pickup_lon"), num("pickup_lat")),
        F.concat_ws(",", ts("dropoff_ts"), num("dropoff_lon"), num("dropoff_lat")),
        F.concat_ws(",", num("distance_km"), num("fare"), num("duration_s")),
    )


def od_export(od: DataFrame) -> DataFrame:
    """Render OD rows as text lines (one ``value`` column)."""
    return od.select(od_line().alias("value"))


def parse_od_lines(lines: DataFrame) -> DataFrame:
    """Parse OD text lines; adds the typed OD columns and ``reason`` (null when good).

    The last three groups hold the values; all before them is the plate, which
    may itself hold a semicolon but, coming from a comma-separated feed, no comma.
    """
    value = F.coalesce(F.col("value"), F.lit(""))
    tail = F.substring_index(value, ";", -3)
    plate = F.substring(value, F.lit(1), F.length(value) - F.length(tail) - 1)
    groups = F.split(tail, ";", -1)
    g = [F.split(F.coalesce(F.get(groups, i), F.lit("")), ",", -1) for i in range(3)]

    def strict_ts(c):
        text = F.coalesce(c, F.lit(""))
        return F.when(F.length(text) == 19, to_wallclock(text))

    parsed = lines.select(
        *[c for c in lines.columns if c not in OD_COLUMNS],
        ((F.length(tail) < F.length(value)) & ~F.contains(plate, F.lit(","))).alias("_plate_ok"),
        F.size(g[0]).alias("_n1"),
        F.size(g[1]).alias("_n2"),
        F.size(g[2]).alias("_n3"),
        plate.alias("plate"),
        strict_ts(F.get(g[0], 0)).alias("pickup_ts"),
        to_number(F.get(g[0], 1)).alias("pickup_lon"),
        to_number(F.get(g[0], 2)).alias("pickup_lat"),
        strict_ts(F.get(g[1], 0)).alias("dropoff_ts"),
        to_number(F.get(g[1], 1)).alias("dropoff_lon"),
        to_number(F.get(g[1], 2)).alias("dropoff_lat"),
        to_number(F.get(g[2], 0)).alias("distance_km"),
        to_number(F.get(g[2], 1)).alias("fare"),
        to_integer(F.get(g[2], 2)).alias("duration_s"),
    )
    shape_ok = (
        F.col("_plate_ok") & (F.col("_n1") == 3) & (F.col("_n2") == 3) & (F.col("_n3") == 3)
    )
    values_ok = F.lit(True)
    for c in OD_COLUMNS[1:]:
        values_ok = values_ok & F.col(c).isNotNull()
    reason = (
        F.when(~shape_ok, "not ten values in four groups")
        .when(~values_ok, "unparseable value")
    )
    keep = [c for c in lines.columns if c not in OD_COLUMNS]
    return parsed.select(*keep, *OD_COLUMNS, reason.alias("reason"))


def od_import(lines: DataFrame) -> DataFrame:
    """Typed OD rows from text lines; malformed lines are left out."""
    return parse_od_lines(lines).where(F.col("reason").isNull()).select(*OD_COLUMNS)


def od_import_quarantine(lines: DataFrame) -> DataFrame:
    """The OD text lines :func:`od_import` leaves out, with a reason."""
    return parse_od_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column as text files to a folder that must not exist yet."""
    lines.write.mode("errorifexists").text(path)


# ---------------------------------------------------------------- queries


def clean_gps(spark: SparkSession, root: str) -> DataFrame:
    """Typed vehicle positions of every GPS line, all files and days."""
    return cleaning.clean_gps(Feeds.at(spark, root, meter=False).gps)


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned trips of the service day, lexical fare rule."""
    return Feeds.at(spark, root, gps=False).trips()


def clean_trips_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned trips of the service day, numeric fare rule."""
    return Feeds.at(spark, root, gps=False).trips(fare_rule=cleaning.NUMERIC)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line of either feed that cleaning rejects as malformed."""
    fd = Feeds.at(spark, root)
    return cleaning.quarantine(fd.gps, fd.meter)


def od_trips(spark: SparkSession, root: str) -> DataFrame:
    """OD table of the service day, nearest-fix match."""
    return Feeds.at(spark, root).od(match=NEAREST)


def od_trips_last_probe(spark: SparkSession, root: str) -> DataFrame:
    """OD table of the service day, last-probe (binary search) match."""
    return Feeds.at(spark, root).od(match=LAST_PROBE)


def od_export_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the OD lines of the service day to a new folder and read them back."""
    out = sinks.fresh_dir(spark, "od_export")
    write_lines(od_export(od_trips(spark, root)), out)
    return spark.read.text(out)


def od_import_query(spark: SparkSession, root: str) -> DataFrame:
    """Export the service day's OD lines, then read them back as typed rows."""
    return od_import(od_export_query(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same rules

CLEAN_GPS_SQL = with_ctes(GPS_PARSED_CTE) + """
SELECT * FROM (SELECT DISTINCT plate, lon, lat, fix_ts FROM gps_lines WHERE status = 'normal')
UNION ALL
SELECT substr(plate, 1, 7), lon * 10, lat * 10, fix_ts FROM gps_lines WHERE status = 'repaired'
"""

CLEAN_TRIPS_SQL = with_ctes(METER_PARSED_CTE, TRIPS_ON_DAY_CTE) + "SELECT * FROM trips"

CLEAN_TRIPS_NUMERIC_SQL = with_ctes(METER_PARSED_CTE) + """
SELECT DISTINCT plate, pickup_ts, dropoff_ts,
  CASE WHEN numeric_status = 'repaired' THEN unit_price_minor * 100 ELSE unit_price_minor END AS unit_price_minor,
  CASE WHEN numeric_status = 'repaired' THEN distance_m * 1000 ELSE distance_m END AS distance_m,
  meter_time,
  CASE WHEN numeric_status = 'repaired' THEN fare_minor * 100 ELSE fare_minor END AS fare_minor,
  CASE WHEN numeric_status = 'repaired' THEN empty_distance_m * 1000 ELSE empty_distance_m END AS empty_distance_m
FROM meter_lines
WHERE numeric_status <> 'bad' AND CAST(dropoff_ts AS DATE) = DATE '2014-05-25'
"""

FEED_QUARANTINE_SQL = with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE) + """
SELECT 'gps' AS feed, src_file, recv_ts, value, reason FROM gps_lines WHERE status = 'bad'
UNION ALL
SELECT 'meter' AS feed, src_file, recv_ts, value, reason FROM meter_lines WHERE status = 'bad'
"""

OD_TRIPS_NEAREST_SQL = (
    with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED)
    + f"SELECT {OD_COLUMN_LIST} FROM od"
)

OD_TRIPS_LAST_PROBE_SQL = (
    with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, LAST_PROBE_ENDS_CTE, OD_FROM_MATCHED)
    + f"SELECT {OD_COLUMN_LIST} FROM od"
)
