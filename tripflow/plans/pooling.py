"""Which trips could have shared a taxi.

Two trips can share when they begin within minutes of each other and one route
serves both with a small detour. The later pickup then lies in an ellipse around
the earlier trip: going there first makes that trip at most ``DETOUR`` times
longer. Each trip is listed under the few cells that its ellipse touches, of a
size that fits its length, and meets only pickups in those cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km, on_earth
from ..functions.timecols import epoch_seconds
from ..sources.sinks import cut_lineage
from .od import OD_COLUMNS, SERVICE_DATE, Feeds

# Pickups of trips that share are at most this far apart, in seconds.
PICKUP_WINDOW_S = 300
# No passenger's way is longer than this many times the direct one.
DETOUR = 1.2
# Pickups of one cell and time slot that a task compares with the trips passing by.
CROWD = 1000
# Cells have sides of 2**level km.
LOWEST_LEVEL = -3

_AXES = ("x", "y", "z")


def _in_space(lon: Column, lat: Column) -> Column:
    """A position as a point in space, in km; straight lines there are never longer than ways on the globe."""
    a, b = F.radians(lon), F.radians(lat)
    r = F.lit(EARTH_RADIUS_KM)
    return F.struct((r * F.cos(b) * F.cos(a)).alias("x"), (r * F.cos(b) * F.sin(a)).alias("y"), (r * F.sin(b)).alias("z"))


def _straight(p: Column, q: Column) -> Column:
    return F.sqrt(sum((p[a] - q[a]) * (p[a] - q[a]) for a in _AXES))


def _cell(c: Column, level: Column) -> Column:
    return F.floor(c / F.pow(F.lit(2.0), level))


def _km(p: Column, p_end: str, q: Column, q_end: str) -> Column:
    return haversine_km(p[f"{p_end}_lon"], p[f"{p_end}_lat"], q[f"{q_end}_lon"], q[f"{q_end}_lat"])


def _candidates(trips: DataFrame, window_s: int, detour: float, crowd: int) -> DataFrame:
    """Pairs ``a``, ``b`` of trips where ``b``'s pickup may lie on ``a``'s way and follows within the window."""
    begin, end = F.col("_begin"), F.col("_end")
    reach = detour * F.col("_km")
    spare = (reach * reach - F.pow(_straight(begin, end), 2)) / 4

    def span(axis: str) -> Column:
        # Half the ellipse's extent along an axis, rounded up.
        half = F.sqrt(F.pow((begin[axis] - end[axis]) / 2, 2) + spare) * (1 + 1e-9) + 1e-6
        middle = (begin[axis] + end[axis]) / 2
        return F.explode(F.sequence(_cell(middle - half, F.col("level")), _cell(middle + half, F.col("level"))))

    slot = F.floor(F.col("_s") / window_s)
    level = F.greatest(F.lit(LOWEST_LEVEL), F.ceil(F.log2(reach / 3)))
    passing = trips.withColumn("level", level).withColumn("slot", F.explode(F.array(slot, slot + 1)))
    for axis in _AXES:
        passing = passing.withColumn(axis, span(axis))
    passing = passing.select("level", "slot", *_AXES, F.struct("trip", "_km", "_s", "_begin", "_end").alias("a"))

    highest = trips.agg(F.max(level)).scalar()
    waiting = trips.select(
        F.explode(F.sequence(F.lit(LOWEST_LEVEL).cast("long"), highest.cast("long"))).alias("level"),
        slot.alias("slot"),
        F.struct("trip", "_km", "_s", "_begin", "_end").alias("b"),
    ).select("level", "slot", *[_cell(F.col(f"b._begin.{a}"), F.col("level")).alias(a) for a in _AXES], "b")

    # Pickups of a crowded cell are dealt out, and the trips passing by meet every part.
    key = ["level", "slot", *_AXES]
    crowds = waiting.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / crowd).alias("_parts"))
    passing = passing.join(crowds, key).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    waiting = waiting.join(crowds, key).withColumn("part", F.pmod(F.xxhash64("b.trip"), F.col("_parts")))
    a, b = F.col("a"), F.col("b")
    return (
        passing.drop("_parts")
        .join(waiting.drop("_parts"), [*key, "part"])
        .where(
            (b["_s"] - a["_s"]).between(0, window_s)
            & (a["trip"]["plate"] != b["trip"]["plate"])
            & (_straight(a["_begin"], b["_begin"]) + _straight(b["_begin"], a["_end"]) <= detour * a["_km"] * (1 + 1e-9))
        )
        .select("a", "b")
    )


def best_partners(
    od: DataFrame, window_s: int = PICKUP_WINDOW_S, detour: float = DETOUR, crowd: int = CROWD
) -> DataFrame:
    """Each trip that can share a taxi, with the partner that saves most kilometres.

    The shared taxi takes the earlier passenger first, then the later one, and
    drops them in either order; every way is great-circle distance. Trips without
    duration or with an end off the map take no part, repeated rows count once.
    Of equally good partners the first by the OD columns is taken.
    """
    usable = (
        (F.col("duration_s") > 0)
        & on_earth(F.col("pickup_lon"), F.col("pickup_lat"))
        & on_earth(F.col("dropoff_lon"), F.col("dropoff_lat"))
    )
    trip = F.col("trip")
    trips = (
        od.where(usable)
        .select(F.struct(*OD_COLUMNS).alias("trip"))
        .distinct()
        .select(
            "trip",
            _km(trip, "pickup", trip, "dropoff").alias("_km"),
            epoch_seconds(trip["pickup_ts"]).alias("_s"),
            _in_space(trip["pickup_lon"], trip["pickup_lat"]).alias("_begin"),
            _in_space(trip["dropoff_lon"], trip["dropoff_lat"]).alias("_end"),
        )
        # A trip that ends where it began has no way to share.
        .where(F.col("_km") > 0)
    )
    trips = cut_lineage(trips)
    a, b = F.col("a.trip"), F.col("b.trip")
    a_km, b_km = F.col("a._km"), F.col("b._km")
    ways = _candidates(trips, window_s, detour, crowd).select(
        a.alias("_a"),
        b.alias("_b"),
        a_km.alias("_a_km"),
        b_km.alias("_b_km"),
        _km(a, "pickup", b, "pickup").alias("_to_b"),
        _km(b, "pickup", a, "dropoff").alias("_both"),
        _km(a, "dropoff", b, "dropoff").alias("_last"),
    )
    a_km, b_km, to_b, both, last = (F.col(c) for c in ("_a_km", "_b_km", "_to_b", "_both", "_last"))
    a_first = F.when((to_b + both <= detour * a_km) & (both + last <= detour * b_km), to_b + both + last)
    b_first = F.when(to_b + b_km + last <= detour * a_km, to_b + b_km + last)
    shared = ways.select("_a", "_b", (a_km + b_km - F.least(a_first, b_first)).alias("saved_km")).where("saved_km > 0")
    sides = F.array(
        F.struct(F.col("_a").alias("own"), F.col("_b").alias("other")),
        F.struct(F.col("_b").alias("own"), F.col("_a").alias("other")),
    )
    best = (
        shared.select(F.explode(sides).alias("_s"), "saved_km")
        .groupBy("_s.own")
        .agg(F.min(F.struct((-F.col("saved_km")).alias("less"), "_s.other")).alias("_best"))
    )
    return best.select(
        "own.*",
        F.col("_best.other.plate").alias("partner_plate"),
        F.col("_best.other.pickup_ts").alias("partner_pickup_ts"),
        (-F.col("_best.less")).alias("saved_km"),
    )


def ride_pooling(spark: SparkSession, root: str) -> DataFrame:
    """For each trip of the service day, the trip it could best have shared a taxi with."""
    return best_partners(Feeds.at(spark, root).od(SERVICE_DATE))
