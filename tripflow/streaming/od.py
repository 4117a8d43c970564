"""Streaming OD matching: trips located by the GPS fixes landed so far.

Both feeds land in any order. A trip whose plate has no fix yet waits in the
table of trips, and every later fix that lies nearer in time to one of a trip's
ends improves its match, so the table ends where a batch job over all lines would.
Only trips that a batch's fixes can change are looked at again, and only the fixes
that can be nearest to one of their ends are matched (:func:`candidate_fixes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.timecols import epoch_seconds, seconds_between
from ..operators import cleaning
from ..operators.cleaning import TRIP_COLUMNS
from ..plans.od import SERVICE_DATE, match_ends, od_measures
from ..plans.report import region_slices
from .tables import ChangeTable

SIDES = ("pickup", "dropoff")
# Trips with the fix matched to each end; without one while the trip waits.
LOCATED_SCHEMA = T.StructType(
    [T.StructField("plate", T.StringType())]
    + [T.StructField(c, T.TimestampNTZType()) for c in ("pickup_ts", "dropoff_ts")]
    + [T.StructField(c, T.DoubleType()) for c in ("unit_price_minor", "distance_m")]
    + [T.StructField("meter_time", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("fare_minor", "empty_distance_m")]
    + [
        T.StructField(f"{side}_{c}", kind)
        for side in SIDES
        for c, kind in (("fix_ts", T.TimestampNTZType()), ("lon", T.DoubleType()), ("lat", T.DoubleType()))
    ]
)
# Exact sums: contributions are taken away again when a trip's match improves.
BAND_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("band", T.StringType()),
        T.StructField("trips", T.LongType()),
        T.StructField("fare_total", T.DecimalType(38, 6)),
    ]
)
LOCATED_KEY, BAND_KEY = TRIP_COLUMNS, ["side", "band"]


def tagged_feeds(gps_raw: DataFrame, meter_raw: DataFrame) -> DataFrame:
    """The raw lines of both feeds as one stream, with ``feed``."""
    return gps_raw.withColumn("feed", F.lit("gps")).unionByName(meter_raw.withColumn("feed", F.lit("meter")))


def _gap(side: str):
    return F.abs(seconds_between(F.col(f"{side}_ts"), F.col(f"{side}_fix_ts")))


def _match(side: str, prefix: str = ""):
    """A match in the order of preference: by time gap, then the earlier fix, then by position."""
    fix = [F.col(f"{prefix}{side}_{c}").alias(c) for c in ("fix_ts", "lon", "lat")]
    gap = F.abs(seconds_between(F.col(f"{side}_ts"), F.col(f"{prefix}{side}_fix_ts"))).alias("gap")
    return F.when(F.col(f"{prefix}{side}_fix_ts").isNotNull(), F.struct(gap, *fix))


def _hour(ts: str):
    """Hours from 1970-01-01 00:00:00 to ``ts``, from its date and hour alone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)


def hour_edges(fixes: DataFrame) -> DataFrame:
    """Each plate's first and last fix of every hour; of several in one second, the smallest ``(lon, lat)``."""
    first = F.min(F.struct("fix_ts", "lon", "lat"))
    last = F.min(F.struct((-epoch_seconds(F.col("fix_ts"))).alias("_s"), "lon", "lat", "fix_ts"))
    hours = fixes.groupBy("plate", _hour("fix_ts").alias("_h")).agg(first.alias("_first"), last.alias("_last"))
    both = F.array(*[F.struct(*[F.col(f"{e}.{c}").alias(c) for c in ("lon", "lat", "fix_ts")]) for e in ("_first", "_last")])
    return hours.select("plate", F.inline(both))


def candidate_fixes(trips: DataFrame, fixes: DataFrame, edges: DataFrame) -> DataFrame:
    """The fixes among which the nearest to each end of ``trips`` is found.

    That fix lies in the hour of the end, or is the first or last of its own hour,
    which ``edges`` holds (:func:`hour_edges` of all ``fixes``, or of each part of them).
    """
    hours = trips.select("plate", F.explode(F.array(*[_hour(f"{side}_ts") for side in SIDES])).alias("_h")).distinct()
    inside = fixes.withColumn("_h", _hour("fix_ts")).join(hours, ["plate", "_h"], "left_semi")
    return inside.drop("_h").unionByName(edges)


def _improved(located: DataFrame, new_fixes: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Trips of ``located`` whose match is better with ``new_fixes``, the trips' candidates among a batch's fixes."""
    spans = new_edges.groupBy("plate").agg(F.min("fix_ts").alias("_from"), F.max("fix_ts").alias("_to"))
    within = F.lit(False)
    for side in SIDES:
        early, late = (seconds_between(F.col(f"{side}_ts"), F.col(c)) for c in ("_from", "_to"))
        within = within | F.col(f"{side}_fix_ts").isNull() | ((early <= _gap(side)) & (late >= -_gap(side)))
    open_trips = located.join(spans, "plate").where(within).drop("_from", "_to")
    ends = [f"{side}_{c}" for side in SIDES for c in ("fix_ts", "lon", "lat")]
    found = match_ends(open_trips.select(*TRIP_COLUMNS, F.struct(*ends).alias("_old")), new_fixes)
    found = found.select(*TRIP_COLUMNS, *[F.col(c).alias(f"new_{c}") for c in ends], "_old.*")
    best = found.select(
        *TRIP_COLUMNS,
        *[F.least(_match(side), _match(side, "new_")).alias(f"_{side}") for side in SIDES],
        F.struct(*ends).alias("_old"),
    )
    chosen = best.select(*TRIP_COLUMNS, "_old", *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in SIDES for c in ("fix_ts", "lon", "lat")])
    return chosen.where(~F.col("_old").eqNullSafe(F.struct(*ends))).drop("_old")


def od_stream(
    lines: DataFrame,
    fixes: ChangeTable,
    trips: ChangeTable,
    band_counts: ChangeTable,
    checkpoint: str,
    service_date=SERVICE_DATE,
) -> StreamingQuery:
    """Keep the service date's trips located as lines of :func:`tagged_feeds` land.

    ``fixes`` stores the fixes so far, ``trips`` every trip with its nearest
    fixes (read it with :func:`read_od`) and ``band_counts`` the region's trips and
    fares per side and hour band, always those of the trips committed so far.
    The edges of the fixes' hours are kept in a table beside ``fixes``.
    """
    edges = ChangeTable(fixes.spark, f"{fixes.root}-edges", fixes.schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Repeats may stay: the match takes one fix a second.
        fixes.commit(cleaning.distinct_fixes_rows(cleaning.parse_gps(batch.where(F.col("feed") == "gps").drop("feed"))), batch_id)
        if batch_id and not edges.segments():
            # Fixes stored before their edges were kept.
            edges.commit(hour_edges(fixes.read(before=batch_id)), batch_id - 1)
        edges.commit(hour_edges(fixes.changes(batch_id)), batch_id)
        if not trips.has(batch_id):
            landed = cleaning.clean_trips(cleaning.parse_meter(batch.where(F.col("feed") == "meter").drop("feed")), service_date)
            before = trips.read(before=batch_id).persist()
            new = landed.join(before, TRIP_COLUMNS, "left_anti").persist()
            # Counted first, so that their sizes are known when the joins with the fixes are planned.
            before.count(), new.count()
            near_new = candidate_fixes(new, fixes.read(), edges.read()).persist()
            new_edges = edges.changes(batch_id)
            near_known = candidate_fixes(before, fixes.changes(batch_id), new_edges).persist()
            located = match_ends(new, near_new)
            better = _improved(before, near_known, new_edges)
            trips.commit(new.join(located, TRIP_COLUMNS, "left").unionByName(better), batch_id)
            for kept in (before, new, near_new, near_known):
                kept.unpersist()
        if not band_counts.has(batch_id):
            now = trips.changes(batch_id)
            before = trips.read(before=batch_id, only=now.select(*TRIP_COLUMNS))
            change = _band_sums(now, 1, service_date).unionByName(_band_sums(before, -1, service_date))
            sums = change.unionByName(band_counts.read(before=batch_id)).groupBy(*BAND_KEY).agg(
                F.sum("trips").alias("trips"), F.sum("fare_total").cast("decimal(38,6)").alias("fare_total")
            )
            band_counts.commit(sums.where("trips > 0"), batch_id, gone=sums.where("trips = 0"))

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()


def _od(located: DataFrame) -> DataFrame:
    return od_measures(located.where(F.col("pickup_fix_ts").isNotNull()))


def _band_sums(located: DataFrame, sign: int, service_date) -> DataFrame:
    return (
        region_slices(_od(located), service_date)
        .groupBy(*BAND_KEY)
        .agg(
            (F.count(F.lit(1)) * sign).alias("trips"),
            (F.sum(F.col("fare").cast("decimal(28,6)")) * sign).cast("decimal(38,6)").alias("fare_total"),
        )
    )


def read_od(trips: ChangeTable) -> DataFrame:
    """The OD rows of the trips located so far."""
    return _od(trips.read())


def read_band_counts(band_counts: ChangeTable) -> DataFrame:
    """Trips and fares per side and band so far."""
    return band_counts.read().withColumn("fare_total", F.col("fare_total").cast("double"))
