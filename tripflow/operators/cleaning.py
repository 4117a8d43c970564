"""Cleaning of the raw GPS and taximeter feeds.

Every raw line is parsed once into typed fields plus a ``status``:

* ``bad``      -- malformed; kept aside in the quarantine with a ``reason``;
* ``dropped``  -- well formed but excluded by rule (GPS longitude NaN or
  exactly 100, meter fare text exactly ``1000`` under the lexical rule);
* ``repaired`` -- mis-scaled values that are rescaled;
* ``normal``   -- used as is.

The GPS feed is never filtered by date: a trip near midnight needs fixes of
the neighbouring day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import as_date
from ..functions.parsing import is_number, to_number, to_wallclock

FIX_COLUMNS = ["plate", "lon", "lat", "fix_ts"]
TRIP_COLUMNS = [
    "plate",
    "pickup_ts",
    "dropoff_ts",
    "unit_price_minor",
    "distance_m",
    "meter_time",
    "fare_minor",
    "empty_distance_m",
]

# Fare threshold of the meter feed, in minor units; the lexical rule compares
# the raw fare text with this text in code-point order.
FARE_THRESHOLD = 1000
FARE_THRESHOLD_TEXT = "1000"
# Longitude threshold of the GPS feed: below it a fix is ten times too small.
LON_THRESHOLD = 100.0
# Repaired GPS plates are cut to this many characters.
PLATE_LENGTH = 7

LEXICAL = "lexical"
NUMERIC = "numeric"


def _evaluate_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns`` behind a one-element generator.

    Filters on derived columns such as ``status`` are otherwise pushed below
    the projection and rewritten in terms of the raw text, which repeats the
    field splitting and pattern matching once per reference. A generator's
    output cannot be rewritten that way, so each line is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _split_once(raw: DataFrame, count: int) -> DataFrame:
    """Raw lines with ``_f``: their first ``count`` fields and, as one more element, the untouched rest.

    A generator works out each of its columns anew, so the fields are split off before
    they are read; otherwise every use of a field would split the line again.
    """
    fields = F.split(F.coalesce(F.col("value"), F.lit("")), ",", count + 1)
    return _evaluate_once(raw, [F.col("value"), F.col("src_file"), F.col("recv_ts"), fields.alias("_f")])


def _first_failed(checks: list[tuple[Column, str]]) -> Column:
    """Text naming the first failed check, or null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = (
            F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
        )
    return expr


def parse_gps(raw: DataFrame) -> DataFrame:
    """Parse raw GPS lines.

    Output: ``plate, lon, lat, fix_ts`` (typed, not yet repaired), ``status``,
    ``reason`` and the raw ``value, src_file, recv_ts``.
    """
    fields = F.col("_f")
    plate, lon_text, lat_text, ts_text = (F.get(fields, i) for i in range(4))
    parsed = _evaluate_once(
        _split_once(raw, 4),
        [
            F.col("value"),
            F.col("src_file"),
            F.col("recv_ts"),
            F.size(fields).alias("_n"),
            plate.alias("plate"),
            is_number(lon_text).alias("_lon_ok"),
            is_number(lat_text).alias("_lat_ok"),
            F.trim(lon_text).try_cast("double").alias("lon"),
            F.trim(lat_text).try_cast("double").alias("lat"),
            to_wallclock(ts_text).alias("fix_ts"),
        ],
    )
    lon = F.col("lon")
    reason = _first_failed(
        [
            (F.col("_n") < 4, "too few fields"),
            (~F.col("_lon_ok"), "longitude is not a number"),
            (~F.col("_lat_ok"), "latitude is not a number"),
            (F.col("fix_ts").isNull(), "invalid fix time"),
            (
                ~F.isnan(lon) & (lon < LON_THRESHOLD) & (F.length("plate") < PLATE_LENGTH),
                "repaired plate shorter than 7 characters",
            ),
        ]
    )
    status = (
        F.when(reason.isNotNull(), "bad")
        .when(F.isnan(lon) | (lon == LON_THRESHOLD), "dropped")
        .when(lon > LON_THRESHOLD, "normal")
        .otherwise("repaired")
    )
    return _evaluate_once(
        parsed,
        [
            F.col("plate"),
            F.when(F.col("_lon_ok"), lon).alias("lon"),
            F.when(F.col("_lat_ok"), F.col("lat")).alias("lat"),
            F.col("fix_ts"),
            status.alias("status"),
            reason.alias("reason"),
            F.col("value"),
            F.col("src_file"),
            F.col("recv_ts"),
        ],
    )


def located_lines(parsed: DataFrame, *extra: Column) -> DataFrame:
    """Normal and repaired lines as fixes, in one pass over the parsed feed, with ``extra`` columns.

    Repaired lines have both coordinates multiplied by ten and the plate cut
    to its first seven characters. ``_repaired`` tells the two apart.
    """
    repaired = F.col("status") == "repaired"
    return parsed.where(F.col("status").isin("normal", "repaired")).select(
        F.when(repaired, F.substring("plate", 1, PLATE_LENGTH)).otherwise(F.col("plate")).alias("plate"),
        F.when(repaired, F.col("lon") * 10).otherwise(F.col("lon")).alias("lon"),
        F.when(repaired, F.col("lat") * 10).otherwise(F.col("lat")).alias("lat"),
        F.col("fix_ts"),
        repaired.alias("_repaired"),
        *extra,
    )


def clean_gps(parsed: DataFrame) -> DataFrame:
    """Typed positions: distinct normal fixes plus every repaired line (repeats kept).

    One aggregation serves both: normal fixes collapse to one row, repaired
    ones are grouped with their count and expanded back, so the feed is read
    once and repeated repaired lines are combined map-side before the shuffle.
    """
    grouped = located_lines(parsed).groupBy(*FIX_COLUMNS, "_repaired").agg(F.count(F.lit(1)).alias("_n"))
    copies = F.when(F.col("_repaired"), F.col("_n")).otherwise(F.lit(1)).cast("int")
    return grouped.select(*FIX_COLUMNS, F.explode(F.array_repeat(F.lit(0), copies))).select(*FIX_COLUMNS)


def distinct_fixes_rows(parsed: DataFrame) -> DataFrame:
    """Cleaned fixes of normal and repaired lines, before de-duplication."""
    return located_lines(parsed).select(*FIX_COLUMNS)


def distinct_fixes(parsed: DataFrame) -> DataFrame:
    """Distinct cleaned fixes ``(plate, lon, lat, fix_ts)`` -- the vehicle tracks.

    Equals de-duplicating :func:`clean_gps`, in one pass and one aggregation.
    """
    return located_lines(parsed).select(*FIX_COLUMNS).distinct()


def parse_meter(raw: DataFrame) -> DataFrame:
    """Parse raw taximeter lines.

    Output: the eight typed trip fields (not yet repaired), ``fare_text`` (the
    raw fare text the lexical rule reads), ``status`` and ``reason`` under the
    lexical rule, ``numeric_status`` under the numeric rule, and the raw
    ``value, src_file, recv_ts``.
    """
    fields = F.col("_f")
    f = [F.get(fields, i) for i in range(8)]
    parsed = _evaluate_once(
        _split_once(raw, 8),
        [
            F.col("value"),
            F.col("src_file"),
            F.col("recv_ts"),
            F.size(fields).alias("_n"),
            f[0].alias("plate"),
            to_wallclock(f[1]).alias("pickup_ts"),
            to_wallclock(f[2]).alias("dropoff_ts"),
            to_number(f[3]).alias("unit_price_minor"),
            to_number(f[4]).alias("distance_m"),
            f[5].alias("meter_time"),
            to_number(f[6]).alias("fare_minor"),
            to_number(f[7]).alias("empty_distance_m"),
            f[6].alias("fare_text"),
        ],
    )
    reason = _first_failed(
        [
            (F.col("_n") < 8, "too few fields"),
            (F.col("pickup_ts").isNull(), "invalid pickup time"),
            (F.col("dropoff_ts").isNull(), "invalid drop-off time"),
            (F.col("unit_price_minor").isNull(), "unit price is not a number"),
            (F.col("distance_m").isNull(), "distance is not a number"),
            (F.col("fare_minor").isNull(), "fare is not a number"),
            (F.col("empty_distance_m").isNull(), "empty distance is not a number"),
        ]
    )
    fare_text = F.col("fare_text")
    status = (
        F.when(reason.isNotNull(), "bad")
        .when(fare_text > F.lit(FARE_THRESHOLD_TEXT), "normal")
        .when(fare_text < F.lit(FARE_THRESHOLD_TEXT), "repaired")
        .otherwise("dropped")
    )
    numeric_status = (
        F.when(reason.isNotNull(), "bad")
        .when(F.col("fare_minor") >= FARE_THRESHOLD, "normal")
        .otherwise("repaired")
    )
    return _evaluate_once(
        parsed,
        [
            *[F.col(c) for c in TRIP_COLUMNS],
            F.col("fare_text"),
            status.alias("status"),
            numeric_status.alias("numeric_status"),
            reason.alias("reason"),
            F.col("value"),
            F.col("src_file"),
            F.col("recv_ts"),
        ],
    )


def repaired_trips(parsed: DataFrame, fare_rule: str = LEXICAL) -> DataFrame:
    """Good trips with unscaled values rescaled, before any date filter or de-duplication.

    Unscaled trips have price and fare multiplied by 100 and both distances by
    1000. The lexical rule drops fare text equal to ``1000``.
    """
    if fare_rule not in (LEXICAL, NUMERIC):
        raise ValueError(f"unknown fare rule {fare_rule!r}")
    status = F.col("status") if fare_rule == LEXICAL else F.col("numeric_status")
    repair = status == "repaired"

    def scaled(name: str, factor: int) -> Column:
        return F.when(repair, F.col(name) * factor).otherwise(F.col(name)).alias(name)

    return parsed.where(status.isin("normal", "repaired")).select(
        "plate",
        "pickup_ts",
        "dropoff_ts",
        scaled("unit_price_minor", 100),
        scaled("distance_m", 1000),
        "meter_time",
        scaled("fare_minor", 100),
        scaled("empty_distance_m", 1000),
    )


def clean_trips(
    parsed: DataFrame, service_date: str | dt.date | None, fare_rule: str = LEXICAL
) -> DataFrame:
    """Distinct cleaned trips whose drop-off falls on ``service_date``.

    With ``service_date=None`` every date is kept and the trips are distinct
    per drop-off date (which is the same as distinct overall).
    """
    trips = repaired_trips(parsed, fare_rule)
    if service_date is not None:
        trips = trips.where(F.to_date("dropoff_ts") == F.lit(as_date(service_date)))
    return trips.distinct()


def quarantine(parsed_gps: DataFrame | None, parsed_meter: DataFrame | None) -> DataFrame:
    """Bad lines of either feed: ``feed, src_file, recv_ts, value, reason``."""
    parts = []
    for feed, parsed in (("gps", parsed_gps), ("meter", parsed_meter)):
        if parsed is not None:
            parts.append(
                parsed.where(F.col("status") == "bad").select(
                    F.lit(feed).alias("feed"), "src_file", "recv_ts", "value", "reason"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
