"""Multi-day jobs: backfilling the report, merging late lines, sizing their effect.

Writes are committed by moving a finished attempt folder into its final
place, so a stopped job leaves either a complete partition or none. Attempt
folders live under ``_attempts`` (ignored by Spark's readers) and are never
reused: a restart writes a fresh attempt and the partial one is left unused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import as_date
from ..operators import cleaning
from ..sources import sinks
from ..sources.feeds import file_date
from .matching import ALL_DATES
from .od import NEAREST, SERVICE_DATE, Feeds, match_ends, od_measures
from .report import REPORT_COLUMNS, region_report_rows, region_slices

TRIP_COLUMNS = cleaning.TRIP_COLUMNS
HISTORY_COLUMNS = (
    ["service_date"]
    + TRIP_COLUMNS
    + ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "distance_km", "fare", "duration_s"]
)


def _commit(spark: SparkSession, df: DataFrame, out: str, final: str) -> None:
    attempt = f"{out}/_attempts/{final.rsplit('/', 1)[-1]}-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    sinks.rename(spark, attempt, final)


def backfill(spark: SparkSession, fd: Feeds, dates, out: str, match: str = NEAREST) -> list[dt.date]:
    """Write the region report of each date to ``out/service_date=D``; returns the dates written.

    Dates whose partition already exists are skipped. The pending dates are
    matched together in one pass over the tracks, stored once in the shared
    checkpoint folder, and then written date by date.
    """
    pending = [as_date(d) for d in dates if not sinks.path_exists(spark, f"{out}/service_date={as_date(d)}")]
    if not pending:
        return []
    trips = cleaning.clean_trips(fd.meter, None).where(F.to_date("dropoff_ts").isin(pending))
    od = od_measures(match_ends(trips, fd.fixes(), match), [F.to_date("dropoff_ts").alias("_day")])
    od = sinks.cut_lineage(od)
    for day in pending:
        rows = region_slices(od.where(F.col("_day") == F.lit(day)), day)
        _commit(spark, rows.select(*REPORT_COLUMNS), out, f"{out}/service_date={day}")
    return pending


def read_backfill(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out)
    return rows.select(F.col("service_date").cast("date").alias("service_date"), *REPORT_COLUMNS)


def late_delta(on_time: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Report rows whose count differs between two runs, with both counts."""
    tagged = all_lines.withColumn("_a", F.lit(1)).withColumn("_o", F.lit(0)).unionByName(
        on_time.withColumn("_a", F.lit(0)).withColumn("_o", F.lit(1))
    )
    counts = tagged.groupBy(*REPORT_COLUMNS).agg(
        F.sum("_a").cast("bigint").alias("n_all"), F.sum("_o").cast("bigint").alias("n_on_time")
    )
    return counts.where(F.col("n_all") != F.col("n_on_time"))


def lines_by_day(fd: Feeds) -> DataFrame:
    """Lines of both feeds by the date of their landing file."""
    g = fd.gps_raw.select(file_date(F.col("src_file")).alias("d"))
    m = fd.meter_raw.select(file_date(F.col("src_file")).alias("d"))
    return g.union(m).groupBy("d").agg(F.count(F.lit(1)).alias("lines"))


def _landed_by(raw: DataFrame, day: dt.date) -> DataFrame:
    return raw.where(file_date(F.col("src_file")) <= F.lit(day))


def _landed_fixes(fd: Feeds) -> DataFrame:
    """Distinct fixes with the day they first landed, stored so that each day's merge reads them typed."""
    parsed = cleaning.parse_gps(fd.gps_raw)
    lines = cleaning.located_lines(parsed, file_date(F.col("src_file")).alias("landed"))
    first = lines.where(F.col("landed").isNotNull()).groupBy(*cleaning.FIX_COLUMNS).agg(F.min("landed").alias("landed"))
    return sinks.stored(first, "landed_fixes")


def merge_history(spark: SparkSession, fd: Feeds, dates, out: str, match: str = NEAREST) -> str:
    """Fold the landing files day by day into a cumulative matched-trip table.

    Version ``out/version=YYYY-MM-DD_LINES`` holds the table once all files up
    to that landing day are in, ``LINES`` being the lines in them. Lines that
    land later for a day already merged change that number, so the day and those
    after it are merged anew. A merge re-matches the trips that are new and the
    trips of every plate that received new fixes that day (a late fix may
    move their ends), and keeps every other row as it was. Committed
    versions are skipped on restart, and re-running a merge rebuilds the
    same version from the same input. Returns the final version's folder.
    """
    dates = [as_date(d) for d in dates]
    landed = sorted(lines_by_day(fd).where(F.col("d").isNotNull()).collect())
    previous, lines, landed_fixes = None, 0, None
    for day, new_lines in landed:
        lines += new_lines
        final = f"{out}/version={day}_{lines}"
        if sinks.path_exists(spark, final):
            previous = final
            continue
        if landed_fixes is None:
            landed_fixes = _landed_fixes(fd)
        meter_now = cleaning.parse_meter(_landed_by(fd.meter_raw, day))
        trips = cleaning.clean_trips(meter_now, None).where(F.to_date("dropoff_ts").isin(dates))
        touched_plates = landed_fixes.where(F.col("landed") == F.lit(day)).select("plate").distinct()
        if previous is None:
            redo = trips
            kept = None
        else:
            table = spark.read.parquet(previous).select(*HISTORY_COLUMNS)
            known = table.select(*TRIP_COLUMNS)
            redo = trips.join(known, TRIP_COLUMNS, "left_anti").unionByName(
                trips.join(touched_plates, "plate", "left_semi")
            ).distinct()
            kept = table.join(redo, TRIP_COLUMNS, "left_anti")
        fixes = landed_fixes.where(F.col("landed") <= F.lit(day)).drop("landed").join(redo.select("plate").distinct(), "plate", "left_semi")
        matched = od_measures(
            match_ends(redo, fixes, match),
            [F.to_date("dropoff_ts").alias("service_date"), *TRIP_COLUMNS[3:]],
        ).select(*HISTORY_COLUMNS)
        table_now = matched if kept is None else kept.unionByName(matched)
        _commit(spark, table_now, out, final)
        previous = final
    return previous


# ---------------------------------------------------------------- queries


def region_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The region report of every service date, written per date and read back."""
    out = sinks.fresh_dir(spark, "region_report_backfill")
    backfill(spark, Feeds.at(spark, root), ALL_DATES, out)
    return read_backfill(spark, out)


def report_late_delta(spark: SparkSession, root: str) -> DataFrame:
    """How lines landing after the service day change its region report."""
    everything = Feeds.at(spark, root)
    on_time = Feeds(
        _landed_by(everything.gps_raw, SERVICE_DATE), _landed_by(everything.meter_raw, SERVICE_DATE)
    )
    return late_delta(region_report_rows(on_time), region_report_rows(everything))


def od_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """The cumulative matched-trip table after merging every landing file."""
    out = sinks.fresh_dir(spark, "od_history")
    final = merge_history(spark, Feeds.at(spark, root), ALL_DATES, out)
    return spark.read.parquet(final).select(*HISTORY_COLUMNS)
