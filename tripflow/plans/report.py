"""The daily region report: trips that start or end inside a region box.

Each OD row whose pickup lies in the box gives a ``pickup`` row, each whose
drop-off lies in it a ``dropoff`` row (a trip can give both). ``band`` is the
hour band of that side's time on the service date, null on any other date --
a pickup the evening before still belongs to the day slice.

:func:`write_report` writes the slices as OD text lines::

    <out>/day/side=<side>/                  every row of the side
    <out>/bands/side=<side>/band=<band>/    one folder per non-null band
    <out>/quarantine/feed=<feed>/           malformed input lines

Run as a job with::

    spark-submit region_report.py GPS_PATH METER_PATH DATE OUT [--match last_probe]
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import DEFAULT_BANDS, band_of
from ..functions.geo import NANSHAN, Box
from ..operators import cleaning
from ..sources import sinks
from .od import (
    LAST_PROBE,
    NEAREST,
    OD_COLUMNS,
    SERVICE_DATE,
    Feeds,
    build_od,
    od_line,
    parse_od_lines,
)
from .feed_sql import (
    GPS_PARSED_CTE,
    LAST_PROBE_ENDS_CTE,
    METER_PARSED_CTE,
    NEAREST_ENDS_CTE,
    OD_COLUMN_LIST,
    OD_FROM_MATCHED,
    REGION_CTE,
    TRIPS_ON_DAY_CTE,
    with_ctes,
)

SIDES = ("pickup", "dropoff")
REPORT_COLUMNS = OD_COLUMNS + ["side", "band"]


def region_slices(
    od: DataFrame, service_date=SERVICE_DATE, box: Box = NANSHAN, bands=DEFAULT_BANDS
) -> DataFrame:
    """OD rows per side whose point lies in ``box``, with ``side`` and ``band``.

    One pass over the OD rows: each row yields up to two side rows.
    """
    sides = F.array(
        *[
            F.when(
                box.contains(F.col(f"{s}_lon"), F.col(f"{s}_lat")),
                F.struct(
                    F.lit(s).alias("side"),
                    band_of(F.col(f"{s}_ts"), service_date, bands).alias("band"),
                ),
            )
            for s in SIDES
        ]
    )
    return od.select(
        *OD_COLUMNS, F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("_s")
    ).select(*OD_COLUMNS, "_s.side", "_s.band")


def region_report_rows(
    fd: Feeds,
    service_date=SERVICE_DATE,
    match: str = NEAREST,
    box: Box = NANSHAN,
    bands=DEFAULT_BANDS,
) -> DataFrame:
    od = build_od(fd.trips(service_date), fd.fixes(), match)
    return region_slices(od, service_date, box, bands)


def write_report(spark: SparkSession, report: DataFrame, out: str, quarantine: DataFrame | None = None) -> DataFrame:
    """Write the day and band slices (and the quarantine) under ``out``; returns the report's stored rows.

    Fails before writing anything if ``out`` exists. The report is stored
    once in the shared checkpoint folder so both slice writes read the same
    rows instead of recomputing the match. Empty slices get no folder. The
    slices are written beside ``out`` and moved there once all are complete,
    so a job that failed can simply be run again.
    """
    if sinks.path_exists(spark, out):
        raise FileExistsError(f"output root already exists: {out}")
    stored = sinks.cut_lineage(report)
    lines = stored.select(od_line().alias("value"), "side", "band")
    attempt = f"{out.rstrip('/')}.attempt-{uuid.uuid4().hex}"
    lines.select("value", "side").write.mode("errorifexists").partitionBy("side").text(f"{attempt}/day")
    (
        lines.where(F.col("band").isNotNull())
        .write.mode("errorifexists")
        .partitionBy("side", "band")
        .text(f"{attempt}/bands")
    )
    if quarantine is not None:
        (
            quarantine.select("feed", F.concat_ws("\t", "src_file", "reason", "value").alias("value"))
            .write.mode("errorifexists")
            .partitionBy("feed")
            .text(f"{attempt}/quarantine")
        )
    if sinks.path_exists(spark, out):
        raise FileExistsError(f"output root already exists: {out}")
    sinks.rename(spark, attempt, out)
    return stored


def run_region_report(
    spark: SparkSession,
    gps_path: str,
    meter_path: str,
    service_date,
    out: str,
    match: str = NEAREST,
    box: Box = NANSHAN,
    bands=DEFAULT_BANDS,
) -> None:
    """The daily job: clean both feeds, match, slice and write under ``out``."""
    if sinks.path_exists(spark, out):
        raise FileExistsError(f"output root already exists: {out}")
    fd = Feeds.read(spark, gps_path, meter_path)
    report = region_report_rows(fd, service_date, match, box, bands)
    write_report(spark, report, out, cleaning.quarantine(fd.gps, fd.meter))


def read_slices(
    spark: SparkSession, out: str, kind: str = "day", service_date=SERVICE_DATE, bands=DEFAULT_BANDS
) -> DataFrame:
    """Read written slices back as typed report rows; ``kind`` is ``day`` or ``bands``.

    Day slices do not record the band; it follows from the side's time.
    """
    raw = spark.read.text(f"{out}/{kind}")
    if "side" not in raw.columns:  # no slice has rows
        raw = raw.select("value", F.lit(None).cast("string").alias("side"), F.lit(None).cast("string").alias("band"))
    rows = parse_od_lines(raw).where(F.col("reason").isNull())
    if kind == "day":
        time = F.when(F.col("side") == "pickup", F.col("pickup_ts")).otherwise(F.col("dropoff_ts"))
        rows = rows.withColumn("band", band_of(time, service_date, bands))
    return rows.select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- queries


def _written_report(spark: SparkSession, root: str, match: str) -> DataFrame:
    fd, out = Feeds.at(spark, root), sinks.fresh_dir(spark, "region_report")
    return write_report(spark, region_report_rows(fd, match=match), out, cleaning.quarantine(fd.gps, fd.meter))


def region_report(spark: SparkSession, root: str) -> DataFrame:
    """Region report of the service day, nearest-fix match: slices and quarantine are written, too."""
    return _written_report(spark, root, NEAREST)


def region_report_last_probe(spark: SparkSession, root: str) -> DataFrame:
    """As ``region_report``, with the last-probe match."""
    return _written_report(spark, root, LAST_PROBE)


def band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Report rows and fare total per side and band (null band its own group)."""
    return (
        region_report_rows(Feeds.at(spark, root))
        .groupBy("side", "band")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"))
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Daily region OD report")
    parser.add_argument("gps_path")
    parser.add_argument("meter_path")
    parser.add_argument("service_date")
    parser.add_argument("out")
    parser.add_argument("--match", choices=[NEAREST, LAST_PROBE], default=NEAREST)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("region_report").getOrCreate()
    run_region_report(spark, args.gps_path, args.meter_path, args.service_date, args.out, args.match)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- DuckDB statements of the same rules

_NEAREST_OD = (GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, NEAREST_ENDS_CTE, OD_FROM_MATCHED)

REGION_REPORT_NEAREST_SQL = with_ctes(*_NEAREST_OD, REGION_CTE) + f"SELECT {OD_COLUMN_LIST}, side, band FROM report"

REGION_REPORT_LAST_PROBE_SQL = (
    with_ctes(GPS_PARSED_CTE, METER_PARSED_CTE, TRIPS_ON_DAY_CTE, LAST_PROBE_ENDS_CTE, OD_FROM_MATCHED, REGION_CTE)
    + f"SELECT {OD_COLUMN_LIST}, side, band FROM report"
)

BAND_COUNTS_SQL = with_ctes(*_NEAREST_OD, REGION_CTE) + (
    "SELECT side, band, count(*) AS trips, sum(fare) AS fare_total FROM report GROUP BY side, band"
)
