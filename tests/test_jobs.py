"""Writing jobs: report slices, export round trip, backfill and history merge."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from tripflow.operators import cleaning
from tripflow.plans import history, od, report
from tripflow.plans.matching import ALL_DATES
from tripflow.plans.od import Feeds, od_export, od_import

from .conftest import assert_same_rows, sf_dir
from .feeds import feed


@pytest.fixture(scope="module")
def feeds01(spark):
    return Feeds.at(spark, sf_dir("sf0.01"))


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_export_import_round_trip(spark, feeds01, scratch):
    table = feeds01.od()
    path = os.path.join(scratch, "lines")
    od.write_lines(od_export(table), path)
    back = od_import(spark.read.text(path))
    assert_same_rows(back.toPandas(), table.toPandas(), rtol=0)


def test_import_quarantines_malformed_lines(spark):
    # Made-up lines: one good, then a missing group, a bad time and a bad number.
    lines = spark.createDataFrame(
        [
            ("A;2014-05-25 08:00:00,1.5,2.5;2014-05-25 08:10:00,1.0,2.0;3.5,10.0,600",),
            ("A;2014-05-25 08:00:00,1.5,2.5;3.5,10.0,600",),
            ("A;2014-05-25 24:00:00,1.5,2.5;2014-05-25 08:10:00,1.0,2.0;3.5,10.0,600",),
            ("A;2014-05-25 08:00:00,x,2.5;2014-05-25 08:10:00,1.0,2.0;3.5,10.0,600",),
        ],
        "value string",
    )
    assert od_import(lines).count() == 1
    assert od.od_import_quarantine(lines).count() == 3


def test_plates_with_semicolons_keep_their_rows(spark, scratch):
    # Two made-up vehicles, one with the separator of the OD lines in its plate.
    plates = ["测A1;234", "测B12345"]
    gps = feed(spark, [f"{p},113.95,22.5,2014-05-25 08:00:00" for p in plates])
    meter = feed(spark, [f"{p},2014-05-25 08:00:00,2014-05-25 08:20:00,240,2000,m,1200,500" for p in plates])
    gps.write.parquet(os.path.join(scratch, "gps_feed.parquet"))
    meter.write.parquet(os.path.join(scratch, "meter_feed.parquet"))
    for query in (report.region_report, report.region_report_last_probe):
        assert sorted((r.plate, r.side) for r in query(spark, scratch).collect()) == sorted(
            (p, s) for p in plates for s in ("pickup", "dropoff")
        )
    assert rows_of(od.od_import_query(spark, scratch)) == rows_of(od.od_trips(spark, scratch))


def test_report_writer_layout(spark, feeds01, scratch):
    rows = report.region_report_rows(feeds01)
    out = os.path.join(scratch, "report")
    report.write_report(spark, rows, out, cleaning.quarantine(feeds01.gps, feeds01.meter))
    day = report.read_slices(spark, out, "day")
    assert rows_of(day) == rows_of(rows)
    bands = report.read_slices(spark, out, "bands")
    assert rows_of(bands) == rows_of(rows.where(F.col("band").isNotNull()))
    expected = {(r.side, r.band) for r in rows.where(F.col("band").isNotNull()).select("side", "band").distinct().collect()}
    found = {
        (side.split("=")[1], band.split("=")[1])
        for side in os.listdir(os.path.join(out, "bands")) if side.startswith("side=")
        for band in os.listdir(os.path.join(out, "bands", side)) if band.startswith("band=")
    }
    assert found == expected
    with pytest.raises(FileExistsError):
        report.write_report(spark, rows, out)


def test_failed_report_can_be_repeated(spark, feeds01, scratch):
    rows = report.region_report_rows(feeds01)
    out = os.path.join(scratch, "repeated")
    broken = spark.range(1).select(F.lit("gps").alias("feed"), F.raise_error(F.lit("made up for the test")).cast("string").alias("value"))
    with pytest.raises(Exception, match="made up for the test"):
        report.write_report(spark, rows, out, broken.select("feed", "value", F.lit("").alias("src_file"), F.lit("").alias("reason")))
    assert not os.path.exists(out)
    report.write_report(spark, rows, out)
    assert rows_of(report.read_slices(spark, out)) == rows_of(rows)


def test_report_without_rows_reads_back_empty(spark, feeds01, scratch):
    out = os.path.join(scratch, "empty")
    report.write_report(spark, report.region_report_rows(feeds01).where("false"), out)
    assert report.read_slices(spark, out).count() == report.read_slices(spark, out, "bands").count() == 0


def test_backfill_resumes_without_repeats(spark, feeds01, scratch):
    out = os.path.join(scratch, "backfill")
    assert history.backfill(spark, feeds01, ALL_DATES[:1], out)
    # A stop after the first date: the restart writes only the rest.
    written = history.backfill(spark, feeds01, ALL_DATES, out)
    assert [str(d) for d in written] == list(ALL_DATES[1:])
    assert history.backfill(spark, feeds01, ALL_DATES, out) == []
    got = history.read_backfill(spark, out)
    expected = None
    for day in ALL_DATES:
        part = report.region_report_rows(feeds01, day).withColumn("service_date", F.lit(day).cast("date"))
        expected = part if expected is None else expected.unionByName(part)
    assert rows_of(got) == rows_of(expected.select(*got.columns))


def test_history_merge_equals_batch(spark, feeds01, scratch):
    out = os.path.join(scratch, "history")
    final = history.merge_history(spark, feeds01, ALL_DATES, out)
    got = spark.read.parquet(final).select(*history.HISTORY_COLUMNS)
    trips = cleaning.clean_trips(feeds01.meter, None).where(F.to_date("dropoff_ts").isin(list(ALL_DATES)))
    batch = od.od_measures(
        od.match_ends(trips, feeds01.fixes()),
        [F.to_date("dropoff_ts").alias("service_date"), *cleaning.TRIP_COLUMNS[3:]],
    ).select(*history.HISTORY_COLUMNS)
    assert rows_of(got) == rows_of(batch)
    # Running again changes nothing.
    assert history.merge_history(spark, feeds01, ALL_DATES, out) == final
    assert rows_of(spark.read.parquet(final).select(*history.HISTORY_COLUMNS)) == rows_of(got)


def test_late_delta_against_counts(spark):
    root = sf_dir("sf0.1")
    got = history.report_late_delta(spark, root)
    everything = Feeds.at(spark, root)
    on_time = Feeds(
        everything.gps_raw.where(F.col("src_file") <= "gps_20140525.txt"),
        everything.meter_raw.where(F.col("src_file") <= "meter_20140525.txt"),
    )
    a = rows_of(report.region_report_rows(everything))
    b = rows_of(report.region_report_rows(on_time))
    expected = {k: (a.get(k, 0), b.get(k, 0)) for k in set(a) | set(b) if a.get(k, 0) != b.get(k, 0)}
    assert {tuple(r)[:-2]: tuple(r)[-2:] for r in got.collect()} == expected
