"""Costly inputs are computed once, however often a job reads them. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators import cleaning
from tripflow.operators.sequence import prefix_combine, running_sums
from tripflow.plans import history, models, quality, zones
from tripflow.plans.od import Feeds

from .feeds import feed


def counted(spark, df, column):
    """``df`` with a counter of how many of its rows were computed."""
    seen = spark.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(look, df.schema[column].dataType).asNondeterministic()(column)), seen


@pytest.fixture(scope="module")
def od(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        start = dt.datetime(2014, 5, 24 + i % 3, i % 24)
        a, b, c, d = (rng.uniform(0, 0.2) for _ in range(4))
        rows.append((f"P{i}", start, 114 + a, 22.5 + b, start, 114 + c, 22.5 + d, 5.0, 20.0, 300 + i, start.date()))
    return spark.createDataFrame(
        rows,
        "plate string, pickup_ts timestamp_ntz, pickup_lon double, pickup_lat double, dropoff_ts timestamp_ntz, "
        "dropoff_lon double, dropoff_lat double, distance_km double, fare double, duration_s long, service_date date",
    )


def test_hotspots_compute_trips_once(spark, od):
    trips, seen = counted(spark, od, "pickup_lon")
    assert sum(r.pickups for r in models.hotspots(trips, k=3).collect()) == 300
    assert seen.value == 300


def test_duration_model_computes_trips_once(spark, od):
    trips, seen = counted(spark, od, "duration_s")
    assert models.eta_predictions(trips).count() == 100
    assert seen.value == 300


def test_pagerank_computes_flows_once(spark):
    flows = spark.createDataFrame([(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0)], "src long, dst long, w double")
    flows, seen = counted(spark, flows, "w")
    assert abs(sum(r[1] for r in zones.pagerank(flows, tol=1e-3).collect()) - 1) < 1e-6
    assert seen.value == 4


def test_running_sums_equal_one_sum_at_a_time(spark):
    rng = random.Random(4)
    rows = [(f"k{rng.randint(0, 2)}", i, rng.randint(0, 9), rng.choice([None, 1, 2])) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, at long, a long, b long")
    bucket = F.floor(F.col("at") / 10)
    got = running_sums(df, ["k"], ["at"], bucket, {"all_a": "a", "all_b": "b"})
    expected = df
    for c in "ab":
        expected = prefix_combine(expected, ["k"], ["at"], bucket, F.col(c), "sum", f"all_{c}")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_history_parses_gps_lines_once(spark, scratch):
    files = [("gps_20140525.txt", "12:00:00"), ("gps_20140526.txt", "12:01:00")]
    lines = [(f"TEST0001,114.{k}00000,22.5,2014-05-25 {t},1,0,0,0", name, None) for k, (name, t) in enumerate(files, 1)]
    trip = ("TEST0001,2014-05-25 12:01:00,2014-05-25 12:20:00,240,5000,x,2000,0", "meter_20140525.txt", None)
    gps, seen = counted(spark, feed(spark, lines), "value")
    final = history.merge_history(spark, Feeds(gps, feed(spark, [trip])), ["2014-05-25"], f"{scratch}/history")
    # The fix that lands on the second day is the nearer one.
    assert [r.pickup_lon for r in spark.read.parquet(final).collect()] == [114.2]
    assert seen.value == 2


@pytest.mark.parametrize("parse", [cleaning.parse_gps, cleaning.parse_meter])
def test_lines_are_split_into_fields_once(spark, parse):
    plan = parse(feed(spark, ["made up"]).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_texts_dealt_out_to_tasks_give_the_same_counts(spark):
    rows = [("gps", f"f{i % 2}", f"line {i % 70}", "bad" if i % 70 == 3 else "normal") for i in range(200)]
    lines = spark.createDataFrame(rows, "feed string, src_file string, value string, status string")
    dealt = quality.quality_summary(lines, tasks=5)
    assert sorted(dealt.collect()) == sorted(quality.quality_summary(lines).collect())
    assert [(r.lines, r.repeats) for r in dealt.orderBy("src_file").collect()] == [(100, 65), (100, 65)]
