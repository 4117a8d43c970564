"""Stream tables, and trips matched while both feeds land in any order. All lines are made up."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tripflow.plans.od import Feeds, match_ends
from tripflow.plans.report import region_slices
from tripflow.sources.feeds import FEED_SCHEMA
from tripflow.streaming import od, quality
from tripflow.streaming.gps import FIX_SCHEMA
from tripflow.streaming.tables import FAN, ChangeTable

from .feeds import feed

DAY = dt.datetime(2014, 5, 25)


def rows(df):
    return collections.Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_change_table_keeps_the_latest_row_of_each_key(spark, scratch):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = ChangeTable(spark, f"{scratch}/t", schema, ["k"])
    log = ChangeTable(spark, f"{scratch}/log", schema)
    expected, added, states, rng = {}, [], [], random.Random(4)
    for batch in range(FAN * FAN + 2):
        states.append(dict(expected))
        changed = {rng.randrange(12): f"{batch}-{n}" for n in range(3)}
        gone = {k for k in expected if k not in changed and rng.random() < 0.2}
        new = spark.createDataFrame(list(changed.items()), schema)
        for _ in range(2):  # the second time is a replay
            table.commit(new, batch, gone=spark.createDataFrame([(k,) for k in gone], "k long"))
            log.commit(new, batch)
        assert dict(table.changes(batch).collect()) == changed
        expected = {k: v for k, v in (expected | changed).items() if k not in gone}
        added += changed.items()
        assert dict(map(tuple, table.read(before=batch).collect())) == states[-1]
    assert dict(map(tuple, table.read().collect())) == expected
    some = spark.createDataFrame([(3,), (99,)], "k long")
    assert dict(map(tuple, table.read(only=some).collect())) == {k: v for k, v in expected.items() if k == 3}
    assert sorted(map(tuple, log.read().collect())) == sorted(added)
    # Merged segments keep what is read, and written again, small.
    assert len(table.segments()) < 3 * FAN


@pytest.fixture
def landing(spark, scratch):
    """Feeds whose lines land in five rounds, each vehicle's trips often before its positions."""
    rng = random.Random(6)
    gps, meter = [], []
    for n in range(6):
        plate = f"测B1234{n}"
        for _ in range(12):
            at = DAY + dt.timedelta(seconds=rng.randrange(0, 80_000, 60))
            gps.append(f"{plate},{113.9 + rng.randrange(9) / 100},{22.48 + rng.randrange(9) / 100},{at}")
        for _ in range(5):
            at = DAY + dt.timedelta(seconds=rng.randrange(0, 70_000, 60))
            meter.append(f"{plate},{at},{at + dt.timedelta(seconds=900)},240,2000,m,{rng.randrange(1100, 2000)},500")
    meter += [meter[0], "测B99999,2014-05-25 08:00:00,2014-05-25 08:20:00,240,2000,m,1200,500"]
    rng.shuffle(gps)
    raw = {"gps": gps + gps[:5], "meter": meter}

    def land(number):
        for name, lines in raw.items():
            part = lines[number::5] if name == "gps" else lines[(4 - number) :: 5]
            feed(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    return land, Feeds(feed(spark, raw["gps"]), feed(spark, raw["meter"])), scratch


def test_trips_matched_as_feeds_land_equal_the_batch(spark, landing, monkeypatch):
    land, batch, root = landing
    fixes = ChangeTable(spark, f"{root}/fixes", FIX_SCHEMA)
    trips = ChangeTable(spark, f"{root}/trips", od.LOCATED_SCHEMA, od.LOCATED_KEY)
    counts = ChangeTable(spark, f"{root}/counts", od.BAND_COUNT_SCHEMA, od.BAND_KEY)

    def run():
        feeds = [spark.readStream.schema(FEED_SCHEMA).parquet(f"{root}/{name}") for name in ("gps", "meter")]
        query = od.od_stream(od.tagged_feeds(*feeds), fixes, trips, counts, f"{root}/checkpoint")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    for number in range(5):
        land(number)
        if number == 2:
            # A stop between the commits of two tables.
            with monkeypatch.context() as m:
                m.setattr(counts, "commit", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("made up for the test")))
                with pytest.raises(Exception, match="made up for the test"):
                    run()
        run()
    expected = batch.od()
    assert rows(od.read_od(trips)) == rows(expected) and expected.count() > 20
    assert trips.read().count() == expected.count() + 1  # one vehicle has no position
    sums = region_slices(expected).groupBy("side", "band").agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"))
    assert rows(od.read_band_counts(counts)) == rows(sums)


def test_few_fixes_are_matched_and_the_nearest_is_among_them(spark):
    rng = random.Random(8)
    at = lambda hours: DAY + dt.timedelta(seconds=rng.randrange(hours * 3600))
    fixes = [(f"测B1234{n % 4}", rng.randrange(3) + 113.0, rng.randrange(3) + 22.0, at(48)) for n in range(6000)]
    # One vehicle is silent for most of the time.
    fixes = [f for f in fixes if f[0] != "测B12340" or f[3].hour in (3, 21)]
    trips = [(f"测B1234{n % 4}", at(48), at(48)) for n in range(12)]
    trips = spark.createDataFrame(trips, "plate string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    parts = [spark.createDataFrame(fixes[n::2], FIX_SCHEMA) for n in range(2)]
    every = parts[0].union(parts[1])
    near = od.candidate_fixes(trips, every, od.hour_edges(parts[0]).union(od.hour_edges(parts[1])))
    assert rows(match_ends(trips, near)) == rows(match_ends(trips, every))
    assert near.count() < every.count() / 3


def test_texts_of_one_large_file_are_compared_by_many_tasks(spark):
    lines = spark.createDataFrame([("gps", "a.txt", f"line {n % 3000}") for n in range(4000)], quality.SEEN_SCHEMA)
    before = lines.where("value < 'line 2'").distinct()
    new = quality.new_texts(lines, before, tasks=16)
    assert rows(new) == rows(lines.distinct().subtract(before))
    shares = new.groupBy(F.spark_partition_id()).count().agg(F.count("count"), F.max("count")).first()
    assert shares[0] == 16 and shares[1] < new.count() / 8
