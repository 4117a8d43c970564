"""The time matches against brute-force searches on random tracks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators.sequence import prefix_combine, time_bucket
from tripflow.operators.timematch import last_probe_fix, nearest_fix

BASE = dt.datetime(2014, 5, 25)


def random_case(seed, plates=4, fixes=60, lookups=80, span=20000):
    rng = random.Random(seed)
    fx, lk = set(), set()
    for p in range(plates):
        plate = f"P{p}"
        n = rng.randint(0, fixes)
        for _ in range(n):
            s = rng.randint(0, span)
            # Several fixes may share a second; lon/lat ties are rare but allowed.
            fx.add((plate, BASE + dt.timedelta(seconds=s), float(rng.randint(0, 3)), float(rng.randint(0, 3))))
        for _ in range(rng.randint(0, lookups)):
            lk.add((plate, BASE + dt.timedelta(seconds=rng.randint(-500, span + 500))))
    return sorted(fx), sorted(lk)


def brute_nearest(fx, lk):
    out = {}
    for plate, t in lk:
        track = [f for f in fx if f[0] == plate]
        if not track:
            continue
        best = min(track, key=lambda f: (abs((f[1] - t).total_seconds()), f[1], f[2], f[3]))
        out[(plate, t)] = best[1:]
    return out


def brute_last_probe(fx, lk):
    out = {}
    for plate, t in lk:
        track = sorted(f[1:] for f in fx if f[0] == plate)
        if not track:
            continue
        lo, hi, mid = 0, len(track) - 1, -1
        while lo <= hi:
            mid = (lo + hi) // 2
            if track[mid][0] == t:
                break
            if t < track[mid][0]:
                hi = mid - 1
            else:
                lo = mid + 1
        out[(plate, t)] = track[mid]
    return out


def frames(spark, fx, lk):
    f = spark.createDataFrame(fx or [("X", BASE, 0.0, 0.0)][:0], "plate string, fix_ts timestamp_ntz, lon double, lat double")
    l = spark.createDataFrame(lk, "plate string, t timestamp_ntz")
    return f, l


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_s", [600, 3600, 86400])
def test_nearest_matches_brute_force(spark, seed, bucket_s):
    fx, lk = random_case(seed)
    f, l = frames(spark, fx, lk)
    got = {(r.plate, r.t): (r.fix_ts, r.lon, r.lat) for r in nearest_fix(l, f, bucket_s=bucket_s).collect()}
    assert got == brute_nearest(fx, lk)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_s", [60, 3600, 86400])
def test_last_probe_matches_brute_force(spark, seed, bucket_s):
    fx, lk = random_case(seed)
    f, l = frames(spark, fx, lk)
    got = {(r.plate, r.t): (r.fix_ts, r.lon, r.lat) for r in last_probe_fix(l, f, bucket_s=bucket_s).collect()}
    assert got == brute_last_probe(fx, lk)


def test_last_probe_is_not_nearest(spark):
    # Fixes at 0, 100 and 200 s: time 99 takes 0, time 101 takes 200.
    fx = [("A", BASE + dt.timedelta(seconds=s), float(s), 0.0) for s in (0, 100, 200)]
    lk = [("A", BASE + dt.timedelta(seconds=99)), ("A", BASE + dt.timedelta(seconds=101))]
    f, l = frames(spark, fx, lk)
    got = {r.t: r.lon for r in last_probe_fix(l, f).collect()}
    assert got == {lk[0][1]: 0.0, lk[1][1]: 200.0}
    near = {r.t: r.lon for r in nearest_fix(l, f).collect()}
    assert near == {lk[0][1]: 100.0, lk[1][1]: 100.0}


def test_dominant_plate_is_spread_over_tasks(spark):
    # One made-up plate that sends a fix every second for ten hours.
    second = F.timestamp_seconds(F.col("id") + 1_400_976_000).cast("timestamp_ntz")
    fixes = spark.range(36_000).select(F.lit("A").alias("plate"), second.alias("fix_ts"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "50"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        numbered = prefix_combine(fixes, ["plate"], ["fix_ts"], time_bucket(F.col("fix_ts")), F.lit(1), "sum", "n")
        tasks = numbered.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.max("n").alias("n")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(t.n for t in tasks) == sum(t.rows for t in tasks) == 36_000
    assert max(t.rows for t in tasks) < 0.07 * 36_000
