"""Stay points of made-up tracks."""

import datetime as dt
import math
import random

from tripflow.plans import stays

START = dt.datetime(2014, 5, 25)


def km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def sequential(track):
    """``(start, end, fixes)`` of each stay, fix by fix."""
    found, i = [], 0
    while i < len(track):
        j = i + 1
        while j < len(track) and km(track[i], track[j]) <= 0.2:
            j += 1
        if track[j - 1][0] - track[i][0] >= 600:
            found.append((track[i][0], track[j - 1][0], j - i))
            i = j
        else:
            i += 1
    return found


def made_up_track(rng):
    """Drives, creeps, stands and falls silent in turn."""
    s, lon, lat, rows = 0, 114.0, 22.5, set()
    for _ in range(40):
        step = rng.choice([0.0, 0.00002, 0.0004, 0.001, 0.004])
        for _ in range(rng.randint(1, 40)):
            s += rng.choice([0, 10, 30, 30, 60, 700]) if rng.random() < 0.2 else 30
            lon, lat = lon + rng.uniform(-step, 2 * step), lat + rng.uniform(-step, step)
            rows.add((s, lon, lat))
    return sorted(rows)


def frame(spark, tracks):
    rows = [(plate, lon, lat, START + dt.timedelta(seconds=s)) for plate, track in tracks.items() for s, lon, lat in track]
    return spark.createDataFrame(rows, "plate string, lon double, lat double, fix_ts timestamp_ntz")


def test_stays_equal_the_sequential_scan_across_cuts(spark):
    rng = random.Random(5)
    tracks = {f"T{k}": made_up_track(rng) for k in range(60)}
    fixes = frame(spark, tracks)
    got = sorted(
        (r.plate, (r.start_ts - START).total_seconds(), (r.end_ts - START).total_seconds(), r.n_fixes)
        for r in stays.stays(fixes.union(fixes)).collect()
    )
    expected = sorted((plate, *stay) for plate, track in tracks.items() for stay in sequential(track))
    assert len(expected) > 100
    assert got == expected


def test_only_stretches_that_may_hold_a_stay_are_scanned(spark):
    moving = [(30 * i, 114.0 + 0.003 * i, 22.5) for i in range(1000)]
    standing = [(30 * i, 114.0, 22.5) for i in range(30)]
    left = stays._stretches(frame(spark, {"moving": moving, "standing": standing}), stays.STAY_RADIUS_KM, stays.STAY_MIN_S)
    assert {r.plate: r["count"] for r in left.groupBy("plate").count().collect()} == {"standing": 30}
