"""Reach times, uncovered rides and pooled rides against brute force over made-up rows."""

import datetime as dt
import heapq
import math
import random

import pytest

from tripflow.operators.cleaning import parse_gps, parse_meter
from tripflow.operators.reach import least_costs
from tripflow.plans import pooling, traffic
from tripflow.plans.od import OD_COLUMNS, Feeds

from .conftest import sf_dir
from .feeds import feed

DAY = dt.datetime(2014, 5, 25)


def km(lon1, lat1, lon2, lat2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def dijkstra(cells):
    """``{(group, x, y): cost}`` of rows ``(group, x, y, across_x, across_y, start)``."""
    at = {c[:3]: c for c in cells}
    cost = {c[:3]: 0.0 for c in cells if c[5]}
    heap = [(0.0, k) for k in cost]
    while heap:
        so_far, (g, x, y) = heapq.heappop(heap)
        if so_far > cost[g, x, y]:
            continue
        for axis, near in ((3, (g, x - 1, y)), (3, (g, x + 1, y)), (4, (g, x, y - 1)), (4, (g, x, y + 1))):
            if near in at:
                there = so_far + at[g, x, y][axis] + at[near][axis]
                if there < cost.get(near, math.inf):
                    cost[near] = there
                    heapq.heappush(heap, (there, near))
    return cost


@pytest.mark.parametrize("tile", [3, 64])
def test_least_costs_equal_dijkstra(spark, tile):
    rng = random.Random(7)
    cells = [
        (g, x, y, rng.random() * 9, rng.random() * 9, rng.random() < 0.02)
        for g in "ab" for x in range(-8, 9) for y in range(-8, 9) if rng.random() < 0.75
    ]
    df = spark.createDataFrame(cells, "g string, x long, y long, across_x double, across_y double, start boolean")
    got = {(r.g, r.x, r.y): r.cost for r in least_costs(df, "g", tile).collect()}
    expected = dijkstra(cells)
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-9) for k in got)
    assert least_costs(df.where("not start"), "g", tile).count() == 0
    assert least_costs(df.limit(0), "g", tile).count() == 0


def test_reach_times_equal_dijkstra_on_every_band(spark):
    driven = traffic.moves(traffic.probes(Feeds.at(spark, sf_dir("sf0.001"), meter=False).gps))
    total = {}
    bands = {h: b for b, lo, hi in (("00_05", 0, 5), ("06_09", 6, 9), ("10_16", 10, 16), ("17_20", 17, 20), ("21_24", 21, 23)) for h in range(lo, hi + 1)}
    for r in driven.collect():
        k = bands[r.fix_ts.hour], r.cell_x, r.cell_y
        far, s = total.get(k, (0.0, 0))
        total[k] = far + r.km, s + r.drive_s
    cells = []
    for (band, x, y), (far, s) in total.items():
        if far > 0:
            lon, lat = (x + 0.5) / 100, (y + 0.5) / 100
            start = 113.902 <= lon <= 113.99 and 22.481 <= lat <= 22.555
            cells.append((band, x, y, km(lon, lat, lon + 0.01, lat) / 2 / far * s, km(lon, lat, lon, lat + 0.01) / 2 / far * s, start))
    expected = dijkstra(cells)
    got = {(r.band, r.cell_x, r.cell_y): r.reach_s for r in traffic.reach_times(driven).collect()}
    assert got and got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-6, abs_tol=1e-6) for k in got)


def gps_line(plate, second, flag, lon=114.0, lat=22.5):
    at = DAY + dt.timedelta(seconds=second)
    return f"{plate},{lon},{lat},{at:%Y-%m-%d %H:%M:%S},1,30,90,{flag},,,0,x,"


def meter_line(plate, begin, end):
    a, b = (DAY + dt.timedelta(seconds=s) for s in (begin, end))
    return f"{plate},{a:%Y-%m-%d %H:%M:%S},{b:%Y-%m-%d %H:%M:%S},240,1000,00:00:00,,0"


def test_unmetered_rides_equal_a_sequential_scan(spark):
    rng = random.Random(11)
    lines, meter, expected = [], [], set()
    for plate in ("测A00000", "测A1;234", "测B12345"):
        seen, at = {}, 0
        for _ in range(400):
            at += rng.choice([5, 30, 60, 200, 590, 600, 601, 900])
            seen[at] = rng.random() < 0.8
            lines.append(gps_line(plate, at, " 1" if seen[at] else "0"))
            if seen[at] and rng.random() < 0.1:
                lines.append(gps_line(plate, at, "0", lon=114.1))
        spans = [(b, b + rng.choice([-700, 0, 300, 4000])) for b in (rng.randrange(at) for _ in range(25))]
        meter += [meter_line(plate, *s) for s in spans]
        run = []
        for t, occupied in [*sorted(seen.items()), (10**9, False)]:
            if run and (not occupied or t - run[-1] > 600):
                if run[-1] - run[0] >= 120 and not any(min(s) <= run[-1] and max(s) >= run[0] for s in spans):
                    expected.add((plate, run[0], run[-1], len(run)))
                run = []
            if occupied:
                run.append(t)
    lines += [gps_line("测A00000", 3, ""), gps_line("测A00000", 4, "2"), "junk", ""]
    got = traffic.unmetered(traffic.probes(parse_gps(feed(spark, lines))), parse_meter(feed(spark, meter)))
    rows = [(r.plate, int((r.ride_start - DAY).total_seconds()), int((r.ride_end - DAY).total_seconds()), r.probes) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected


def shared_km(a, b):
    """Kilometres that trips ``a`` and ``b`` save by sharing, or None."""
    def way(p, q):
        return km(*p, *q)

    own = {}
    for t in (a, b):
        own[id(t)] = way((t[2], t[3]), (t[5], t[6]))
    best = None
    for first, second in ((a, b), (b, a)):
        if not 0 <= (second[1] - first[1]).total_seconds() <= 300:
            continue
        p1, p2, d1, d2 = (first[2], first[3]), (second[2], second[3]), (first[5], first[6]), (second[5], second[6])
        for stops in ((p1, p2, d1, d2), (p1, p2, d2, d1)):
            legs = [way(*x) for x in zip(stops, stops[1:])]
            way1 = sum(legs) if stops[3] is d1 else legs[0] + legs[1]
            way2 = sum(legs[1:]) if stops[3] is d2 else legs[1]
            saved = own[id(a)] + own[id(b)] - sum(legs)
            if way1 <= 1.2 * own[id(first)] and way2 <= 1.2 * own[id(second)] and saved > 0:
                best = saved if best is None else max(best, saved)
    return best


@pytest.mark.parametrize("crowd", [2, 1000])
def test_best_partners_equal_all_pairs(spark, crowd):
    rng = random.Random(3)
    places = [(113.9 + rng.random() / 5, 22.5 + rng.random() / 5) for _ in range(14)] + [(179.999, 0.0), (-179.99, 0.01)]
    trips = []
    for i in range(220):
        (x1, y1), (x2, y2) = rng.choice(places), rng.choice(places)
        at = DAY + dt.timedelta(seconds=rng.randrange(0, 2400, 30))
        length = rng.choice([600, 900])
        trips.append((f"p{i % 60:02d}", at, x1, y1, at + dt.timedelta(seconds=length), x2, y2, 1.0, rng.choice([1.0, 2.0]), length))
    odd = [trips[0], (*trips[1][:2], 0.0, 0.0, *trips[1][4:]), (*trips[2][:9], 0), (*trips[3][:2], None, None, *trips[3][4:])]
    kinds = "plate string, pickup_ts timestamp_ntz, pickup_lon double, pickup_lat double, dropoff_ts timestamp_ntz, " \
        "dropoff_lon double, dropoff_lat double, distance_km double, fare double, duration_s long"
    df = spark.createDataFrame(trips + odd, kinds)
    got = {tuple(r)[:10]: tuple(r)[10:] for r in pooling.best_partners(df, crowd=crowd).collect()}
    expected = {}
    for a in set(trips):
        found = [(-round(s, 9), b) for b in set(trips) if a[0] != b[0] and (s := shared_km(a, b)) and s > 1e-9]
        if found:
            expected[a] = min(found)
    assert got.keys() == expected.keys() and len(got) > 50
    for trip, (plate, at, saved) in got.items():
        less, partner = expected[trip]
        assert math.isclose(saved, -less, abs_tol=1e-6) and (plate, at) == partner[:2]
    assert pooling.best_partners(df.limit(0)).count() == 0
    assert list(pooling.best_partners(df.limit(0)).columns) == [*OD_COLUMNS, "partner_plate", "partner_pickup_ts", "saved_km"]
