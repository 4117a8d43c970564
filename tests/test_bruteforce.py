"""Queries without a SQL statement, checked against brute-force pandas versions."""

import collections
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripflow.operators.zones import with_zone
from tripflow.plans import gps, matching, meter, report, zones
from tripflow.plans.od import Feeds, all_dates_od
from tripflow.sources import feeds
from tripflow.operators.graph import connected_components
from tripflow.plans.od import OD_COLUMNS
from tripflow.plans.models import anomaly_scores

from .conftest import sf_dir

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def fd(spark):
    return Feeds.at(spark, sf_dir(ROOT))


@pytest.fixture(scope="module")
def fixes(fd):
    return fd.fixes().toPandas()


def test_vehicle_tracks(spark, fixes):
    got = gps.vehicle_tracks(spark, sf_dir(ROOT)).toPandas()
    assert len(got) == fixes.groupby(["plate", fixes.fix_ts.dt.date]).ngroups
    for r in got.itertuples():
        day = fixes[(fixes.plate == r.plate) & (fixes.fix_ts.dt.date == r.fix_date)]
        expected = sorted(zip(day.fix_ts, day.lon, day.lat))
        assert [tuple(x) for x in r.track] == [(pd.Timestamp(a).to_pydatetime(), b, c) for a, b, c in expected]
        assert r.n_fixes == len(expected)


def test_vehicle_trips(spark, fd):
    trips = fd.trips().toPandas()
    got = meter.vehicle_trips(spark, sf_dir(ROOT)).toPandas()
    assert sorted(got.plate) == sorted(trips.plate.unique())
    for r in got.itertuples():
        mine = trips[trips.plate == r.plate].drop(columns="plate")
        expected = sorted(tuple(x) for x in mine.itertuples(index=False))
        assert [tuple(x) for x in r.trips] == [tuple(pd.Timestamp(v).to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in e) for e in expected]


def test_trip_trajectories(spark, fd, fixes):
    got = matching.trip_trajectories(spark, sf_dir(ROOT)).toPandas()
    trips = fd.trips().toPandas()
    trips = trips[trips.plate.isin(set(fixes.plate))]
    assert len(got) == len(trips)
    for r in got.itertuples():
        own = fixes[(fixes.plate == r.plate) & (fixes.fix_ts >= r.pickup_ts) & (fixes.fix_ts <= r.dropoff_ts)]
        expected = sorted(zip(own.fix_ts, own.lon, own.lat))
        assert [tuple(x) for x in r.path] == [(pd.Timestamp(a).to_pydatetime(), b, c) for a, b, c in expected]


def test_trip_shifts(spark):
    trips = meter.all_trips(spark, sf_dir(ROOT)).toPandas()
    expected = []
    for plate, g in trips.groupby("plate"):
        g = g.sort_values(["pickup_ts", "dropoff_ts", "unit_price_minor", "distance_m", "meter_time", "fare_minor"])
        latest, shift = None, None
        for r in g.itertuples():
            if latest is None or (r.pickup_ts - latest).total_seconds() > 7200:
                if shift:
                    expected.append(tuple(shift))
                shift = [plate, r.pickup_ts, r.dropoff_ts, 0, 0.0]
            shift[2] = max(shift[2], r.dropoff_ts)
            shift[3] += 1
            shift[4] += r.fare_minor / 100
            latest = r.dropoff_ts if latest is None else max(latest, r.dropoff_ts)
        expected.append(tuple(shift))
    got = meter.trip_shifts(spark, sf_dir(ROOT)).toPandas()
    got_rows = sorted((r.plate, r.shift_start, r.shift_end, r.trips, round(r.fare_total, 6)) for r in got.itertuples())
    assert got_rows == sorted((a, b, c, d, round(e, 6)) for a, b, c, d, e in expected)


def test_approx_duration_percentiles_rank_error(spark):
    trips = meter.all_trips(spark, sf_dir(ROOT)).toPandas()
    trips["d"] = (trips.dropoff_ts - trips.pickup_ts).dt.total_seconds()
    trips["h"] = trips.pickup_ts.dt.hour
    got = meter.approx_duration_percentiles(spark, sf_dir(ROOT)).toPandas()
    for r in got.itertuples():
        values = np.sort(trips[trips.h == r.pickup_hour].d.to_numpy())
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.duration_p50_s), (0.9, r.duration_p90_s)):
            ranks = np.nonzero(values == v)[0] + 1
            ok_rank = any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks)
            # Small groups may have no rank inside the window; then the value must
            # be within 5% of the exact quantile under one of its usual definitions.
            exact = [np.quantile(values, q, method=m) for m in ("linear", "inverted_cdf", "lower", "higher", "nearest")]
            assert ok_rank or any(abs(v - e) <= 0.05 * abs(e) for e in exact)


def test_approx_heavy_plates(spark):
    raw = feeds.gps_feed(spark, sf_dir(ROOT)).toPandas()
    plates = raw.value.str.split(",", n=1).str[0]
    counts = plates.value_counts()
    n = len(raw)
    got = {r.plate: r.est_lines for r in gps.approx_heavy_plates(spark, sf_dir(ROOT)).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_approx_vehicles_per_zone_hour(spark, fixes):
    zs = feeds.zones(spark, sf_dir(ROOT))
    exact = (
        with_zone(spark.createDataFrame(fixes), "lon", "lat", zs)
        .where(F.col("zone_id").isNotNull())
        .groupBy("zone_id", F.date_trunc("hour", "fix_ts").alias("h"))
        .agg(F.countDistinct("plate").alias("n"))
        .count()
    )
    got = gps.approx_vehicles_per_zone_hour(spark, sf_dir(ROOT)).toPandas()
    assert len(got) == exact
    z = zs.toPandas()
    fx = fixes.copy()

    def zone(lon, lat):
        hit = z[(z.lon_min <= lon) & (lon <= z.lon_max) & (z.lat_min <= lat) & (lat <= z.lat_max)]
        return hit.zone_id.min() if len(hit) else None

    fx["zone_id"] = [zone(a, b) for a, b in zip(fx.lon, fx.lat)]
    fx["h"] = fx.fix_ts.dt.floor("h")
    truth = fx.dropna(subset=["zone_id"]).groupby(["zone_id", "h"]).plate.nunique()
    for r in got.itertuples():
        n = truth[(r.zone_id, pd.Timestamp(r.hour_start))]
        assert abs(r.vehicles_est - n) <= (2 if n < 40 else 0.05 * n)


def test_od_band_sample_is_a_sub_multiset(spark):
    full = report.region_report(spark, sf_dir("sf0.1"))
    sample = zones.od_band_sample(spark, sf_dir("sf0.1"))
    whole = collections.Counter(tuple(r) for r in full.collect())
    part = collections.Counter(tuple(r) for r in sample.collect())
    assert not (part - whole)
    for side in ("pickup", "dropoff"):
        n = sum(v for k, v in whole.items() if k[-2] == side)
        k = sum(v for key, v in part.items() if key[-2] == side)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_pagerank_fixed_point(spark, fd):
    zs = feeds.zones(spark, sf_dir(ROOT))
    flows = zones.zone_flows(all_dates_od(fd, matching.ALL_DATES), zs).toPandas()
    got = {r.zone_id: r.score for r in zones.pagerank(spark.createDataFrame(flows)).collect()}
    nodes = sorted(set(flows.src) | set(flows.dst))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in flows.itertuples():
        w[idx[r.src], idx[r.dst]] += r.w
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * ((p[out > 0] / out[out > 0]) @ w[out > 0] + p[out == 0].sum() / n)
        p = nxt
    for v in nodes:
        assert abs(got[v] - p[idx[v]]) <= 1e-6 * p[idx[v]]


def test_zone_flow_components(spark, fd):
    got = {r.zone_id: r.component_id for r in zones.zone_flow_components(spark, sf_dir(ROOT)).collect()}
    zs = feeds.zones(spark, sf_dir(ROOT))
    flows = zones.zone_flows(all_dates_od(fd, matching.ALL_DATES), zs).toPandas()
    strong = collections.Counter()
    for r in flows.itertuples():
        if r.src != r.dst:
            strong[(min(r.src, r.dst), max(r.src, r.dst))] += r.w
    parent = {z: z for z in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), w in strong.items():
        if w >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {z: find(z) for z in got}


def test_density_clusters_match_union_find(spark):
    od = Feeds.at(spark, sf_dir("sf0.1")).od().cache()
    got = zones.density_clusters(od).toPandas()
    pts = od.select("pickup_lon", "pickup_lat").toPandas()
    cx = np.floor(pts.pickup_lon / zones.DENSITY_CELL_DEG).astype(int)
    cy = np.floor(pts.pickup_lat / zones.DENSITY_CELL_DEG).astype(int)
    counts = collections.Counter(zip(cx, cy))
    least = zones.DENSITY_FACTOR * sum(counts.values()) / len(counts)
    dense = {c for c, n in counts.items() if n >= least}
    parent = {c: c for c in dense}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for x, y in dense:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                other = (x + dx, y + dy)
                if other in dense:
                    a, b = find((x, y)), find(other)
                    parent[max(a, b)] = min(a, b)
    sizes = collections.Counter()
    for c in dense:
        sizes[find(c)] += counts[c]
    assert sorted(got.pickups) == sorted(sizes.values())
    assert sorted(got.cells) == sorted(collections.Counter(find(c) for c in dense).values())


def test_stay_points_equal_the_sequential_scan(spark, fixes):
    from tripflow.plans import stays

    got = stays.stay_points(spark, sf_dir("sf0.001")).toPandas()
    fx = Feeds.at(spark, sf_dir("sf0.001"), meter=False).fixes().toPandas().sort_values(["plate", "fix_ts", "lon", "lat"])

    def km(a, b, c, d):
        p1, p2 = math.radians(b), math.radians(d)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(c) - math.radians(a)) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))

    expected = []
    for plate, g in fx.groupby("plate"):
        rows = list(g.itertuples())
        i = 0
        while i < len(rows):
            j = i + 1
            while j < len(rows) and km(rows[i].lon, rows[i].lat, rows[j].lon, rows[j].lat) <= 0.2:
                j += 1
            if (rows[j - 1].fix_ts - rows[i].fix_ts).total_seconds() >= 600:
                seg = rows[i:j]
                expected.append((plate, rows[i].fix_ts, rows[j - 1].fix_ts, j - i,
                                 sum(r.lon for r in seg) / len(seg), sum(r.lat for r in seg) / len(seg)))
                i = j
            else:
                i += 1
    mine = sorted((r.plate, r.start_ts, r.end_ts, r.n_fixes, r.lon, r.lat) for r in got.itertuples())
    expected.sort()
    assert [m[:4] for m in mine] == [e[:4] for e in expected]
    assert all(math.isclose(m[4], e[4], rel_tol=1e-12) and math.isclose(m[5], e[5], rel_tol=1e-12) for m, e in zip(mine, expected))


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 7)], "src long, dst long")
    found = connected_components(edges).collect()
    assert {r.component for r in found} == {0, 900}
    assert sorted(r.node for r in found) == [*range(301), 900, 901]


def test_odd_combinations_of_ordinary_values_score_high(spark):
    # Made-up trips: duration and fare follow the distance in all but the last.
    rows = [(float(d), 180 * d + i % 7, 3.0 * d + 10 + i % 3, 114.0 + i % 5 / 100, 22.5, 114.0 + d / 100, 22.5) for i, d in enumerate([*range(1, 21)] * 10)]
    rows.append((2.0, 3500, 13.0, 114.01, 22.5, 114.02, 22.5))
    names = ["distance_km", "duration_s", "fare", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]
    od = spark.createDataFrame(rows, names)
    for c in OD_COLUMNS:
        od = od if c in names else od.withColumn(c, F.lit(None).cast("string"))
    scored = anomaly_scores(od).orderBy(F.desc("anomaly_score")).first()
    assert (scored.distance_km, scored.duration_s) == (2.0, 3500)
