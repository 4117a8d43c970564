"""Hand-worked example: twelve GPS lines and eleven meter lines.

All plates, positions and trips are made up for the test. The expected
values were worked out by hand from the cleaning and matching rules.
"""

import datetime as dt

import pytest

from tripflow.operators import cleaning
from tripflow.plans.od import LAST_PROBE, NEAREST, Feeds, build_od
from tripflow.plans.report import region_slices

from .feeds import feed

GPS_LINES = [
    "粤B00001,113.910000,22.500000,2014-05-25 08:00:00,1,0,0,0,,,0,蓝色,",
    "粤B00001,113.910000,22.500000,2014-05-25 08:00:00,2,0,0,0,,,0,蓝色,",
    "粤B00001,114.050000,22.600000,2014-05-25 08:20:00",
    "粤B00001,113.950000,22.520000,2014-05-25 08:10:00",
    "粤B00002X,11.390625,2.25,2014-05-25 12:00:00",
    "粤B00002X,11.390625,2.25,2014-05-25 12:00:00",
    "粤B00002,100.000000,22.500000,2014-05-25 12:05:00",
    "粤B00003,113.902000,22.481000,2014-05-24 23:50:00",
    "粤B00003,113.990000,22.555000,2014-05-25 00:10:00",
    "粤B00004,113.960000,22.530000,2014-05-25 21:00:00",
    "粤B00004,0.000000,0.000000,2014-05-25 21:30:00",
    "粤B00006,113.950000,22.500000,2014-05-25 09:00:00",
]

METER_LINES = [
    "粤B00001,2014-05-25 08:09:00,2014-05-25 08:11:00,240,2000,m,1200,500",
    "粤B00001,2014-05-25 08:09:00,2014-05-25 08:11:00,240,2000,m,1200,500,extra",
    "粤B00001,2014-05-25 08:12:00,2014-05-25 08:15:00,240,1500,m,1000,0",
    "粤B00001,2014-05-25 08:00:00,2014-05-25 08:20:00,250,1640,m,860,0",
    "粤B00002,2014-05-25 12:01:00,2014-05-25 12:06:00,2.5,1.5,m,10.5,0.5",
    "粤B00002,2014-05-25 16:50:00,2014-05-25 17:10:00,2.5,8,m,23.5,0.5",
    "粤B00003,2014-05-24 23:50:00,2014-05-25 00:10:00,312,9000,m,3000,0",
    "粤B00003,2014-05-25 23:50:00,2014-05-26 00:10:00,312,9000,m,3000,0",
    "粤B00004,2014-05-25 21:00:00,2014-05-25 21:45:00,240,12000,m,4000,0",
    "粤B00004,2014-05-25 21:15:00,2014-05-25 20:59:00,240,3000,m,1500,0",
    "粤B00005,2014-05-25 10:00:00,2014-05-25 10:10:00,240,3000,m,1500,0",
]


def T(text):
    return dt.datetime.fromisoformat(text)


# plate, pickup, pickup point, drop-off, drop-off point, km, fare, seconds
LAST_PROBE_OD = {
    ("粤B00001", T("2014-05-25 08:09:00"), 113.91, 22.5, T("2014-05-25 08:11:00"), 114.05, 22.6, 2.0, 12.0, 120),
    ("粤B00001", T("2014-05-25 08:00:00"), 113.91, 22.5, T("2014-05-25 08:20:00"), 114.05, 22.6, 1.64, 8.6, 1200),
    ("粤B00002", T("2014-05-25 12:01:00"), 113.90625, 22.5, T("2014-05-25 12:06:00"), 113.90625, 22.5, 1.5, 10.5, 300),
    ("粤B00002", T("2014-05-25 16:50:00"), 113.90625, 22.5, T("2014-05-25 17:10:00"), 113.90625, 22.5, 0.008, 0.235, 1200),
    ("粤B00003", T("2014-05-24 23:50:00"), 113.902, 22.481, T("2014-05-25 00:10:00"), 113.99, 22.555, 9.0, 30.0, 1200),
    ("粤B00004", T("2014-05-25 21:00:00"), 113.96, 22.53, T("2014-05-25 21:45:00"), 0.0, 0.0, 12.0, 40.0, 2700),
    ("粤B00004", T("2014-05-25 21:15:00"), 0.0, 0.0, T("2014-05-25 20:59:00"), 113.96, 22.53, 3.0, 15.0, -960),
}


def nearest_expected():
    rows = set()
    for r in LAST_PROBE_OD:
        r = list(r)
        if r[0] == "粤B00001" and r[1] == T("2014-05-25 08:09:00"):
            r[2:4] = [113.95, 22.52]
            r[5:7] = [113.95, 22.52]
        if r[0] == "粤B00004" and r[1] == T("2014-05-25 21:15:00"):
            r[2:4] = [113.96, 22.53]
        rows.add(tuple(r))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    return Feeds(feed(spark, GPS_LINES), feed(spark, METER_LINES))


def rounded(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


def test_counts(golden):
    assert cleaning.clean_gps(golden.gps).count() == 10
    assert golden.fixes().count() == 9
    assert golden.trips().count() == 8


@pytest.mark.parametrize("match", [LAST_PROBE, NEAREST])
def test_od(golden, match):
    rows = build_od(golden.trips(), golden.fixes(), match).collect()
    expected = LAST_PROBE_OD if match == LAST_PROBE else nearest_expected()
    assert len(rows) == 7
    assert rounded(tuple(r) for r in rows) == rounded(expected)


def slices(golden, match):
    od = build_od(golden.trips(), golden.fixes(), match)
    out = {}
    for r in region_slices(od, "2014-05-25").collect():
        out.setdefault((r.side, r.band), []).append(r.pickup_ts.strftime("%H:%M"))
    return {k: sorted(v) for k, v in out.items()}


def test_last_probe_slices(golden):
    got = slices(golden, LAST_PROBE)
    assert got == {
        ("pickup", "06_09"): ["08:00", "08:09"],
        ("pickup", "10_16"): ["12:01", "16:50"],
        ("pickup", None): ["23:50"],
        ("pickup", "21_24"): ["21:00"],
        ("dropoff", "00_05"): ["23:50"],
        ("dropoff", "10_16"): ["12:01"],
        ("dropoff", "17_20"): ["16:50", "21:15"],
    }


def test_nearest_slices(golden):
    got = slices(golden, NEAREST)
    assert got == {
        ("pickup", "06_09"): ["08:00", "08:09"],
        ("pickup", "10_16"): ["12:01", "16:50"],
        ("pickup", None): ["23:50"],
        ("pickup", "21_24"): ["21:00", "21:15"],
        ("dropoff", "00_05"): ["23:50"],
        ("dropoff", "06_09"): ["08:09"],
        ("dropoff", "10_16"): ["12:01"],
        ("dropoff", "17_20"): ["16:50", "21:15"],
    }
