"""Physical plans of the main queries stay on the JVM and keep every window partitioned."""

import re

import pytest

from tripflow.plans import gps, matching, meter, od, quality, report, zones
from tripflow.sources import feeds

from .conftest import sf_dir



def nearest_report(spark, root):
    return report.region_report_rows(od.Feeds.at(spark, root))


def last_probe_report(spark, root):
    return report.region_report_rows(od.Feeds.at(spark, root), match=od.LAST_PROBE)


def zone_slices(spark, root):
    return zones.zone_slices(od.od_trips(spark, root), feeds.zones(spark, root))


QUERIES = [
    od.clean_gps,
    od.clean_trips,
    od.feed_quarantine,
    od.od_trips,
    od.od_trips_last_probe,
    nearest_report,
    last_probe_report,
    matching.match_mode_diff,
    matching.meter_vs_gps_distance,
    matching.gps_occupancy_share,
    matching.deadhead_segments,
    meter.trip_overlaps,
    meter.trip_shifts,
    gps.gps_signal_gaps,
    gps.gps_sessions,
    gps.region_dwell_time,
    zones.zone_od_matrix,
    zone_slices,
    quality.feed_quality_summary,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_is_jvm_side_and_partitioned(spark, query):
    df = query(spark, sf_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
    # A window over an empty partition spec would put all rows in one task.
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan)


def test_feed_scan_reads_only_its_columns(spark):
    df = od.clean_trips(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "gps_feed" not in plan
