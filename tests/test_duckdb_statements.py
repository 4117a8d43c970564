"""Each query against a DuckDB statement of the same rules, on the sf0.01 tables."""

import pytest

from tripflow.plans import gps, matching, meter, od, quality, report, traffic, zones

from .conftest import assert_same_rows, duck_at, sf_dir

PAIRS = [
    (od.clean_gps, od.CLEAN_GPS_SQL),
    (od.clean_trips, od.CLEAN_TRIPS_SQL),
    (od.clean_trips_numeric, od.CLEAN_TRIPS_NUMERIC_SQL),
    (od.feed_quarantine, od.FEED_QUARANTINE_SQL),
    (od.od_trips, od.OD_TRIPS_NEAREST_SQL),
    (od.od_trips_last_probe, od.OD_TRIPS_LAST_PROBE_SQL),
    (report.region_report, report.REGION_REPORT_NEAREST_SQL),
    (report.region_report_last_probe, report.REGION_REPORT_LAST_PROBE_SQL),
    (report.band_counts, report.BAND_COUNTS_SQL),
    (meter.daily_trip_stats, meter.DAILY_TRIP_STATS_SQL),
    (meter.vehicle_daily_summary, meter.VEHICLE_DAILY_SUMMARY_SQL),
    (meter.hourly_speed_profile, meter.HOURLY_SPEED_PROFILE_SQL),
    (meter.top_earning_vehicles, meter.TOP_EARNING_VEHICLES_SQL),
    (meter.empty_running_share, meter.EMPTY_RUNNING_SHARE_SQL),
    (meter.fare_rule_audit, meter.FARE_RULE_AUDIT_SQL),
    (meter.trip_overlaps, meter.TRIP_OVERLAPS_SQL),
    (gps.gps_speed_outliers, gps.GPS_SPEED_OUTLIERS_SQL),
    (gps.gps_signal_gaps, gps.GPS_SIGNAL_GAPS_SQL),
    (gps.gps_sessions, gps.GPS_SESSIONS_SQL),
    (gps.last_known_position, gps.LAST_KNOWN_POSITION_SQL),
    (gps.region_vehicle_presence, gps.REGION_VEHICLE_PRESENCE_SQL),
    (gps.region_dwell_time, gps.REGION_DWELL_TIME_SQL),
    (matching.stale_match_trips, matching.STALE_MATCH_TRIPS_SQL),
    (matching.implausible_trips, matching.IMPLAUSIBLE_TRIPS_SQL),
    (matching.match_gap_profile, matching.MATCH_GAP_PROFILE_SQL),
    (matching.feed_coverage, matching.FEED_COVERAGE_SQL),
    (matching.match_mode_diff, matching.MATCH_MODE_DIFF_SQL),
    (matching.deadhead_segments, matching.DEADHEAD_SEGMENTS_SQL),
    (matching.gps_occupancy_share, matching.GPS_OCCUPANCY_SHARE_SQL),
    (matching.meter_vs_gps_distance, matching.METER_VS_GPS_DISTANCE_SQL),
    (zones.zone_od_matrix, zones.ZONE_OD_MATRIX_SQL),
    (zones.zone_hourly_pickups, zones.ZONE_HOURLY_PICKUPS_SQL),
    (zones.zone_inflow_outflow, zones.ZONE_INFLOW_OUTFLOW_SQL),
    (zones.pickup_hotspot_grid, zones.PICKUP_HOTSPOT_GRID_SQL),
    (zones.top_pickup_cells, zones.TOP_PICKUP_CELLS_SQL),
    (zones.zone_band_slices, zones.ZONE_BAND_SLICES_SQL),
    (quality.feed_quality_summary, quality.FEED_QUALITY_SUMMARY_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (traffic.traffic_speed_map, traffic.TRAFFIC_SPEED_MAP_SQL),
    (traffic.unmetered_rides, traffic.UNMETERED_RIDES_SQL),
    (traffic.zone_supply_demand, traffic.ZONE_SUPPLY_DEMAND_SQL),
]


@pytest.fixture(scope="module")
def duck():
    return duck_at(sf_dir("sf0.01"))


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_duckdb_statement(spark, duck, query, sql):
    actual = query(spark, sf_dir("sf0.01")).toPandas()
    expected = duck.execute(sql).df()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
