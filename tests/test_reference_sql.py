"""Each job against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from loopstat.operators import (approx_sql, directory_sql, edits_sql, graph_sql, periods_sql, quality_sql, rollup_sql, series_sql,
                                travel_sql, volume_sql)
from loopstat.plans import jobs
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "bucket_rollup": (jobs.bucket_rollup, rollup_sql.BUCKET_ROLLUP_SQL),
    "readings_with_station": (jobs.readings_with_station, rollup_sql.READINGS_WITH_STATION_SQL),
    "bucket_width_rollup": (jobs.bucket_width_rollup, rollup_sql.HOURLY_BUCKETS_SQL),
    "station_directory": (jobs.station_directory, directory_sql.STATION_DIRECTORY_SQL),
    "corridor_length": (jobs.corridor_length, directory_sql.CORRIDOR_LENGTH_SQL),
    "station_name_lookup": (jobs.station_name_lookup, directory_sql.STATION_NAME_LOOKUP_SQL),
    "speed_extremes": (jobs.speed_extremes, volume_sql.SPEED_EXTREMES_SQL),
    "station_daily_volume": (jobs.station_daily_volume, volume_sql.STATION_DAILY_VOLUME_SQL),
    "station_range_volume": (jobs.station_range_volume, volume_sql.STATION_RANGE_VOLUME_SQL),
    "reference_day_volume": (jobs.reference_day_volume, volume_sql.REFERENCE_DAY_VOLUME_SQL),
    "station_daily_summary": (jobs.station_daily_summary, volume_sql.STATION_DAILY_SUMMARY_SQL),
    "hourly_volume_profile": (jobs.hourly_volume_profile, volume_sql.HOURLY_VOLUME_PROFILE_SQL),
    "peak_hour_per_station": (jobs.peak_hour_per_station, volume_sql.PEAK_HOUR_PER_STATION_SQL),
    "top_congested_stations": (jobs.top_congested_stations, volume_sql.TOP_CONGESTED_STATIONS_SQL),
    "highway_volume_rollup": (jobs.highway_volume_rollup, volume_sql.HIGHWAY_VOLUME_ROLLUP_SQL),
    "lane_volume_share": (jobs.lane_volume_share, volume_sql.LANE_VOLUME_SHARE_SQL),
    "corridor_daily_vmt": (jobs.corridor_daily_vmt, volume_sql.CORRIDOR_DAILY_VMT_SQL),
    "volume_conservation_check": (jobs.volume_conservation_check, volume_sql.VOLUME_CONSERVATION_CHECK_SQL),
    "speed_histogram": (jobs.speed_histogram, volume_sql.SPEED_HISTOGRAM_SQL),
    "detector_speed_classes": (jobs.detector_speed_classes, volume_sql.DETECTOR_SPEED_CLASSES_SQL),
    "station_travel_times": (jobs.station_travel_times, travel_sql.STATION_TRAVEL_TIMES_SQL),
    "first_travel_times": (jobs.first_travel_times, travel_sql.FIRST_TRAVEL_TIMES_SQL),
    "corridor_peak_travel_time": (jobs.corridor_peak_travel_time, travel_sql.CORRIDOR_PEAK_TRAVEL_TIME_SQL),
    "summed_bucket_travel_time": (jobs.summed_bucket_travel_time, travel_sql.SUMMED_BUCKET_TRAVEL_TIME_SQL),
    "travel_time_index": (jobs.travel_time_index, travel_sql.TRAVEL_TIME_INDEX_SQL),
    "travel_time_reliability": (jobs.travel_time_reliability, travel_sql.TRAVEL_TIME_RELIABILITY_SQL),
    "corridor_bucket_travel_times": (jobs.corridor_bucket_travel_times, travel_sql.CORRIDOR_BUCKET_TRAVEL_TIMES_SQL),
    "weekday_speed_profile": (jobs.weekday_speed_profile, travel_sql.WEEKDAY_SPEED_PROFILE_SQL),
    "corridor_daily_delay": (jobs.corridor_daily_delay, travel_sql.CORRIDOR_DAILY_DELAY_SQL),
    "station_hourly_occupancy": (jobs.station_hourly_occupancy, volume_sql.STATION_HOURLY_OCCUPANCY_SQL),
    "milepost_text_parse": (jobs.milepost_text_parse, edits_sql.MILEPOST_TEXT_PARSE_SQL),
    "apply_milepost_edits": (jobs.apply_milepost_edits, edits_sql.APPLY_MILEPOST_EDITS_SQL),
    "stations_as_of": (jobs.stations_as_of, edits_sql.STATIONS_AS_OF_SQL),
    "milepost_change_log": (jobs.milepost_change_log, edits_sql.MILEPOST_CHANGE_LOG_SQL),
    "edit_activity_report": (jobs.edit_activity_report, edits_sql.EDIT_ACTIVITY_REPORT_SQL),
    "reading_validation": (jobs.reading_validation, quality_sql.READING_VALIDATION_SQL),
    "duplicate_readings_report": (jobs.duplicate_readings_report, quality_sql.DUPLICATE_READINGS_REPORT_SQL),
    "latest_reading_dedup": (jobs.latest_reading_dedup, quality_sql.LATEST_READING_DEDUP_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality_sql.LATE_ARRIVAL_REPORT_SQL),
    "unknown_detector_readings": (jobs.unknown_detector_readings, quality_sql.UNKNOWN_DETECTOR_READINGS_SQL),
    "detector_completeness": (jobs.detector_completeness, quality_sql.DETECTOR_COMPLETENESS_SQL),
    "reporting_gaps": (jobs.reporting_gaps, quality_sql.REPORTING_GAPS_SQL),
    "stuck_detectors": (jobs.stuck_detectors, quality_sql.STUCK_DETECTORS_SQL),
    "detector_sessions": (jobs.detector_sessions, quality_sql.DETECTOR_SESSIONS_SQL),
    "network_orphans": (jobs.network_orphans, quality_sql.NETWORK_ORPHANS_SQL),
    "station_reachability": (jobs.station_reachability, graph_sql.STATION_REACHABILITY_SQL),
    "chain_order": (jobs.chain_order, graph_sql.CHAIN_ORDER_SQL),
    "chain_components": (jobs.chain_components, graph_sql.CHAIN_COMPONENTS_SQL),
    "station_route": (jobs.station_route, graph_sql.STATION_ROUTE_SQL),
    "route_request_validation": (jobs.route_request_validation, graph_sql.ROUTE_REQUEST_VALIDATION_SQL),
    "route_travel_time": (jobs.route_travel_time, graph_sql.ROUTE_TRAVEL_TIME_SQL),
    "link_consistency_check": (jobs.link_consistency_check, graph_sql.LINK_CONSISTENCY_CHECK_SQL),
    "moving_average_speed": (jobs.moving_average_speed, series_sql.MOVING_AVERAGE_SPEED_SQL),
    "speed_drop_alerts": (jobs.speed_drop_alerts, series_sql.SPEED_DROP_ALERTS_SQL),
    "congestion_episodes": (jobs.congestion_episodes, series_sql.CONGESTION_EPISODES_SQL),
    "bucket_gap_fill": (jobs.bucket_gap_fill, series_sql.BUCKET_GAP_FILL_SQL),
    "approx_speed_quantiles": (jobs.approx_speed_quantiles, approx_sql.APPROX_SPEED_QUANTILES_SQL),
    "free_flow_speed": (jobs.free_flow_speed, approx_sql.FREE_FLOW_SPEED_SQL),
    "work_period_impact": (jobs.work_period_impact, periods_sql.WORK_PERIOD_IMPACT_SQL),
    "congestion_events": (jobs.congestion_events, series_sql.CONGESTION_EVENTS_SQL),
    "recurring_bottlenecks": (jobs.recurring_bottlenecks, series_sql.RECURRING_BOTTLENECKS_SQL),
    "speed_contour_map": (jobs.speed_contour_map, series_sql.SPEED_CONTOUR_MAP_SQL),
    "departure_trip_times": (jobs.departure_trip_times, graph_sql.DEPARTURE_TRIP_TIMES_SQL),
    "corrected_bucket_merge": (jobs.corrected_bucket_merge, rollup_sql.CORRECTED_BUCKETS_SQL),
    "versioned_bucket_table": (jobs.versioned_bucket_table, rollup_sql.BUCKET_VERSIONS_SQL),
    "named_road_peak_times": (jobs.named_road_peak_times, travel_sql.NAMED_ROAD_PEAK_TIMES_SQL),
}

ORDERED = {"station_travel_times"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duckdb_result(sf001, sql), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duckdb_result(odd, sql), ordered=name in ORDERED)
