"""One function per job: ``job(spark, base_dir) -> DataFrame`` with default parameters.

``base_dir`` holds the input tables as ``<name>.parquet``. Each job builds its
plan from the raw tables, so its work grows with them; the buckets are derived
by ``bucket_rollup`` inside the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstat.operators import (approx, bottlenecks, congestion, contour, directory, edits, forecast, graph, missing_volume, names,
                                periods, quality, roads, rollup, series, travel, trips, volume)
from loopstat import schemas
from loopstat.functions.timecols import LOCAL_TZ, day_bounds, to_instant
from loopstat.plans import menu, refresh
from loopstat.session import scratch_path
from loopstat.sources import bucket_versions, files
from loopstat.sources.tables import Inputs

# Instant up to which milepost edits count in the as-of station table.
AS_OF_DEFAULT = "2026-10-15T00:00:00+00:00"

# The local day of the one-day questions.
DAY = "2026-09-17"

# Arrival cutoffs (received_at) that split the readings into merge batches.
MERGE_CUTOFFS = ["2026-10-01T00:00:00+00:00", "2026-10-20T00:00:00+00:00", "2026-11-05T00:00:00+00:00"]

# Readings that one task puts in order; more readings make more tasks, not larger ones.
READINGS_PER_TASK = 500_000


def _buckets(t: Inputs, lo=None, hi=None) -> DataFrame:
    """Buckets of all readings, or of those from ``lo`` to ``hi`` (local wall times or instants).

    The bounds reach the scan, and every bucket that lies within them is whole.
    """
    readings = t.readings
    if lo is not None:
        readings = readings.where((F.col("starttime") >= F.lit(to_instant(lo, LOCAL_TZ)))
                                  & (F.col("starttime") < F.lit(to_instant(hi, LOCAL_TZ))))
    return rollup.bucket_rollup(readings, t.detectors)


def bucket_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return _buckets(t)


def readings_with_station(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return rollup.readings_with_station(t.readings, t.detectors)


def station_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return directory.station_directory(t.highways, t.stations)


def speed_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume.speed_extremes(_buckets(Inputs(spark, base_dir)))


def station_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.station_daily_volume(_buckets(t), t.stations)


def station_range_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.station_range_volume(_buckets(t, *volume.DEFAULT_RANGE), t.stations)


def reference_day_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.reference_day_volume(_buckets(t, *day_bounds(DAY)), t.stations, DAY)


def station_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.station_travel_times(_buckets(t), t.stations)


def first_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.first_travel_times(_buckets(t, *day_bounds(DAY)), t.stations, DAY)


def corridor_peak_travel_time(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.corridor_peak_travel_time(_buckets(t), t.stations)


def summed_bucket_travel_time(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.summed_bucket_travel_time(_buckets(t), t.stations)


def corridor_length(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return directory.corridor_length(t.stations, t.highways)


def station_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return directory.station_name_lookup(Inputs(spark, base_dir).stations)


def station_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.station_daily_summary(_buckets(t), t.stations)


def hourly_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.hourly_volume_profile(_buckets(t), t.stations)


def peak_hour_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.peak_hour_per_station(_buckets(t), t.stations)


def top_congested_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.top_congested_stations(_buckets(t), t.stations)


def corridor_bucket_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.corridor_bucket_travel_times(_buckets(t), t.stations)


def bucket_width_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.rebucket(_buckets(Inputs(spark, base_dir)), "1 hour")


def highway_volume_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.highway_volume_rollup(_buckets(t), t.stations)


def lane_volume_share(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.lane_volume_share(t.readings, t.detectors)


def travel_time_index(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.travel_time_index(_buckets(t), t.stations)


def travel_time_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.travel_time_reliability(_buckets(t), t.stations)


def weekday_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.weekday_speed_profile(_buckets(t), t.stations)


def speed_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.speed_histogram(t.readings, t.detectors)


def detector_speed_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume.detector_speed_classes(Inputs(spark, base_dir).readings)


def corridor_daily_vmt(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.corridor_daily_vmt(_buckets(t), t.stations)


def volume_conservation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.volume_conservation_check(t.readings, _buckets(t))


def milepost_text_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return edits.milepost_text_parse(Inputs(spark, base_dir).edits)


def apply_milepost_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return edits.apply_milepost_edits(t.stations, t.edits)


def milepost_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return edits.milepost_change_log(t.stations, t.edits)


def stations_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return edits.stations_as_of(t.stations, t.edits, AS_OF_DEFAULT)


def edit_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return edits.edit_activity_report(t.stations, t.edits)


def reading_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return quality.reading_validation(t.readings, t.detectors)


def duplicate_readings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_readings_report(Inputs(spark, base_dir).readings)


def latest_reading_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.latest_reading_dedup(Inputs(spark, base_dir).readings)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrival_report(Inputs(spark, base_dir).readings)


def unknown_detector_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return quality.unknown_detector_readings(t.readings, t.detectors)


def detector_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return quality.detector_completeness(t.readings, t.detectors)


def reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return quality.reporting_gaps(t.readings, t.detectors)


def stuck_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = Inputs(spark, base_dir).readings
    tasks = max(spark.sparkContext.defaultParallelism, 1 + readings.count() // READINGS_PER_TASK)
    dealt = readings.repartition(tasks, "detectorid", "starttime")
    return quality.stuck_detectors(quality.latest_reading_dedup(dealt), tasks=tasks)


def detector_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.detector_sessions(Inputs(spark, base_dir).readings)


def network_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return quality.network_orphans(t.readings, t.detectors, t.stations, t.highways)


def station_route(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return graph.station_route(t.requests, t.stations)


def route_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return graph.route_request_validation(t.requests, t.stations)


def route_travel_time(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return graph.route_travel_time(t.requests, t.stations, _buckets(t))


def chain_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.chain_order(Inputs(spark, base_dir).stations)


def chain_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.chain_components(Inputs(spark, base_dir).stations)


def station_reachability(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.station_reachability(Inputs(spark, base_dir).stations)


def link_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.link_consistency_check(Inputs(spark, base_dir).stations)


def moving_average_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return series.moving_average_speed(_buckets(t), t.stations)


def speed_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return series.speed_drop_alerts(_buckets(t), t.stations)


def congestion_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return series.congestion_episodes(_buckets(t), t.stations)


def bucket_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return series.bucket_gap_fill(_buckets(t), t.stations)


def approx_speed_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return approx.approx_speed_quantiles(t.readings, t.detectors, t.stations)


def free_flow_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return approx.free_flow_speed(t.readings, t.detectors, t.stations)


def approx_distinct_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_detectors(Inputs(spark, base_dir).readings)


def sampled_volume_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return approx.sampled_volume_estimate(t.readings, t.detectors)


def heavy_hitter_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_hitter_detectors(Inputs(spark, base_dir).readings)


def travel_time_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    root = scratch_path(spark, "forecast")
    return forecast.travel_time_forecast(_buckets(t), t.stations, model_path=f"{root}/model",
                                         predictions_path=f"{root}/predictions")


def detector_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return forecast.detector_anomaly_scores(t.readings, t.detectors)


# Jobs below write tables; their outputs go to new folders under the session's
# checkpoint folder, which is shared by the cluster.

def bucket_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    path = scratch_path(spark, "bucket-csv")
    files.export_csv(_buckets(t), path)
    return files.read_exported_csv(spark, path, schemas.BUCKETS)


def stored_bucket_range(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    root = scratch_path(spark, "buckets")
    files.publish_buckets(_buckets(t), root)
    lo, hi = day_bounds("2026-09-17")
    return files.read_bucket_range(spark, root, lo, hi)


def incremental_bucket_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    root = scratch_path(spark, "merged-buckets")
    return files.incremental_bucket_merge(t.readings, t.detectors, root, MERGE_CUTOFFS)


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.nightly_refresh(spark, base_dir, scratch_path(spark, "refresh"), "2026-11-16")


def reference_menu_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return menu.reference_menu_report(spark, base_dir, scratch_path(spark, "menu"))


def corridor_daily_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return travel.corridor_daily_delay(_buckets(t), t.stations)


def station_hourly_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return volume.station_hourly_occupancy(t.readings, t.detectors, t.stations)


def congestion_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return congestion.congestion_events(_buckets(t), t.stations)


def work_period_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return periods.period_impact(_buckets(t), periods.work_periods(t.edits, t.stations))


def departure_trip_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return trips.departure_trip_times(t.requests, t.stations, _buckets(t))


def corrected_bucket_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return files.corrected_bucket_merge(t.readings, t.detectors, scratch_path(spark, "corrected-buckets"), MERGE_CUTOFFS)


def named_road_peak_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    root = scratch_path(spark, "buckets")
    files.publish_buckets(_buckets(t), root)
    return roads.stored_road_peak_times(spark, root, t.stations, t.highways)


def station_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return names.station_name_suggestions(t.edits, t.requests, t.stations)


def missing_volume_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    totals = f"{scratch_path(spark, 'missing-volume')}/daily_totals"
    return missing_volume.missing_volume_estimates(t.readings, t.detectors, t.stations, totals)


def versioned_bucket_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    root = scratch_path(spark, "bucket-versions")
    bucket_versions.apply_arrivals(t.readings, t.detectors, root)
    return bucket_versions.version_report(spark, root)


def recurring_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    return bottlenecks.recurring_bottlenecks(_buckets(t), t.stations)


def speed_contour_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Inputs(spark, base_dir)
    written = contour.publish_contour(contour.speed_contour_map(_buckets(t), t.stations), scratch_path(spark, "speed-contour"))
    return written.select(*contour.CONTOUR.fieldNames())
