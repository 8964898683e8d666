"""The seven fixed menu questions, answered in one batch run.

Each option runs its job with default parameters, writes the result to its
own folder and records its row count and run time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from loopstat.operators import edits, graph, rollup, travel, volume
from loopstat.sources.tables import Inputs

OPTIONS = {
    1: "speed_extremes",
    2: "reference_day_volume",
    3: "first_travel_times",
    4: "corridor_peak_travel_time",
    5: "station_route",
    6: "apply_milepost_edits",
    7: "station_range_volume",
}


def _option_frame(option: int, t: Inputs, buckets: DataFrame) -> DataFrame:
    if option == 1:
        return volume.speed_extremes(buckets)
    if option == 2:
        return volume.reference_day_volume(buckets, t.stations)
    if option == 3:
        return travel.first_travel_times(buckets, t.stations)
    if option == 4:
        return travel.corridor_peak_travel_time(buckets, t.stations)
    if option == 5:
        return graph.station_route(t.requests, t.stations)
    if option == 6:
        return edits.apply_milepost_edits(t.stations, t.edits)
    if option == 7:
        return volume.station_range_volume(buckets, t.stations)
    raise ValueError(f"unknown option {option}")


def reference_menu_report(spark: SparkSession, inputs_dir: str, out_root: str,
                          options: list[int] | None = None) -> DataFrame:
    """Run the chosen options (all by default); one row per option with its row count.

    Results go to ``<out_root>/option-<n>-<query>``; run times to
    ``<out_root>/_timings``.
    """
    t = Inputs(spark, inputs_dir)
    buckets = rollup.bucket_rollup(t.readings, t.detectors)
    chosen = sorted(options or OPTIONS)
    report, timings = [], []
    for option in chosen:
        name = OPTIONS[option]
        start = time.perf_counter()
        path = f"{out_root.rstrip('/')}/option-{option}-{name}"
        _option_frame(option, t, buckets).write.mode("errorifexists").parquet(path)
        rows = spark.read.parquet(path).count()
        seconds = time.perf_counter() - start
        report.append((option, name, rows))
        timings.append((option, name, rows, seconds))
    spark.createDataFrame(timings, "option int, query string, rows bigint, seconds double").coalesce(1).write.mode(
        "append").parquet(f"{out_root.rstrip('/')}/_timings")
    return spark.createDataFrame(report, "option int, query string, rows bigint")
