"""Nightly refresh: rebuild and publish every derived table from the raw inputs.

Each step publishes its table as a new version tagged with the run id, so a
rerun of the same run skips the steps already committed and redoes only the
unfinished ones. Readers keep seeing the previous version until a step's
commit lands. The run fails, and the earlier buckets stay current, if the new
buckets do not hold exactly the vehicles of the raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstat.operators import directory, edits, quality, rollup, volume
from loopstat.sources import files, partitions, store
from loopstat.sources.tables import Inputs

TABLES = ["quarantined_readings", "clean_readings", "deduplicated_readings", "buckets", "station_directory", "station_directory_csv",
          "milepost_parse", "stations", "rejected_edits"]


class ConservationError(RuntimeError):
    """The bucket table does not hold exactly the vehicles of the raw readings."""


def _step(spark: SparkSession, root: str, run_id: str, build, partition_by=None, fmt: str = "parquet",
          options: dict | None = None) -> None:
    if store.committed_run(spark, root, run_id) is None:
        store.publish(build(), root, partition_by=partition_by, run_id=run_id, fmt=fmt, options=options)


def _check_vehicles(readings: DataFrame, buckets: DataFrame) -> None:
    bad = volume.volume_conservation_check(readings, buckets).where(F.col("difference") != 0).first()
    if bad is not None:
        raise ConservationError(f"bucket volumes differ from raw readings: {bad.asDict()}")


def nightly_refresh(spark: SparkSession, inputs_dir: str, out_root: str, run_date: str) -> DataFrame:
    """Rebuild and publish the derived tables; one row per published table with its row count."""
    t = Inputs(spark, inputs_dir)
    run = f"refresh-{run_date}"
    roots = {name: f"{out_root.rstrip('/')}/{name}" for name in TABLES}
    _step(spark, roots["quarantined_readings"], run, lambda: quality.reading_validation(t.readings, t.detectors))
    _step(spark, roots["clean_readings"], run, lambda: quality.clean_readings(t.readings, t.detectors))
    _step(spark, roots["deduplicated_readings"], run, lambda: quality.latest_reading_dedup(t.readings))
    if not partitions.is_applied(spark, roots["buckets"], run):
        files.publish_buckets(rollup.bucket_rollup(t.readings, t.detectors), roots["buckets"], run_id=run,
                              check=lambda new: _check_vehicles(t.readings, new))
    _step(spark, roots["station_directory"], run, lambda: directory.station_directory(t.highways, t.stations))
    _step(spark, roots["station_directory_csv"], run, lambda: store.read_latest(spark, roots["station_directory"]),
          fmt="csv", options=files.EXPORT_OPTIONS)
    _step(spark, roots["milepost_parse"], run, lambda: edits.milepost_text_parse(t.edits))
    _step(spark, roots["stations"], run, lambda: edits.apply_milepost_edits(t.stations, t.edits))
    _step(spark, roots["rejected_edits"], run, lambda: edits.rejected_edits(t.stations, t.edits))

    rows = [("buckets", files.read_buckets(spark, roots["buckets"]).count())]
    for name in ("quarantined_readings", "station_directory", "stations", "rejected_edits"):
        rows.append((name, int(store.committed_run(spark, roots[name], run)["rows"])))
    return spark.createDataFrame(rows, "table_name string, rows bigint")
