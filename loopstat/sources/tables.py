"""Input tables, read from Parquet with declared schemas.

Each table lives at ``<base_dir>/<name>.parquet``. Declaring the schema skips
inference and keeps the column types fixed whatever the files hold; Catalyst
still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loopstat import schemas

TABLE_SCHEMAS = {
    "loop_readings": schemas.READINGS,
    "loop_detectors": schemas.DETECTORS,
    "road_stations": schemas.STATIONS,
    "road_highways": schemas.HIGHWAYS,
    "milepost_edits": schemas.MILEPOST_EDITS,
    "route_requests": schemas.ROUTE_REQUESTS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class Inputs:
    """The six input tables of one data folder, read lazily on first use."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def readings(self) -> DataFrame:
        return self._get("loop_readings")

    @property
    def detectors(self) -> DataFrame:
        return self._get("loop_detectors")

    @property
    def stations(self) -> DataFrame:
        return self._get("road_stations")

    @property
    def highways(self) -> DataFrame:
        return self._get("road_highways")

    @property
    def edits(self) -> DataFrame:
        return self._get("milepost_edits")

    @property
    def requests(self) -> DataFrame:
        return self._get("route_requests")
