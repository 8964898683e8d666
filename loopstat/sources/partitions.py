"""A date-partitioned table that replaces single dates, not whole tables.

Data lives in ``<root>/data/<version>/_date_dir=<date>/`` folders whose files
keep the partition date as an ordinary column. ``<root>/_partitions`` is an
append-only Parquet log with a row for each folder of a date that a version wrote. The
current table is, for every date, the folders that the newest version to write it
lists: its own alone, or also the earlier ones when it only added rows (a
version may also empty a date).
Appending the log rows is the commit: a version that stops half-way is never
seen. An upsert therefore rewrites only the dates it touches, and a range read
opens only the folders of the dates it can hold.

Upkeep keeps both short. After ``SEGMENT_COMMITS`` commits the log is summed up
in a new segment, ``<root>/_segments/<id>``, where it goes on; so reading the
log costs the same however many commits came before. The latest versions stay
readable through it. A writer that passes ``keep`` also removes the folders
that no kept version uses, as far as the same run wrote them; those of earlier
runs are left to the retention rules of the storage.
One writer at a time may commit to a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopstat.sources import folders
from loopstat.sources.store import new_version_id

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("part_date", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

DIR_COLUMN = "_date_dir"

#: Commits after which the log is summed up, and the versions that stay readable when it is.
SEGMENT_COMMITS = 16
KEPT_VERSIONS = 7

#: Folders of a date at which the next rows added to it are written together with the stored ones.
MOST_FOLDERS = 16

#: Folders of dates and of log segments that this run wrote, by table; the only ones it may remove.
_written_dates: dict[str, dict[str, set[str]]] = {}
_written_segments: dict[str, list[str]] = {}


def _log_path(spark: SparkSession, root: str) -> str:
    """The newest finished segment of the log."""
    base = f"{root.rstrip('/')}/_segments"
    for name in reversed(folders.names(spark, base)):
        if folders.exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return f"{root.rstrip('/')}/_partitions"


def log(spark: SparkSession, root: str) -> DataFrame:
    """The partition log (empty when nothing was written)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(spark, root))
    except Exception as exc:  # a table that was never written has no log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates that currently hold rows."""
    current = log(spark, root).groupBy("part_date").agg(F.max_by("path", "version").alias("path"))
    return sorted(r["part_date"] for r in current.collect() if r["path"] is not None)


def applied_runs(spark: SparkSession, root: str, run_ids: list[str] | None = None) -> set[str]:
    """Run ids whose versions are committed, among ``run_ids`` when given."""
    entries = log(spark, root).select("run_id").where(F.col("run_id").isNotNull())
    if run_ids is not None:
        entries = entries.where(F.col("run_id").isin(list(run_ids)))
    return {r[0] for r in entries.distinct().collect()}


def is_applied(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether a version written under ``run_id`` is committed."""
    return not log(spark, root).where(F.col("run_id") == F.lit(run_id)).limit(1).isEmpty()


def _states(entries: list) -> dict[str, dict[dt.date, list[str]]]:
    """The folders of every date as of each version among the log ``entries``, oldest first."""
    current: dict[dt.date, list[str]] = {}
    states = {}
    for version, rows in groupby(sorted(entries, key=lambda r: r["version"]), key=lambda r: r["version"]):
        written: dict[dt.date, list[str]] = {}
        for r in rows:
            if r["part_date"] is not None:
                written.setdefault(r["part_date"], []).extend([r["path"]] if r["path"] is not None else [])
        current = current | written
        states[version] = {d: paths for d, paths in current.items() if paths}
    return states


def versions(spark: SparkSession, root: str, keep: int = KEPT_VERSIONS) -> dict[str, dict[dt.date, list[str]]]:
    """The latest ``keep`` versions, oldest first, each with the folders of every date it holds."""
    states = _states(log(spark, root).select("version", "part_date", "path").collect())
    return dict(list(states.items())[-keep:])


def _summed_up(entries: DataFrame, keep: int) -> DataFrame:
    """The log entries that the latest ``keep`` versions need, and all run ids.

    Everything older becomes part of the oldest kept version.
    """
    kept = entries.select("version").distinct().orderBy(F.col("version").desc()).limit(keep)
    oldest = F.lit(kept.agg(F.min("version")).first()[0])
    dated = entries.where(F.col("part_date").isNotNull())
    last = dated.where(F.col("version") <= oldest).groupBy("part_date").agg(F.max("version").alias("version"))
    base = dated.join(last, ["part_date", "version"], "left_semi").select(
        oldest.alias("version"), "part_date", "path", F.lit(None).cast("string").alias("run_id"), "committed_at")
    runs = entries.groupBy("run_id").agg(F.max("version").alias("version"), F.max("committed_at").alias("committed_at")).select(
        F.greatest("version", oldest).alias("version"), F.lit(None).cast("date").alias("part_date"),
        F.lit(None).cast("string").alias("path"), "run_id", "committed_at")
    return base.where(F.col("path").isNotNull()).unionByName(dated.where(F.col("version") > oldest)).unionByName(runs)


def _commit(spark: SparkSession, root: str, rows: list[tuple], keep: int) -> None:
    """Append the rows of one version to the log, in a new segment when the current one is full."""
    new = spark.createDataFrame(rows, LOG_SCHEMA)
    path = _log_path(spark, root)
    if sum(name.endswith(".parquet") for name in folders.names(spark, path)) < SEGMENT_COMMITS:
        new.coalesce(1).write.mode("append").parquet(path)
        return
    segment = f"{root.rstrip('/')}/_segments/{new_version_id()}"
    _summed_up(log(spark, root).unionByName(new), keep).coalesce(1).write.mode("errorifexists").parquet(segment)
    mine = _written_segments.setdefault(root, [])
    mine.append(segment)
    while len(mine) > 2:  # someone may still be reading the one before
        folders.remove(spark, mine.pop(0))


def _remove_unused(spark: SparkSession, root: str, keep: int) -> None:
    """Remove the folders written by this run that none of the latest ``keep`` versions uses."""
    used = {path for state in versions(spark, root, keep).values() for paths in state.values() for path in paths}
    mine = _written_dates.get(root, {})
    for version_path, date_folders in list(mine.items()):
        for folder in date_folders - used:
            folders.remove(spark, folder)
        date_folders &= used
        if not date_folders:
            folders.remove(spark, version_path)
            del mine[version_path]


def write_dates(df: DataFrame, root: str, date_col: str, run_id: str | None = None,
                clear: list[dt.date] | None = None, check: Callable[[DataFrame], None] | None = None,
                keep: int | None = None, beside: dict[dt.date, list[str]] | None = None) -> str:
    """Write the dates present in ``df`` as a new version; those dates replace their earlier folders.

    Earlier folders that ``beside`` lists for a date stay current next to the new one.
    Dates in ``clear`` that ``df`` has no rows for become empty in the new version.
    ``check`` gets the written rows before they are committed; if it raises,
    the table stays as it was. Rows are brought together by date first, so a
    date has few files however many tasks ``df`` has; a very large date is
    still written by several tasks. A version under a ``run_id`` is recorded even
    when it has no dates. With ``keep``, folders that the latest ``keep`` versions
    do not use are removed, as described above.
    """
    spark = df.sparkSession
    version = new_version_id()
    path = f"{root.rstrip('/')}/data/{version}"
    (df.hint("rebalance", F.col(date_col)).withColumn(DIR_COLUMN, F.col(date_col))
     .write.mode("errorifexists").partitionBy(DIR_COLUMN).parquet(path))
    new = spark.read.schema(df.schema).parquet(path)
    if check is not None:
        check(new)
    dates = [dt.date.fromisoformat(name.split("=")[1]) for name in folders.names(spark, path) if name.startswith(DIR_COLUMN)]
    now = dt.datetime.now(dt.timezone.utc)
    written = {d: f"{path}/{DIR_COLUMN}={d.isoformat()}" for d in dates}
    rows = [(version, d, folder, run_id, now) for d in dates for folder in [*(beside or {}).get(d, []), written[d]]]
    rows += [(version, d, None, run_id, now) for d in (clear or []) if d not in set(dates)]
    _commit(spark, root, rows or [(version, None, None, run_id, now)], keep or KEPT_VERSIONS)
    if keep:
        _written_dates.setdefault(root, {})[path] = set(written.values())
        _remove_unused(spark, root, keep)
    return path


def add_rows(df: DataFrame, root: str, date_col: str, stored: dict[dt.date, list[str]], run_id: str | None = None) -> str:
    """Write ``df`` as a new version that adds rows to its dates; ``stored`` holds the current folders of those dates.

    Stored rows are not written again, except those of a date that has come to
    ``MOST_FOLDERS`` folders: it gets a single new one, so its files stay few.
    """
    full = {d: paths for d, paths in stored.items() if len(paths) >= MOST_FOLDERS}
    if full:
        df = df.unionByName(read_folders(df.sparkSession, full, df.schema))
    return write_dates(df, root, date_col, run_id, beside={d: paths for d, paths in stored.items() if d not in full})


def folders_by_date(spark: SparkSession, root: str, lo: dt.date | None = None,
                    hi: dt.date | None = None, only: list[dt.date] | None = None) -> dict[dt.date, list[str]]:
    """Current folders of each date in ``[lo, hi]``, and in ``only`` when given."""
    entries = log(spark, root)
    if lo is not None:
        entries = entries.where(F.col("part_date") >= F.lit(lo))
    if hi is not None:
        entries = entries.where(F.col("part_date") <= F.lit(hi))
    if only is not None:
        entries = entries.where(F.col("part_date").isin(only))
    return next(reversed(_states(entries.collect()).values()), {})


def current_folders(spark: SparkSession, root: str, lo: dt.date | None = None,
                    hi: dt.date | None = None, only: list[dt.date] | None = None) -> list[str]:
    """All folders of ``folders_by_date``."""
    return [path for paths in folders_by_date(spark, root, lo, hi, only).values() for path in paths]


def read_folders(spark: SparkSession, stored: dict[dt.date, list[str]], schema: T.StructType) -> DataFrame:
    """The rows in the folders of some dates."""
    paths = [path for of_date in stored.values() for path in of_date]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, root: str, schema: T.StructType, lo: dt.date | None = None,
         hi: dt.date | None = None, only: list[dt.date] | None = None) -> DataFrame:
    """The current table, restricted to the dates in ``[lo, hi]`` and in ``only`` when given."""
    return read_folders(spark, folders_by_date(spark, root, lo, hi, only), schema)
