"""Comparing a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["loop_readings", "loop_detectors", "road_stations", "road_highways", "milepost_edits", "route_requests"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(sql).fetch_arrow_table().to_pandas()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, pd._libs.missing.NAType) or v is pd.NaT:
        return None
    return v


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or a == b
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False) -> None:
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(duck_pdf.columns), (list(got_pdf.columns), list(duck_pdf.columns))
    if ordered:
        got = [tuple(_norm_value(v) for v in r) for r in got_pdf.astype(object).itertuples(index=False, name=None)]
        exp = [tuple(_norm_value(v) for v in r) for r in duck_pdf.astype(object).itertuples(index=False, name=None)]
    else:
        got, exp = normalise(got_pdf), normalise(duck_pdf)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e)
        assert all(_close(x, y) for x, y in zip(g, e)), f"row {i}: {g} != {e}"
