"""Helpers shared by the tests: data location, DuckDB reference runs, frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("prices", "catalogue", "blacklist", "snapshots", "mapping_pages")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            out[col] = series.astype("datetime64[us]")
    return out


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    return _normalise(duck_connection(folder).execute(sql).fetchdf())


def spark_frame(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def _same(a, b, rel: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None, rel: float = 1e-9):
    """Same columns, same rows (ordered by ``key`` or by all columns), doubles within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    order = key or list(actual.columns)
    a = actual.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    e = expected.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    a_rows = a.astype(object).where(a.notna(), None).itertuples(index=False)
    e_rows = e.astype(object).where(e.notna(), None).itertuples(index=False)
    for i, (ra, re) in enumerate(zip(a_rows, e_rows)):
        for col, va, ve in zip(a.columns, ra, re):
            assert _same(va, ve, rel), f"row {i} column {col}: {va!r} != {ve!r}\n{ra}\n{re}"
