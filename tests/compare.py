"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

VIEWS = ("rating_events", "rating_lines", "members", "movies", "model_runs", "user_factors",
         "item_factors", "orders", "lineitem", "embeddings")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(x):
    """Normalise one value: numbers to float, nulls and NaN to None,
    timestamps to naive UTC, dates to midnight, arrays to tuples."""
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_cell(y) for y in x)
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, (int, float, np.integer, np.floating)):
        return None if math.isnan(float(x)) else float(x)
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.to_pydatetime()
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day)
    if x is pd.NA:
        return None
    return x


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_cell(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple("" if x is None else f"{x:.5f}" if isinstance(x, float) else str(x) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns (by name), same multiset of rows; floats within ``tol``
    relative or absolute."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, cols):
            if isinstance(ca, float) and isinstance(ce, (float, int)):
                assert math.isclose(ca, float(ce), rel_tol=tol, abs_tol=tol), (name, ra, re_)
            else:
                assert ca == ce, (name, ra, re_)
