"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered under its own name."""
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _cell(x):
    if x is None:
        return None
    if isinstance(x, (list, np.ndarray)):
        return tuple(_cell(v) for v in x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, datetime.datetime):
        return x.date() if x.time() == datetime.time() else x
    if isinstance(x, (int, float, np.integer, np.floating)):
        return float(x)
    return x


def _key(row):
    return tuple((v is None, "" if v is None else (f"{v:.10g}" if isinstance(v, float) else str(v))) for v in row)


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in df.itertuples(index=False)), key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows, floats equal within a tolerance."""
    assert list(actual.columns) == list(expected.columns)
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
