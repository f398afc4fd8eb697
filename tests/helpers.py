"""Shared test helpers: DuckDB views over a feed folder and row comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row, float_cols):
    return tuple((v is None, "" if v is None else str(v))
                 for i, v in enumerate(row) if i not in float_cols)


def _cell_equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_cell_equal(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual, expected, ordered=False, tol=1e-6, float_cols=None):
    """Compare two lists of row tuples; decimals exactly, doubles within ``tol``."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    if float_cols is None:
        float_cols = {i for i, v in enumerate(expected[0]) if isinstance(v, float)}
        float_cols |= {i for i, v in enumerate(actual[0]) if isinstance(v, float)}
    if not ordered:
        actual = sorted(actual, key=lambda r: _sort_key(r, float_cols))
        expected = sorted(expected, key=lambda r: _sort_key(r, float_cols))
    for n, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for i, (x, y) in enumerate(zip(a, e)):
            assert _cell_equal(x, y, tol), f"row {n} col {i}: {x!r} != {y!r}\n{a}\n{e}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
