"""Helpers to compare a Spark result with an equivalent DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["shifts", "skills", "pickers", "roster_edits", "order_events", "order_log", "picker_states",
          "log_deliveries", "log_delivery_rows"]


def duck(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, bool):
        return v
    try:
        import numpy as np

        if isinstance(v, np.floating):
            return None if np.isnan(v) else float(v)
        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.bool_):
            return bool(v)
    except ImportError:
        pass
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-6):
    """Assert two row multisets are equal, floats within tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {j}: {a} vs {e}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"row {i} col {j}: {a} vs {e}"
            else:
                assert x == y, f"row {i} col {j}: {a} vs {e}"


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(data_dir, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return rows_of(con.sql(sql).fetchall())
    finally:
        con.close()
