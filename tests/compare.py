"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

from wardspark.sources.tables import SCHEMAS


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each clinic table as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _sortable(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return str(x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x)) for x in row)


def diff_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> str | None:
    """None when the multisets of rows agree (floats within ``tol``)."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted(a, key=_key)
    sb = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(sa, sb)):
        if len(x) != len(y):
            return f"width differs at {i}: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i}: {x} vs {y}"
                elif abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return f"row {i}: {x} vs {y}"
            elif u != v:
                return f"row {i}: {x} vs {y}"
    return None
