"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["api_payloads", "outage_payloads", "raw_snapshots", "respondent_series", "timezone_series"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _cell(value):
    if isinstance(value, (list, np.ndarray)):
        return tuple(map(_cell, value))
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat() if (value.hour or value.minute or value.second or value.microsecond) \
            else value.date().isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat() if (value.hour or value.minute or value.second or value.microsecond) \
            else value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _cell(value.item())
    return value


def rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for record in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in record))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within ``rel``), else a description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(rows(actual), key=_sort_key)
    e = sorted(rows(expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                if not math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9):
                    return f"value differs: {ra} vs {re_}"
            elif isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9):
                    return f"value differs: {ra} vs {re_}"
            elif va != ve:
                return f"row differs: {ra} vs {re_}"
    return None
