"""Comparing Spark results with DuckDB's results of SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

LOGS = ["input_log", "status_log", "direction_log", "entry_log", "tick_log", "raw_records"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every log of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        else:
            out[c] = s.map(lambda v: None if _missing(v) else _plain(v))
    return out.astype(str)


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _plain(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def frames_equal(got: pd.DataFrame, expected: pd.DataFrame) -> tuple[bool, str]:
    """Compare as multisets of rows over the expected columns; return a diff sample."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return False, f"missing columns {missing}"
    g = _normal(got[cols]).sort_values(cols).reset_index(drop=True)
    e = _normal(expected).sort_values(cols).reset_index(drop=True)
    if g.equals(e):
        return True, ""
    g["_n"] = g.groupby(cols).cumcount()
    e["_n"] = e.groupby(cols).cumcount()
    m = g.merge(e, how="outer", indicator=True)
    diff = m[m["_merge"] != "both"]
    return False, f"{len(g)} vs {len(e)} rows\n" + diff.head(12).to_string()


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The Spark result equals DuckDB's result of ``sql`` over the same tables."""
    expected = duck(folder).execute(sql).df()
    ok, msg = frames_equal(df.toPandas(), expected)
    assert ok, msg
