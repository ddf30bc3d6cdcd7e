"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

VIEW_TABLES = ("stock_returns", "factor_returns", "sector_returns_wide", "return_corrections", "securities", "universes", "study_configs")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB session with the raw tables registered as views, timestamps in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """A comparable scalar: dates and times as text without a zone, NaN as None."""
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, np.datetime64, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _normalize(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in cols:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).map(_plain)
    return out


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-10) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems: list[str] = []
    cols = list(spark_pdf.columns)
    if list(duck_pdf.columns) != cols:
        return [f"columns differ: {cols} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: spark {len(spark_pdf)} vs duckdb {len(duck_pdf)}")
        return problems
    a, b = _normalize(spark_pdf, cols), _normalize(duck_pdf, cols)
    num = [c for c in cols if pd.api.types.is_float_dtype(a[c]) and pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in cols if c not in num]

    def sort(df: pd.DataFrame) -> pd.DataFrame:
        tmp = df.copy()
        order = []
        for c in keys:
            tmp[f"_k_{c}"] = tmp[c].map(lambda v: "\0" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
            order.append(f"_k_{c}")
        for c in num:
            tmp[f"_k_{c}"] = tmp[c].round(6).fillna(-1e300)
            order.append(f"_k_{c}")
        return tmp.sort_values(order, kind="mergesort").reset_index(drop=True)[cols]

    a, b = sort(a), sort(b)
    for c in keys:
        sa = a[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        sb = b[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        bad = (sa != sb) & ~(sa.isna() & sb.isna())
        if bad.any():
            i = int(np.argmax(bad.values))
            problems.append(f"column {c}: {int(bad.sum())} rows differ, e.g. {sa.iloc[i]!r} vs {sb.iloc[i]!r}")
    for c in num:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan
        if not close.all():
            i = int(np.argmax(~close))
            problems.append(f"column {c}: {int((~close).sum())} rows differ, e.g. {x[i]!r} vs {y[i]!r}")
    return problems
