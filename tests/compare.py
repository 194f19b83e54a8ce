"""Comparing a Spark result with a DuckDB result as unordered rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("zones", "spot_prices", "raw_prices", "fetch_log", "imported_prices")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
            if v is pd.NaT:
                v = None
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _same(b, a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """The Spark frame holds the same multiset of rows as ``expected``."""
    got = spark_df.toPandas()
    columns = columns or list(expected.columns)
    assert list(got.columns)[: len(columns)] == columns or set(columns) <= set(got.columns), (
        f"columns {list(got.columns)} vs {columns}"
    )
    g = sorted(_rows(got, columns), key=_key)
    e = sorted(_rows(expected, columns), key=_key)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)} expected"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, rg, re_):
            assert _same(a, b), f"row {i} column {c}: {a!r} vs {b!r}\n got {rg}\n exp {re_}"
