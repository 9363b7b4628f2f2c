"""Comparison helpers: run expected-result SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

import adherex

LIB = Path(adherex.__file__).parent


def sql_text(relative: str) -> str:
    return (LIB / relative).read_text()


def duck(data_dir: str, sql: str, tables=("patients", "prescriptions", "refills", "refill_feed")) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def duck_frames(sql: str, frames: dict[str, pd.DataFrame]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, frame in frames.items():
        con.register(name, frame)
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        a = a.date()
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        b = b.date()
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel=1e-9, abs_=1e-9):
    """Same columns (expected's order), same row count, equal rows after sorting by ``key``."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"

    def sort_key(row):
        return tuple((v is None, str(v)) for v in row)

    idx = [columns.index(k) for k in key]
    a_rows = sorted(_rows(actual, columns), key=lambda r: sort_key([r[i] for i in idx]))
    e_rows = sorted(_rows(expected, columns), key=lambda r: sort_key([r[i] for i in idx]))
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        if not all(_same(x, y, rel, abs_) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
