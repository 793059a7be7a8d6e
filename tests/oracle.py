"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if type(v).__name__ in ("int64", "int32", "bool_", "float64"):
        return v.item()
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]

    def key(r):
        parts = []
        for x in r:
            if isinstance(x, (int, float)) and not isinstance(x, bool):
                parts.append((1, "", round(float(x), 4)))
            else:
                parts.append((0 if x is None else 2, str(x), 0.0))
        return tuple(parts)

    return sorted(out, key=key)


def assert_matches(spark_df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-6,
                   abs_: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)] if ordered \
        else _rows(got, cols)
    w = [tuple(_norm(v) for v in r) for r in want[cols].itertuples(index=False, name=None)] if ordered \
        else _rows(want, cols)
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b, rel, abs_), f"row {i}: got {a}, expected {b}"
