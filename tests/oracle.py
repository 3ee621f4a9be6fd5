"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "landing_files", "customer_versions", "product_versions")


class Result:
    """Rows of a DuckDB query as Python values (NULL as None, NaN as float nan) with column names."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(base_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 6) if abs(v) < 1e12 else v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("3list", tuple(_norm(x) for x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if pd.isna(ts):
            return ("0null",)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("4ts", ts.date().isoformat() if ts == ts.normalize() else ts.isoformat())
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("2num", float(v))
    if isinstance(v, datetime.date):
        return ("4ts", v.isoformat())
    return ("5val", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_result(res: Result) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in res.rows]


def assert_same_rows(spark_df, duck_df: Result, close: float = 1e-6) -> None:
    """Equal as multisets of rows (floats compared to ``close`` relative tolerance, NaN equal NaN)."""
    assert list(spark_df.columns) == list(duck_df.columns), (spark_df.columns, list(duck_df.columns))
    left = sorted(rows_of_spark(spark_df), key=repr)
    right = sorted(rows_of_result(duck_df), key=repr)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, close)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(a, b, tol) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "2num" and b[0] == "2num":
            x, y = a[1], b[1]
            return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return False
