"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import datetime as dt

import duckdb


def duck(data_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def rows_equal(left, right, tol: float = 1e-6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"width differs at {i}: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, "ok"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
