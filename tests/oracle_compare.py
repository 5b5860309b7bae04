"""Compare a Spark result with a DuckDB oracle as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["users", "locations", "reports", "votes", "weather_responses", "weather_observations"]


def duck_rows(root: str, sql: str):
    """Run ``sql`` with the input tables under ``root`` registered as views; return (columns, rows)."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else x))
                 if not isinstance(x, tuple) else (False, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, spark_cols, duck_cols, duck_out, rel=1e-9, abs_tol=1e-6):
    """Return None when equal, else a short description of the first difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_out), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return f"row {i} differs: spark {x} vs oracle {y}"
    return None
