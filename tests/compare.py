"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("branch_sales", "branches", "products", "month_factors", "forecast_scenarios")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table as a view under its name (UTC session)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=(v.microsecond // 1000) * 1000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df, places: int = 6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, cols, places: int = 6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, sorted((tuple(_norm(r[i], places) for i in idx) for r in data), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> list:
    """Rows only on one side (at most ``limit`` of each)."""
    a, b = list(spark_rows), list(duck_rows)
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    out += [f"spark only: {r}" for r in only_a] + [f"sql only: {r}" for r in only_b]
    return out
