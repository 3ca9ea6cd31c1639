"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables,
as multisets of rows with a small tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("obs_raw", "month_lines", "day_values", "stations", "landing_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{round(v, 6):.6f}")
    if isinstance(v, int):
        return (3, f"{float(v):.6f}")
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    return rel.select(*[duckdb.ColumnExpression(c) for c in columns]).fetchall()


def assert_same_rows(df, con, sql: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; return the
    number of rows."""
    columns = df.columns
    got = normalised(spark_rows(df))
    want = normalised(duck_rows(con, sql, columns))
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {only_got}\nonly in sql: {only_want}"
        )
    return len(got)
