"""Compare Spark results with DuckDB answers over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dict):
        return tuple(map(norm, value.values()))
    if isinstance(value, (list, tuple)):
        return (list if isinstance(value, list) else tuple)(map(norm, value))
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def sql_columns(data_dir: str, sql: str) -> list[str]:
    con = duck(data_dir)
    try:
        return [d[0] for d in con.execute(sql).description]
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(data_dir, sql)
    assert df.columns == sql_columns(data_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
