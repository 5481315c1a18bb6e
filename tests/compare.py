"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["explorer_pages", "raw_bridge_logs", "raw_wallet_txns", "bridge_deposits",
          "l2_transactions", "chain_blocks", "product_timeline"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("D", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("T", v.astimezone(dt.timezone.utc))
    if isinstance(v, float):
        return ("F", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("L", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("B", v)
    if isinstance(v, int):
        return ("D", decimal.Decimal(v).normalize())
    return ("S", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False):
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if not ordered:
        got = sorted(got, key=repr)
        expected = sorted(expected, key=repr)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
