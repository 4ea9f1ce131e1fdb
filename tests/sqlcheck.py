"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ["warehouses", "products", "inventory", "shoppers", "purchase_orders", "order_items",
          "outbox", "event_feed", "inventory_feed", "order_requests", "service_logs"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", repr(round(v, 6)))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return ("s", v)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != DuckDB {w}"
