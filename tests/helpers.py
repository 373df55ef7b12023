"""Comparison helpers shared by the tests."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb

TABLES = ("txn_messages", "activity_messages", "fact_transactions", "dim_time", "etl_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def diff(left, right, limit=5) -> str:
    a, b = bag(left), bag(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left: {only_a}\nonly right: {only_b}"
