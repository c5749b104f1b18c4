"""Comparison helpers: Spark rows against DuckDB rows, order-insensitive."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["basket_lines", "order_baskets", "products", "companion_seeds"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    if v is None:
        return ("n",)
    return ("s", str(v))


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalise(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, name: str = "") -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows from Spark, {len(want)} from SQL"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{name}: row {i} differs\n spark {g}\n sql   {w}"
