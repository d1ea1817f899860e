"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from contextlib import redirect_stdout
from decimal import Decimal

import duckdb

TABLES = ("sessions", "leads", "lead_updates", "ya_ads", "vk_ads")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, duck_result, context=""):
    a, b = norm_rows(spark_result), norm_rows(duck_result)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} spark rows vs {sum(b.values())} reference rows; "
            f"only in spark {only_a}; only in reference {only_b}"
        )


def plan_of(df):
    """The query plan as ``explain`` shows it."""
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()
