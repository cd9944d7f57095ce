"""Run DuckDB statements over the raw tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_NAMES = (
    "mkt_orders",
    "mkt_order_items",
    "mkt_order_payments",
    "mkt_order_reviews",
    "mkt_customers",
    "mkt_sellers",
    "mkt_products",
    "mkt_geolocation",
    "mkt_category_translation",
    "mkt_export_lines",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        if glob.glob(path, recursive=True):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", round(v, 6)))
        elif v is None:
            out.append(("", ""))
        else:
            out.append((type(v).__name__, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns=None, rel=1e-9) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        lc, rc = Counter(map(_key, left)), Counter(map(_key, right))
        only_l = list((lc - rc).elements())[:5]
        only_r = list((rc - lc).elements())[:5]
        return [f"row counts {len(left)} != {len(right)}; spark only {only_l}; duckdb only {only_r}"]
    for a, b in zip(left, right):
        if not _same(a, b, rel):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= 5:
                break
    return problems


def check(spark_df, root: str, sql: str, rel: float = 1e-9) -> list[str]:
    con = duck(root)
    duck_rows = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return [f"columns {spark_df.columns} != {names}"]
    return compare(spark_df.collect(), duck_rows, rel=rel)
