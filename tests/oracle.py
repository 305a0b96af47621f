"""Run reference SQL on DuckDB over the same Parquet tables and compare
multisets of rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("sales_order", "sales_order_detail", "customer_master", "customer_site", "product",
          "product_category", "supplier_master", "flight_csv", "etl_checkpoint", "customer_site_version")


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, sql: str, source_dir: str, places: int = 6) -> None:
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows
    (columns matched by name)."""
    names, expected = duck_rows(sql, source_dir)
    got = [tuple(r[n] for n in names) for r in df.select(*names).collect()]
    a, b = normalise(got, places), normalise(expected, places)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ: {sum((b - a).values())} missing e.g. {missing}; "
                             f"{sum((a - b).values())} unexpected e.g. {extra}")
