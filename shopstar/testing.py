"""Helpers to compare a job's result with a DuckDB statement over the same
landed tables: both are normalised to sorted tuples of plain Python values,
with doubles compared to a relative tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

LANDED_TABLES = ("shop_orders", "shop_customers", "shop_products", "product_aliases")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views of the landed tables in ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, float, str)):
        return v
    return str(v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def values_match(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_rows, duck_rows) -> str | None:
    """None when the two row sets match, else a short description."""
    left, right = normalised(spark_rows), normalised(duck_rows)
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        if len(x) != len(y) or not all(values_match(a, b) for a, b in zip(x, y)):
            return f"row {i}: {x} != {y}"
    return None
