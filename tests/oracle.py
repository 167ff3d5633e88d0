"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "restaurants", "users", "food", "menu", "food_orders", "order_items", "reviews", "review_enriched",
    "model_replies", "menu_prices",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    """Assert that ``spark_df`` and the SQL return the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"row differs:\n spark {g}\n sql   {e}"
