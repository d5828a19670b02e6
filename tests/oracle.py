"""Run a reference SQL statement in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = [
    "register_rows", "landed_lines", "snapshot_catalog", "build_marks",
    "stats_requests", "extract_requests",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """Same columns and the same multiset of rows (order ignored)."""
    cols, expected = duck_rows(root, sql)
    got_cols = spark_df.columns
    if cols != got_cols:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    exp = multiset(expected)
    if got == exp:
        return True, f"{sum(exp.values())} rows equal"
    extra = list((got - exp).items())[:3]
    missing = list((exp - got).items())[:3]
    return False, (
        f"got {sum(got.values())} rows, expected {sum(exp.values())}; "
        f"extra {extra}; missing {missing}"
    )
