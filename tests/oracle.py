"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("exam_lines", "publication_lines", "exam_results")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 9) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows.

    Floats are compared after rounding to ``digits`` places. Returns the row
    count so callers can also check the result is not trivially empty.
    """
    columns, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == columns, (df.columns, columns)
    got = Counter(_norm(tuple(r), digits) for r in df.collect())
    want = Counter(_norm(r, digits) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
    return sum(got.values())
