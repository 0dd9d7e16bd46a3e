"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalise(value, digits: int = 6):
    """A hashable, rounded form of a value: structs and lists become tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def row_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, base: str, tables: list[str]):
    """Run ``sql`` in DuckDB with each table's Parquet file as a view of the same name."""
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    out = rel.fetchall()
    con.close()
    return cols, out


def differences(left: Counter, right: Counter, limit: int = 5) -> list[str]:
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return [f"spark only: {r} x{n}" for r, n in only_l] + [f"reference only: {r} x{n}" for r, n in only_r]
