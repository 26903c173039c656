"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable, hashable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if hasattr(value, "asDict"):
        return ("struct", tuple(norm(v) for v in value))
    if isinstance(value, dict):
        return ("struct", tuple(norm(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return repr(row)


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> str | None:
    """None when both results hold the same rows (and order, if asked); else a short report."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    if ordered:
        if got != expected:
            for i, (a, b) in enumerate(zip(got, expected)):
                if a != b:
                    return f"row {i} differs: spark {a} vs sql {b} (of {len(got)} / {len(expected)})"
            return f"row counts differ: spark {len(got)} vs sql {len(expected)}"
        return None
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_sql = list((cb - ca).elements())[:limit]
    return (f"{len(got)} spark rows vs {len(expected)} sql rows; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
