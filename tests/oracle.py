"""Run reference SQL in DuckDB over the raw tables and compare results with Spark's."""

from __future__ import annotations

import math
import os

import datetime
import decimal
from collections import Counter

import duckdb

RAW = ("page_views", "screen_views", "presses", "ticket_purchases", "identity_export", "link_creations")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def run_sql(folder: str, sql: str) -> list[dict]:
    table = duck(folder).sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(rec[c]) for c in columns) for rec in records]
    return sorted(rows, key=lambda r: tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r))


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    table = df.toArrow()
    return rows_of(table.to_pylist(), columns or table.column_names)


def _close(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    """Row lists equal up to float tolerance (rows already sorted the same way)."""
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif x != y:
                return False
    return True


def diff(spark_df, folder: str, sql: str, columns: list[str] | None = None, show: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines (empty when equal)."""
    names, records = run_sql(folder, sql)
    cols = columns or names
    got = spark_rows(spark_df, cols)
    want = rows_of(records, cols)
    if got == want or _close(got, want):
        return []
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:show]
    missing = list((w - g).elements())[:show]
    return [f"rows: spark {len(got)} vs sql {len(want)}", f"only in spark: {extra}", f"only in sql: {missing}"]
