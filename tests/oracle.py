"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

import logweave.plans

TABLES = ["view_log", "search_log", "tracking", "jobs", "user_label", "test_account", "price_snapshot",
          "activity_event", "sheet_row", "tracking_landing"]

SQL_DIR = Path(logweave.plans.__file__).parent


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, check_columns: bool = True) -> None:
    cols, expected = rows_of_duck(con, sql)
    if check_columns:
        assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; expected but missing {missing}; unexpected {extra}")
