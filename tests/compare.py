"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("loan_applications", "outcome_reports", "batch_control")


def run_duckdb(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    con.close()
    return rows


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (dt.date, str, bool, int)):
        return value if not isinstance(value, dt.date) else value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in rows]


def as_multiset(rows) -> list[tuple]:
    return sorted(rows_of(rows), key=lambda r: tuple((x is None, str(x)) for x in r))
