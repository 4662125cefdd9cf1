"""Comparison helpers: rows as canonical tuples, compared as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def _round_float(x: float, digits: int):
    """Whole numbers stay exact; other floats keep ``digits`` significant digits."""
    if x.is_integer() and abs(x) < 2 ** 53:
        return x
    return float(f"{x:.{digits}g}")


def _rounded(row, digits=9):
    return tuple(_round_float(x, digits) if isinstance(x, float) else x for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9) -> bool:
    a = Counter(_rounded(tuple(canon(v) for v in r), digits) for r in actual)
    e = Counter(_rounded(tuple(canon(v) for v in r), digits) for r in expected)
    return a == e


def diff(actual, expected, digits: int = 9, limit: int = 5):
    a = Counter(_rounded(tuple(canon(v) for v in r), digits) for r in actual)
    e = Counter(_rounded(tuple(canon(v) for v in r), digits) for r in expected)
    return list((a - e).items())[:limit], list((e - a).items())[:limit]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("loan_applications", "loan_topic", "call_batch", "call_table", "client_links"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
