"""Result comparison shared by the tests: same columns, same multiset of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("order_lines", "shoppers", "goods", "shops", "fx_rates", "bus_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got_cols, got_rows, want_cols, want_rows, rel=1e-9):
    assert list(got_cols) == list(want_cols), f"columns {got_cols} != {want_cols}"
    assert len(got_rows) == len(want_rows), f"row count {len(got_rows)} != {len(want_rows)}"
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {g} != {w}"
