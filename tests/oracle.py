"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["movies", "credits", "candidates", "lookups", "currencies", "price_index"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e15 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6, columns: list[str] | None = None):
    cols, expected = duck_rows(tables_dir, sql)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    exp_idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in exp_idx) for r in expected]
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert _close(a, b), f"mismatch: spark={a} duckdb={b}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
