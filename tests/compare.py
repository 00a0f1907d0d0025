"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _sort_key(row):
    return tuple((t[0], round(t[1], 4)) if t[0] == "f" else t for t in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = normalized(got), normalized(expected)
    for a, b in zip(g, e):
        assert _close(a, b), f"first difference:\n  spark  {a}\n  duckdb {b}"
