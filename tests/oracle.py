"""Compare Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-6) -> None:
    cols, expected = duckdb_rows(folder, sql)
    actual = [tuple(r) for r in spark_df.select(*cols).collect()]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=lambda r: _key(tuple(_norm(v) for v in r)))
    e = sorted(expected, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, cols):
            _close(ca, ce, name, ra, re_, rel)


def _close(a, e, name, ra, re_, rel):
    if isinstance(a, list):
        a = tuple(a)
    if isinstance(e, list):
        e = tuple(e)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(e, "tzinfo") and getattr(e, "tzinfo", None) is not None:
        e = e.replace(tzinfo=None)
    if isinstance(a, tuple) and isinstance(e, tuple):
        assert len(a) == len(e), (name, ra, re_)
        for x, y in zip(a, e):
            _close(x, y, name, ra, re_, rel)
        return
    if isinstance(a, float) or isinstance(e, float):
        assert a is not None and e is not None, (name, ra, re_)
        assert math.isclose(float(a), float(e), rel_tol=rel, abs_tol=1e-6), (name, ra, re_)
        return
    assert a == e, (name, ra, re_)
