"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import re

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in set(re.findall(r"\b([a-z_]+)\b", sql)):
        path = f"{tables_dir}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.Error:
            pass
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _exact_key(row):
    def strip(v):
        if isinstance(v, float):
            return 0.0
        if isinstance(v, tuple):
            return tuple(strip(x) for x in v)
        return v
    return repr(strip(row))


def assert_matches(df, sql: str, tables_dir: str, digits: int = 6):
    """Same rows (as a bag); floats compared with a relative tolerance."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = df.select(*cols).collect()
    a = [tuple(_norm(v, 12) for v in r) for r in got]
    b = [tuple(_norm(v, 12) for v in r) for r in expected]
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    a.sort(key=lambda r: (_exact_key(r), repr(tuple(_norm(v, 3) for v in r))))
    b.sort(key=lambda r: (_exact_key(r), repr(tuple(_norm(v, 3) for v in r))))
    if all(_close(x, y) for x, y in zip(a, b)):
        return
    assert normalized(got, digits) == normalized(expected, digits)
