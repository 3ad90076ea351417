"""Helpers to compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["launch_rows", "payload_rows", "launchpad_rows", "landpad_rows", "feed_docs"]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> None:
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
