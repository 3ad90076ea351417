"""History loads, latest-record alignment and the streaming ingest, against plain-Python
flattening of the same responses."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

import feed_reference as ref
from compare import assert_same_rows
from testdata import data_dir
from skylog.plans import feed_jobs as fj
from skylog.plans.sql_jobs import SITE_UTILIZATION_SQL
from skylog.sources.catalog import TableCatalog
from skylog.sources.tables import read_table, table_path

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def flat(record, rename=True):
    out = {}
    for path, v in ref.leaves(record):
        if rename and (path == "window" or path.startswith("window_")):
            path = "window_col" + path[len("window"):]
        out[path] = v
    return out


def cast(v, t):
    if v is None:
        return None
    if t == "double":
        return float(v)
    if t == "bigint":
        return int(v)
    return v


def expected_load(folder, feed, report):
    rows = []
    for d in ref.responses(data_dir(folder)):
        if d["feed"] == feed:
            for r in ref.records(d):
                f = flat(r)
                rows.append(tuple(cast(f.get(n), t) for n, t in report if n != "insert_time"))
    return rows


LOADS = [
    ("bootstrap_launches", "launches", fj.LAUNCH_LOAD_REPORT),
    ("bootstrap_payloads", "payloads", fj.PAYLOAD_LOAD_REPORT),
    ("bootstrap_launchpads", "launchpads", fj.LAUNCHPAD_LOAD_REPORT),
    ("bootstrap_landpads", "landpads", fj.LANDPAD_LOAD_REPORT),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,feed,report", LOADS)
def test_bootstrap_entity(spark, folder, job, feed, report):
    df = getattr(fj, job)(spark, data_dir(folder))
    assert df.columns == [n for n, _ in report]
    stamps = df.select("insert_time").distinct().collect()
    assert len(stamps) <= 1
    got = df.drop("insert_time").collect()
    assert_same_rows(got, expected_load(folder, feed, report))


def expected_aligned(folder):
    schema = pq.read_schema(os.path.join(data_dir(folder), "launch_rows.parquet"))
    cols = [(f.name, str(f.type)) for f in schema if f.name != "insert_time"]
    out = []
    for d in ref.responses(data_dir(folder)):
        if d["feed"] == "launches_latest" and d["http_status"] == 200 and d["body"] is not None:
            f = flat(ref.records(d)[0])
            row = [d["doc_id"]]
            for n, t in cols:
                v = f.get(n)
                if v is not None and t == "int64":
                    v = int(v) if isinstance(v, int) else int(dt_round(v))
                row.append(v)
            out.append(tuple(row))
    return out


def dt_round(x):
    # Half away from zero, as Spark's round.
    import math

    return math.floor(x + 0.5) if x >= 0 else -math.floor(-x + 0.5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_align_latest_records(spark, folder):
    got = fj.align_latest_records(spark, data_dir(folder))
    stored = read_table(spark, data_dir(folder), "launch_rows")
    assert got.columns == ["doc_id"] + [c for c in stored.columns if c != "insert_time"]
    assert_same_rows(got.collect(), expected_aligned(folder))


def _catalog(spark, folder, root):
    stored = {"launches": "launch_rows", "payloads": "payload_rows"}
    return TableCatalog(
        spark, os.path.join(root, "catalog"), {t: table_path(data_dir(folder), s) for t, s in stored.items()}
    )


def _land(docs, root, name):
    docs.write.parquet(os.path.join(root, "landing", name))


def _hours(row):
    if row["date_utc"] is None or row["static_fire_date_utc"] is None:
        return None
    start, end = (dt.datetime.fromisoformat(row[c]) for c in ("static_fire_date_utc", "date_utc"))
    return (end - start).total_seconds() / 3600


def _kpis(launches, payloads):
    """The KPI measures in plain Python: every launch row once per stored row of its first payload."""
    masses = {}
    for p in payloads:
        masses.setdefault(p["id"], []).append(p["mass_kg"])
    rows = [(r, m) for r in launches for m in masses.get(r["payloads_0"], [None])]

    def mean(values):
        known = [v for v in values if v is not None]
        return sum(known) / len(known) if known else None

    return (
        len({r["id"] for r, _ in rows} - {None}),
        sum(r["success"] is True for r, _ in rows),
        mean([m for _, m in rows]),
        mean([_hours(r) for r, _ in rows]),
    )


def expected_yearly(folder):
    acc = {}
    for d in ref.responses(data_dir(folder)):
        if d["feed"] == "launches":
            for r in ref.records(d):
                t = r.get("date_utc")
                year = int(t[:4]) if isinstance(t, str) else None
                a = acc.setdefault(year, [0, 0])
                a[0] += 1
                a[1] += r.get("success") is True
    rows = [(n, ok, ok * 100 // n, y) for y, (n, ok) in acc.items()]
    return sorted(rows, key=lambda r: (r[3] is None, r[3] or 0))
