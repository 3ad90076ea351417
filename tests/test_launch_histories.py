"""Window conflicts and rideshare partners, pair by pair in plain Python."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from testdata import data_dir
from skylog.plans import launch_histories, stored_table_jobs
from skylog.sources.tables import table_path

FOLDERS = ["sf0.001", "odd"]


def smallest_first(value):
    return (value is not None, value if value is not None else 0)


def newest(folder, table, first, last):
    """Each id's newest row, equal times settled by the columns ``first`` to ``last``."""
    data = pq.read_table(table_path(data_dir(folder), table))
    names = data.column_names
    compared = names[names.index(first) : names.index(last) + 1]
    best = {}
    for row in data.to_pylist():
        key = (row["insert_time"], [smallest_first(row[c]) for c in compared])
        if row["id"] not in best or key > best[row["id"]][0]:
            best[row["id"]] = key, row
    return [row for _, row in best.values()]


def instant(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_conflicts(spark, folder):
    by_pad = defaultdict(list)
    for r in newest(folder, "launch_rows", "name", "cores_0_landpad"):
        if r["launchpad"] is not None and r["date_utc"] is not None and r["date_precision"] == "hour":
            start = instant(r["date_utc"])
            by_pad[r["launchpad"]].append((start, start + dt.timedelta(seconds=max(r["window_col"] or 0, 0)), r["id"]))
    want = []
    for pad, windows in by_pad.items():
        conflicts = defaultdict(int)
        for a, b in combinations(windows, 2):
            if a[0] <= b[1] and b[0] <= a[1]:
                conflicts[a] += 1
                conflicts[b] += 1
        want += [(w[2], pad, w[0], w[1], n) for w, n in conflicts.items()]
    assert want
    assert_same_rows(stored_table_jobs.launch_window_conflicts(spark, data_dir(folder)).collect(), want)


def test_windows_that_touch_and_span_days(spark):
    day = "2025-03-{:02d}T{}.000Z"
    rows = [
        ("a", "pad", day.format(1, "23:00:00"), 7200), ("b", "pad", day.format(2, "01:00:00"), None), ("c", "pad", day.format(2, "01:00:00"), -5),
        ("d", "pad", day.format(2, "01:00:01"), 0), ("long", "pad", day.format(2, "12:00:00"), 5 * 86_400), ("e", "pad", day.format(5, "00:00:00"), 1),
        ("f", "other", day.format(5, "00:00:00"), 1), ("g", None, day.format(5, "00:00:00"), 1),
    ]
    columns = "id string, launchpad string, date_utc string, window_col bigint"
    launches = spark.createDataFrame(rows, columns).selectExpr(
        "id", "'x' AS name", "date_utc", "'hour' AS date_precision", "window_col", "launchpad", "'y' AS cores_0_landpad", "timestamp'2025-01-01' AS insert_time"
    )
    got = {r.id: r.conflicts for r in launch_histories.launch_window_conflicts(launches).collect()}
    assert got == {"a": 2, "b": 2, "c": 2, "long": 1, "e": 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_rideshare_partners(spark, folder):
    booked = {p["id"]: {p["customers_0"], p["customers_1"]} - {None} for p in newest(folder, "payload_rows", "customers_0", "customers_1")}
    shared = defaultdict(list)
    for r in newest(folder, "launch_rows", "name", "cores_0_landpad"):
        aboard = set().union(*[booked.get(r[f"payloads_{i}"], set()) for i in range(6)])
        for pair in combinations(sorted(aboard), 2):
            shared[pair].append(r["date_utc"])
    want = [(*pair, len(dates), max([instant(d) for d in dates if d], default=None)) for pair, dates in shared.items()]
    assert want
    assert_same_rows(stored_table_jobs.rideshare_partners(spark, data_dir(folder)).collect(), want)
