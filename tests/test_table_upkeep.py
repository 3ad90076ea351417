"""Refreshes, repairs and restored records, against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import feed_reference as ref
from compare import assert_same_rows
from test_loads import dt_round, flat
from testdata import data_dir
from skylog.plans.table_upkeep import FEEDS, repair_retried_loads
from skylog.sources.catalog import TableCatalog
from skylog.sources.feeds import failed_responses, json_records
from skylog.sources.tables import read_table, table_path

STORED = {"launches": "launch_rows", "payloads": "payload_rows", "launchpads": "launchpad_rows", "landpads": "landpad_rows"}


def smallest_first(value):
    return (value is not None, value if value is not None else 0)


def fitted(record, schema):
    """A record's values for the columns of ``schema``, but for the load time."""
    found, row = flat(record), []
    for field in schema:
        value = found.get(field.name)
        if value is not None and str(field.type) == "int64":
            value = int(dt_round(value))
        elif value is not None and str(field.type) == "double":
            value = float(value)
        row.append(value)
    return tuple(row[:-1])


def expected_refresh(folder):
    """The report per delivered id, and each id's last record if it was appended."""
    report, newest_after = [], {}
    for entity, feeds in FEEDS.items():
        table = pq.read_table(table_path(data_dir(folder), STORED[entity]))
        assert table.column_names[-1] == "insert_time"
        stored = defaultdict(list)
        for row in table.to_pylist():
            values = tuple(row.values())
            stored[row["id"]].append((values[-1], [smallest_first(v) for v in values[:-1]], values[:-1]))
        delivered = defaultdict(list)
        for doc in ref.responses(data_dir(folder)):
            if doc["feed"] in feeds:
                for pos, record in enumerate(ref.records(doc)):
                    if record.get("id") is not None:
                        delivered[record["id"]].append(((doc["fetched_at"], doc["doc_id"], pos), fitted(record, table.schema)))
        for own, records in delivered.items():
            before = max(stored[own])[2] if own in stored else None
            appended = 0
            for _, record in sorted(records, key=lambda r: r[0]):
                appended += record != before
                before = record
            report.append((entity, own, len(records), appended, own in stored))
            newest_after[entity, own] = before
    return report, newest_after


def test_repair_keeps_one_of_equal_rows(spark, tmp_path):
    t = [dt.datetime(2025, 3, day) for day in (1, 2)]
    rows = [("a", 1.0, t[0])] * 3 + [("a", 1.0, t[1]), ("A", None, t[0]), ("A", None, t[0]), ("b", float("nan"), t[1]), ("b", float("nan"), t[1])]
    table = spark.createDataFrame(rows, "id string, mass double, insert_time timestamp")
    catalog = TableCatalog(spark, str(tmp_path))
    report = repair_retried_loads(catalog, {"own": table, "empty": table.limit(0)})
    assert_same_rows(report.collect(), [("own", t[0], 5, 2), ("own", t[1], 3, 2)])
    assert catalog.read("own").columns == table.columns and catalog.read("empty").count() == 0
    again = repair_retried_loads(TableCatalog(spark, str(tmp_path / "again")), {"own": catalog.read("own")})
    assert_same_rows(again.collect(), [("own", t[0], 2, 2), ("own", t[1], 2, 2)])


def nested_leaves(value, path=""):
    if hasattr(value, "asDict"):
        value = {k: value[k] for k in value.__fields__}
    if isinstance(value, (dict, list)):
        for key, inner in value.items() if isinstance(value, dict) else enumerate(value):
            yield from nested_leaves(inner, f"{path}_{key}" if path else str(key))
    elif value is not None:
        yield "window_col" if path == "window" else path, value
