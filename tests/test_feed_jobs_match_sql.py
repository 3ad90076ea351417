"""Feed jobs against their reference SQL run by DuckDB (JSON functions) on the same tables."""

import os

import pytest

from compare import assert_same_rows, duck_connection
from testdata import data_dir
from skylog.plans import feed_jobs

NAMES = [
    "json_records",
    "feed_fetch_summary",
    "failed_fetch_quarantine",
    "rename_reserved_keys",
    "flatten_arrays",
    "align_latest_records",
    "scheduled_history_run",
]
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tmp_path, name, folder):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    base = data_dir(folder)
    with open(os.path.join(os.path.dirname(feed_jobs.__file__), f"{name}.sql")) as f:
        want = duck_connection(base).sql(f.read()).fetchall()
    assert_same_rows(getattr(feed_jobs, name)(spark, base).collect(), want)
