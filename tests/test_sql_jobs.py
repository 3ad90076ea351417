"""SQL-text analyses and writes against the DataFrame analyses over the same tables."""

import pytest

from compare import assert_same_rows
from testdata import data_dir
from skylog.plans import launch_analyses as la
from skylog.plans import sql_jobs
from skylog.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_analysis_sql_matches_dataframe(spark, folder):
    got = sql_jobs.run_analysis_sql(spark, data_dir(folder))
    want = la.success_rate_by_year(read_table(spark, data_dir(folder), "launch_rows"))
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), ordered=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_utilization_sql(spark, folder):
    tables = {
        "launches_x": read_table(spark, data_dir(folder), "launch_rows"),
        "payloads_x": read_table(spark, data_dir(folder), "payload_rows"),
    }
    got = sql_jobs.run_sql(
        spark, sql_jobs.SITE_UTILIZATION_SQL, tables, {"launches_table": "launches_x", "payloads_table": "payloads_x"}
    )
    want = la.site_utilization(tables["launches_x"], tables["payloads_x"])
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sql_insert_select_appends_each_run(spark, folder):
    got = sql_jobs.sql_insert_select(spark, data_dir(folder))
    yearly = la.success_rate_by_year(read_table(spark, data_dir(folder), "launch_rows")).collect()
    want = [
        (label, r["launch_year"], r["total_launches"], r["successful_launches"])
        for label in ("run-1", "run-2")
        for r in yearly
    ]
    assert_same_rows(got.collect(), want)


def test_bad_time_text_fails(spark):
    # Made-up launch rows, one with a malformed time text.
    df = spark.createDataFrame([("a", "2020-01-01T00:00:00.000Z", True), ("b", "01/02/2020", False)], "id string, date_utc string, success boolean")
    with pytest.raises(Exception):
        sql_jobs.run_sql(spark, sql_jobs.YEARLY_SUCCESS_RATE_SQL, {"t": df}, {"launches_table": "t"}).collect()
