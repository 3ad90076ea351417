"""The main analyses on a few made-up launches whose results were worked out by hand."""

import pytest

from compare import assert_same_rows
from skylog.plans import launch_analyses as la

PAYLOADS = [("p1", 1000.0), ("p2", 500.0), ("p3", None), ("p4", 1500.0), ("p5", 250.5), ("p6", 9000.0), ("p7", 100.0)]
LAUNCHES = [
    # 49.5 hours from static fire to launch
    ("a", True, "2020-01-10T12:00:00.000Z", "2020-01-08T10:30:00.000Z", "padA", "p1", "p2", None),
    # as heavy as a; half an hour across a full hour
    ("b", False, "2020-06-01T00:10:00.000Z", "2020-05-31T23:40:00.000Z", "padA", "p4", None, None),
    # unknown mass; the last moment of a year
    ("c", True, "2020-12-31T23:59:59.999Z", None, "padB", "p3", None, None),
    # a third payload, which does not count; static fire after the launch
    ("d", True, "2021-01-01T00:00:00.000Z", "2021-01-01T01:30:00.000Z", "padB", "p2", "p5", "p6"),
    # unknown outcome, no payload
    ("e", None, "2021-03-01T00:00:00.000Z", "2021-02-28T00:00:00.000Z", "padB", None, None, None),
    # a payload that is not stored, no site
    ("f", True, "2022-05-05T05:00:00.000Z", None, None, "p5", "pX", None),
    ("g", False, None, None, "padA", "p7", None, None),
    ("h", True, "2022-07-07T07:00:00.000Z", None, "padC", "p2", None, None),
]
COLUMNS = (
    "id string, success boolean, date_utc string, static_fire_date_utc string, launchpad string, "
    "payloads_0 string, payloads_1 string, payloads_2 string, name string"
)
HEAVIEST = [("a", "A", 1500.0), ("b", "B", 1500.0), ("d", "D", 750.5), ("h", "H", 500.0), ("f", "F", 250.5)]


def _launches(spark, rows):
    return spark.createDataFrame([(*r, r[0].upper()) for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def launches(spark):
    return _launches(spark, LAUNCHES)


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(PAYLOADS, "id string, mass_kg double")


def test_success_rate_by_year(launches):
    want = [(3, 2, 66, 2020), (2, 1, 50, 2021), (2, 2, 100, 2022), (1, 0, 0, None)]
    assert_same_rows(la.success_rate_by_year(launches).collect(), want, ordered=True)


def test_top_by_total_mass(launches, payloads):
    assert_same_rows(la.top_by_total_mass(launches, payloads).collect(), HEAVIEST, ordered=True)


def test_top_by_total_mass_ties(launches, payloads):
    got = la.top_by_total_mass_ties(launches, payloads).collect()
    assert_same_rows(got, [*HEAVIEST, ("g", "G", 100.0)], ordered=True)


def test_delay_by_year(launches):
    got = la.delay_by_year(launches).select("average_delay_hours", "max_delay_hours", "launch_year").collect()
    assert_same_rows(got, [(None, None, 2022), (11.5, 24, 2021), (24.5, 49, 2020), (None, None, None)], ordered=True)


def test_site_utilization(launches, payloads):
    want = [("padA", 3, 3100 / 3), ("padB", 3, 750.5 / 3), ("padC", 1, 500.0), (None, 1, 250.5)]
    assert_same_rows(la.site_utilization(launches, payloads).collect(), want, rel=1e-6)


def test_both_slots_share_one_reading_of_the_payloads(spark, launches, payloads, tmp_path):
    payloads.write.parquet(f"{tmp_path}/payloads")
    stored = spark.read.parquet(f"{tmp_path}/payloads")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = la.site_utilization(launches, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 1
    assert plan.count("ReusedExchange") == 1


def test_kpi_summary(spark, launches, payloads):
    got = la.kpi_summary(launches, payloads).drop("insert_time").collect()
    assert_same_rows(got, [(8, 5, 641.75, 18.125)])
    again = la.kpi_summary(_launches(spark, [*LAUNCHES, LAUNCHES[0]]), payloads).drop("insert_time").collect()
    assert_same_rows(again, [(8, 6, 4850.5 / 7, 24.4)], rel=1e-6)
