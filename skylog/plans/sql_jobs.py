"""Analyses and writes given as Spark SQL text.

Statements name their tables through parameters, ``IDENTIFIER(:launches_table)`` and
``IDENTIFIER(:payloads_table)``, bound at run time to configured names; values are bound
the same way (``:name``), never pasted into the text. DataFrames passed as tables are
registered as temporary views under their configured names first, so the same text
runs over stored tables, catalog tables or any derived DataFrame, and Catalyst plans it
like any other query.

A write statement (``INSERT INTO IDENTIFIER(:target) SELECT ...``) appends its selected
rows to a catalog table as one new load: the statement inserts into a short-lived
external table over that load's folder, created with the target's columns, so the rows
land by the target's schema and nothing else in the table is touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skylog.functions.times import UTC_TEXT_FORMAT, UTC_TEXT_PATTERN
from skylog.sources.catalog import TableCatalog, new_run_folder
from skylog.sources.tables import read_table

# Configured names the table placeholders are bound to.
DEFAULT_TABLE_NAMES = {"launches_table": "launch_rows", "payloads_table": "payload_rows"}

_YEAR_OF_DATE_UTC = f"""
    CASE WHEN date_utc IS NULL THEN NULL
         WHEN date_utc RLIKE '{UTC_TEXT_PATTERN.replace("\\", "\\\\")}'
              AND try_to_timestamp(date_utc, "{UTC_TEXT_FORMAT}") IS NOT NULL
         THEN CAST(substring(date_utc, 1, 4) AS BIGINT)
         ELSE raise_error(concat('invalid UTC time text: ', date_utc)) END"""

# Launch performance over time: rows, successful rows and whole-percent success rate
# per UTC launch year, oldest first, NULL year last.
YEARLY_SUCCESS_RATE_SQL = f"""
WITH typed AS (
  SELECT {_YEAR_OF_DATE_UTC} AS launch_year, success
  FROM IDENTIFIER(:launches_table)
)
SELECT count(*) AS total_launches,
       CAST(count_if(success IS TRUE) AS BIGINT) AS successful_launches,
       CAST(count_if(success IS TRUE) * 100 DIV count(*) AS BIGINT) AS launches_success_rate,
       launch_year
FROM typed
GROUP BY launch_year
ORDER BY launch_year ASC NULLS LAST
"""

# Site utilization: launch rows and mean mass of the first two payloads (unknown masses
# counting zero) per launchpad.
SITE_UTILIZATION_SQL = """
SELECT l.launchpad,
       count(l.id) AS total_launches,
       avg(coalesce(p0.mass_kg, 0D) + coalesce(p1.mass_kg, 0D)) AS average_payload
FROM IDENTIFIER(:launches_table) l
LEFT JOIN IDENTIFIER(:payloads_table) p0 ON l.payloads_0 = p0.id
LEFT JOIN IDENTIFIER(:payloads_table) p1 ON l.payloads_1 = p1.id
GROUP BY l.launchpad
"""

# Appends one row per launch year with a bound run label: the yearly success rate as a
# history table that grows by one load per run.
APPEND_YEARLY_SUCCESS_SQL = f"""
INSERT INTO IDENTIFIER(:target)
SELECT :run_label AS run_label,
       launch_year,
       count(*) AS total_launches,
       CAST(count_if(success IS TRUE) AS BIGINT) AS successful_launches
FROM (SELECT {_YEAR_OF_DATE_UTC} AS launch_year, success FROM IDENTIFIER(:launches_table))
GROUP BY launch_year
"""
YEARLY_SUCCESS_HISTORY_COLUMNS = "run_label STRING, launch_year BIGINT, total_launches BIGINT, successful_launches BIGINT"


def _register(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame] | None = None,
    names: Mapping[str, str] | None = None,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL text with its table parameters bound to ``names`` (placeholder → table
    name) and its value parameters to ``values``. ``tables`` maps table names to
    DataFrames to register as temporary views first."""
    _register(spark, tables or {})
    args = {**(names or {}), **(values or {})}
    return spark.sql(text, args=args)


def sql_analysis(text: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """SQL text over the launch and payload tables as a function of them, for scheduled runs."""

    def run(launches: DataFrame, payloads: DataFrame) -> DataFrame:
        tables = dict(zip(DEFAULT_TABLE_NAMES.values(), (launches, payloads), strict=True))
        return run_sql(launches.sparkSession, text, tables, DEFAULT_TABLE_NAMES)

    return run


def execute_append(
    spark: SparkSession,
    catalog: TableCatalog,
    target: str,
    columns_ddl: str,
    statement: str,
    tables: Mapping[str, DataFrame] | None = None,
    names: Mapping[str, str] | None = None,
    values: Mapping[str, Any] | None = None,
) -> str:
    """Run ``INSERT INTO IDENTIFIER(:target) ...`` so that its rows become one new load
    of the catalog table ``target`` with columns ``columns_ddl``; returns the load path."""
    load = catalog.load_path(target, catalog.load_name("sql"))
    staging = f"skylog_append_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {staging} ({columns_ddl}) USING parquet LOCATION '{load}'")
    try:
        run_sql(spark, statement, tables, {**(names or {}), "target": staging}, values).collect()
    finally:
        # The table is external: dropping it keeps the written load.
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return load


# -- jobs over a base directory ------------------------------------------------------------


def _stored_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        DEFAULT_TABLE_NAMES["launches_table"]: read_table(spark, base_dir, "launch_rows"),
        DEFAULT_TABLE_NAMES["payloads_table"]: read_table(spark, base_dir, "payload_rows"),
    }


def run_analysis_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly success rate, run from its SQL text over the stored tables."""
    return run_sql(spark, YEARLY_SUCCESS_RATE_SQL, _stored_tables(spark, base_dir), DEFAULT_TABLE_NAMES)


def sql_insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the yearly success counts of the stored launch table, labelled with a
    bound run label, to a history table of a new catalog twice (two runs), and return
    the table."""
    catalog = TableCatalog(spark, new_run_folder(spark, "skylog-sql"))
    tables = _stored_tables(spark, base_dir)
    for label in ("run-1", "run-2"):
        execute_append(
            spark,
            catalog,
            "yearly_success_history",
            YEARLY_SUCCESS_HISTORY_COLUMNS,
            APPEND_YEARLY_SUCCESS_SQL,
            tables,
            DEFAULT_TABLE_NAMES,
            {"run_label": label},
        )
    return catalog.read("yearly_success_history")
