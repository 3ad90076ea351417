"""Analyses run straight from the stored tables under a base directory.

Each job takes ``(spark, base_dir)``, reads the tables it needs (``launch_rows``,
``payload_rows``, ``launchpad_rows``, ``landpad_rows``) and returns the lazy result of the
matching function in :mod:`skylog.plans.launch_analyses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylog.plans import launch_analyses as la
from skylog.plans import launch_histories, table_upkeep
from skylog.sources.catalog import TableCatalog, new_run_folder
from skylog.sources.tables import read_table

LAUNCHES = "launch_rows"
PAYLOADS = "payload_rows"
LAUNCHPADS = "launchpad_rows"
LANDPADS = "landpad_rows"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def success_rate_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.success_rate_by_year(_t(spark, base_dir, LAUNCHES))


def success_rate_by_site_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.success_rate_by_site_year(_t(spark, base_dir, LAUNCHES))


def success_rate_by_rocket(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.success_rate_by_rocket(_t(spark, base_dir, LAUNCHES))


def landing_success_by_landpad(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.landing_success_by_landpad(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, LANDPADS))


def typed_launch_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.typed_launch_times(_t(spark, base_dir, LAUNCHES))


def launch_delay_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.launch_delay_hours(_t(spark, base_dir, LAUNCHES))


def delay_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.delay_by_year(_t(spark, base_dir, LAUNCHES))


def delay_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.delay_by_site(_t(spark, base_dir, LAUNCHES))


def distinct_launches_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.distinct_launches_by_year(_t(spark, base_dir, LAUNCHES))


def repeated_launch_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.repeated_launch_ids(_t(spark, base_dir, LAUNCHES))


def launch_slot0_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.launch_slot0_lookup(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def launch_two_slot_mass(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.launch_two_slot_mass(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def top_by_total_mass(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.top_by_total_mass(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def top_by_total_mass_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.top_by_total_mass_ties(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def mass_rank_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.mass_rank_all(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def site_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.site_utilization(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def site_utilization_named(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.site_utilization_named(
        _t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS), _t(spark, base_dir, LAUNCHPADS)
    )


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.kpi_summary(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def kpi_summary_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.kpi_summary_by_year(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def kpi_summary_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.kpi_summary_by_site(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def launchpad_attempts_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.launchpad_attempts_reconciliation(_t(spark, base_dir, LAUNCHPADS), _t(spark, base_dir, LAUNCHES))


def unresolved_payload_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.unresolved_payload_refs(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def payload_mass_by_orbit(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.payload_mass_by_orbit(_t(spark, base_dir, PAYLOADS))


def payload_mass_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.payload_mass_by_customer(_t(spark, base_dir, PAYLOADS))


def top_payloads_by_mass_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.top_payloads_by_mass_ties(_t(spark, base_dir, PAYLOADS))


def core_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return launch_histories.core_turnaround(_t(spark, base_dir, LAUNCHES))


def launch_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return launch_histories.launch_state_history(_t(spark, base_dir, LAUNCHES))


def launch_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return launch_histories.launch_manifest(*[_t(spark, base_dir, t) for t in (LAUNCHES, PAYLOADS, LAUNCHPADS, LANDPADS)])


def launch_window_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return launch_histories.launch_window_conflicts(_t(spark, base_dir, LAUNCHES))


def rideshare_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    return launch_histories.rideshare_partners(_t(spark, base_dir, LAUNCHES), _t(spark, base_dir, PAYLOADS))


def repair_retried_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four stored tables without retried copies to a new catalog; returns each
    load's rows before and after."""
    catalog = TableCatalog(spark, new_run_folder(spark, "skylog-repaired"))
    tables = {name: _t(spark, base_dir, name) for name in (LAUNCHES, PAYLOADS, LAUNCHPADS, LANDPADS)}
    return table_upkeep.repair_retried_loads(catalog, tables)
