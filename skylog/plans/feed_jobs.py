"""Jobs over the fetched-response table ``feed_docs`` under a base directory.

Each job takes ``(spark, base_dir)``. Jobs that load tables write them into a new
catalog folder under the session's shared folder (``spark.checkpoint.dir``) and return
what they wrote, projected onto the columns a report of that load shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylog.operators.flatten import fit_to_schema
from skylog.plans.history_load import QUARANTINE, bootstrap_all, bootstrap_entity, quarantine_failed, reports_frame, restored_records
from skylog.plans.scheduled_runs import ANALYSES, KPI_TABLE, history_run, latest_run
from skylog.plans.table_upkeep import refresh_tables
from skylog.sources import feeds
from skylog.sources.catalog import TableCatalog, new_run_folder
from skylog.sources.landing import land_responses
from skylog.sources.tables import read_table, spread_over_cores, stream_path, table_path
from skylog.streaming.latest_ingest import align_latest, ingest_latest, stored_columns

RESPONSES = "feed_docs"

# Columns shown after a history load of each entity, with their types.
LAUNCH_LOAD_REPORT = [
    ("id", "string"), ("name", "string"), ("flight_number", "bigint"), ("date_utc", "string"),
    ("static_fire_date_utc", "string"), ("window_col", "bigint"), ("success", "boolean"),
    ("upcoming", "boolean"), ("launchpad", "string"), ("payloads_0", "string"), ("payloads_1", "string"),
    ("payloads_7", "string"), ("cores_0_core", "string"), ("cores_0_flight", "bigint"),
    ("cores_1_flight", "bigint"), ("fairings_reused", "boolean"), ("links_patch_small", "string"),
    ("failures_0_reason", "string"), ("insert_time", "timestamp"),
]
PAYLOAD_LOAD_REPORT = [
    ("id", "string"), ("name", "string"), ("type", "string"), ("reused", "boolean"), ("launch", "string"),
    ("customers_0", "string"), ("norad_ids_0", "bigint"), ("norad_ids_1", "bigint"), ("mass_kg", "double"),
    ("mass_lbs", "double"), ("orbit", "string"), ("periapsis_km", "double"), ("capsule_serial", "string"),
    ("capsule_mass_returned_kg", "double"), ("insert_time", "timestamp"),
]
LAUNCHPAD_LOAD_REPORT = [
    ("id", "string"), ("name", "string"), ("full_name", "string"), ("locality", "string"), ("region", "string"),
    ("timezone", "string"), ("latitude", "double"), ("longitude", "double"), ("launch_attempts", "bigint"),
    ("launch_successes", "bigint"), ("status", "string"), ("details", "string"), ("rockets_0", "string"),
    ("rockets_1", "string"), ("launches_0", "string"), ("insert_time", "timestamp"),
]
LANDPAD_LOAD_REPORT = [
    ("id", "string"), ("name", "string"), ("full_name", "string"), ("type", "string"), ("locality", "string"),
    ("region", "string"), ("latitude", "double"), ("longitude", "double"), ("landing_attempts", "bigint"),
    ("landing_successes", "bigint"), ("status", "string"), ("details", "string"), ("insert_time", "timestamp"),
]


# The keys of a launch record that restored records show, with their types.
LAUNCH_RECORD = """
    id string, name string, flight_number bigint, date_utc string, window bigint, success boolean, launchpad string,
    payloads array<string>,
    cores array<struct<core: string, flight: bigint, gridfins: boolean, legs: boolean, reused: boolean,
        landing_attempt: boolean, landing_success: boolean, landing_type: string, landpad: string>>,
    failures array<struct<time: bigint, altitude: bigint, reason: string>>,
    fairings struct<reused: boolean, recovery_attempt: boolean, recovered: boolean, ships: array<string>>,
    links struct<patch: struct<small: string, large: string>, webcast: string, flickr: struct<original: array<string>>>
"""


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_over_cores(read_table(spark, base_dir, RESPONSES))


def _new_catalog(spark: SparkSession) -> TableCatalog:
    return TableCatalog(spark, new_run_folder(spark, "skylog-catalog"))


# -- responses and records ---------------------------------------------------------------


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.json_records(_docs(spark, base_dir))


def feed_fetch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.fetch_summary(_docs(spark, base_dir))


def failed_fetch_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the failed responses of every feed to a quarantine table and return it."""
    catalog = _new_catalog(spark)
    docs = _docs(spark, base_dir)
    quarantine_failed(catalog, docs)
    return catalog.read(QUARANTINE)


def flatten_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.flatten_leaves(_docs(spark, base_dir))


def flatten_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.flatten_arrays(_docs(spark, base_dir))


def rename_reserved_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.rename_reserved_keys(_docs(spark, base_dir))


def infer_feed_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.infer_feed_schema(_docs(spark, base_dir))


def align_latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-launch records fitted to the stored launch table's columns."""
    target = stored_columns(read_table(spark, base_dir, "launch_rows"))
    return align_latest(_docs(spark, base_dir), target)


# -- history loads -----------------------------------------------------------------------


def _bootstrap_one(spark: SparkSession, base_dir: str, entity: str, report) -> DataFrame:
    catalog = _new_catalog(spark)
    bootstrap_entity(catalog, _docs(spark, base_dir), entity)
    return fit_to_schema(catalog.read(entity), report)


def bootstrap_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bootstrap_one(spark, base_dir, "launches", LAUNCH_LOAD_REPORT)


def bootstrap_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bootstrap_one(spark, base_dir, "payloads", PAYLOAD_LOAD_REPORT)


def bootstrap_launchpads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bootstrap_one(spark, base_dir, "launchpads", LAUNCHPAD_LOAD_REPORT)


def bootstrap_landpads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bootstrap_one(spark, base_dir, "landpads", LANDPAD_LOAD_REPORT)


def bootstrap_all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """History load of all four entities into a new catalog, with what each load wrote."""
    catalog = _new_catalog(spark)
    return reports_frame(spark, bootstrap_all(catalog, _docs(spark, base_dir)))


def scheduled_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """History-mode run on a new catalog: bootstrap, then the yearly success rate."""
    return history_run(_new_catalog(spark), _docs(spark, base_dir))


def restore_nested_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch records rebuilt from a newly loaded launches table and the schema stored with it."""
    catalog = _new_catalog(spark)
    bootstrap_entity(catalog, _docs(spark, base_dir), "launches")
    return restored_records(catalog, "launches", LAUNCH_RECORD)


# -- incremental loads --------------------------------------------------------------------


def _growing_catalog(spark: SparkSession, base_dir: str) -> TableCatalog:
    """A new catalog in which the stored tables can grow; the stored files stay as they are."""
    names = {"launches": "launch_rows", "payloads": "payload_rows", "launchpads": "launchpad_rows", "landpads": "landpad_rows"}
    stored = {t: table_path(base_dir, s) for t, s in names.items()}
    return TableCatalog(spark, new_run_folder(spark, "skylog-catalog"), stored)


def _landed(base_dir: str) -> str:
    return stream_path(table_path(base_dir, RESPONSES))


def _landed_in_order(spark: SparkSession, base_dir: str) -> str:
    """The latest-launch responses landed in doc_id order, as snapshots need them."""
    folder = new_run_folder(spark, "skylog-landing")
    land_responses(read_table(spark, base_dir, RESPONSES).where(F.col("feed") == feeds.LATEST_LAUNCH_FEED), folder)
    return folder


def landed_response_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The responses as landed for a stream: files in doc_id order, with each one's number."""
    return land_responses(read_table(spark, base_dir, RESPONSES), new_run_folder(spark, "skylog-landing"))


def incremental_launch_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the latest-launch responses into the stored launch table; returns the grown
    table."""
    catalog = _growing_catalog(spark, base_dir)
    ingest_latest(spark, _landed(base_dir), catalog, new_run_folder(spark, "skylog-stream"), "launches")
    return catalog.read("launches")


def scheduled_latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-mode run on the stored tables: ingest, KPI snapshots, then the yearly success
    rate."""
    return latest_run(_growing_catalog(spark, base_dir), _landed_in_order(spark, base_dir), new_run_folder(spark, "skylog-stream"))


def kpi_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI snapshots that a latest-mode run on the stored tables appends: one per
    latest-launch response, named by its ``doc_id``."""
    catalog = _growing_catalog(spark, base_dir)
    latest_run(catalog, _landed_in_order(spark, base_dir), new_run_folder(spark, "skylog-stream"))
    return catalog.read(KPI_TABLE)


def full_cycle_site_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site utilization after a history run on a new catalog and after a latest run on the
    tables it wrote."""
    catalog, analysis = _new_catalog(spark), ANALYSES["site_utilization"]
    history = history_run(catalog, _docs(spark, base_dir), analysis)
    latest = latest_run(catalog, _landed_in_order(spark, base_dir), new_run_folder(spark, "skylog-stream"), analysis)
    runs = [df.select(F.lit(mode).alias("run_mode"), "*") for mode, df in (("history", history), ("latest", latest))]
    return runs[0].unionByName(runs[1])


def refresh_stored_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append to the four stored tables what the responses hold that is new or has changed."""
    return refresh_tables(_growing_catalog(spark, base_dir), _docs(spark, base_dir))


def flatten_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch records as typed structs widened to one column per nested leaf."""
    return feeds.launch_structs(_docs(spark, base_dir))
