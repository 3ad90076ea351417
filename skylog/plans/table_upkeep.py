"""Keeping stored tables right: appending what is new or changed, and removing retried copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.operators.flatten import RESERVED_RENAMES, fit_records
from skylog.operators.ranking import with_previous
from skylog.plans.history_load import INSERT_TIME
from skylog.sources.catalog import LOAD, TableCatalog, written_once
from skylog.sources.feeds import LATEST_LAUNCH_FEED, response_records

REFRESHES = "refreshes"
FEEDS = {
    "launches": ("launches", LATEST_LAUNCH_FEED),
    "payloads": ("payloads",),
    "launchpads": ("launchpads",),
    "landpads": ("landpads",),
}


def _refreshed(catalog: TableCatalog, docs: DataFrame, entity: str, load: str) -> DataFrame:
    """Append the new and changed records of one entity as ``load``; a report per delivered id."""
    table = catalog.read_with_loads(entity).where(F.col(LOAD) != load).drop(LOAD)
    compared = [c for c in table.columns if c != INSERT_TIME]
    target = [(c, t) for c, t in table.dtypes if c != INSERT_TIME]
    place = ["fetched_at", "doc_id", "pos"]
    records = response_records(docs, FEEDS[entity], keep=["fetched_at"])
    fitted = fit_records(records, target, keep=place, top_renames=RESERVED_RENAMES).where("id IS NOT NULL")
    fitted = written_once(fitted, f"delivered-{entity}")

    ids = fitted.select("id").distinct()
    newest = F.max(F.struct(INSERT_TIME, *compared)).alias("newest")
    stored = table.join(ids, "id", "left_semi").groupBy("id").agg(newest)
    stored = stored.select("id", F.col(f"newest.{INSERT_TIME}").alias("stored_time"), F.struct(*[f"newest.{c}" for c in compared]).alias("stored"))
    looked = with_previous(fitted, "id", "fetched_at", place[1:], compared).join(stored, "id", "left")
    before = F.when(F.col("earlier") == 0, F.col("stored")).otherwise(F.col("previous"))
    changed = ~F.struct(*compared).eqNullSafe(before)
    # Later records of an id get later times, all of them later than what was stored.
    since = F.greatest(F.lit(catalog.spark.sql("SELECT current_timestamp()").first()[0]), "stored_time")
    stamp = F.timestamp_micros(F.unix_micros(since) + F.col("earlier") + 1)
    judged = looked.select(*compared, stamp.alias(INSERT_TIME), changed.alias("changed"), F.col("stored_time").isNotNull().alias("stored_before"))
    judged = written_once(judged, f"judged-{entity}")
    catalog.write_load(judged.where("changed").select(table.columns), entity, load)
    return judged.groupBy("id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("changed").alias("appended"), F.any_value("stored_before").alias("stored_before")
    ).select(F.lit(entity).alias("entity"), "*")


def refresh_tables(catalog: TableCatalog, docs: DataFrame, entities: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Append to each entity's table the delivered records that are new or have changed.

    A record counts as changed if any column but the load time differs from its id's record
    before it; the first is compared with the id's newest stored row. Appended rows are stamped
    so that an id's last record becomes its newest row. Returns, per entity and delivered id,
    how many records came, how many were appended and whether the table had the id before.

    Only responses that landed since the last refresh are read. A refresh that failed halfway
    is repeated under its old name and replaces what it had written.
    """
    done = catalog.read(REFRESHES).agg(F.max("last_doc")).first()[0] if catalog.exists(REFRESHES) else None
    last = docs.agg(F.max("doc_id")).first()[0]
    fresh = docs.where(F.col("doc_id") <= F.lit(last)) if last is not None else docs.limit(0)
    if done is not None:
        fresh = fresh.where(F.col("doc_id") > done)
    load = f"refresh-after-{done}"
    reports = [_refreshed(catalog, fresh, entity, load) for entity in entities]
    if last is not None and (done is None or last > done):
        catalog.write_load(catalog.spark.createDataFrame([(last,)], "last_doc long"), REFRESHES, load)
    return reduce(DataFrame.unionByName, reports)


def repair_retried_loads(catalog: TableCatalog, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write each of ``tables`` to the catalog with one row of those that are equal in every
    column, load time included. Returns each load's rows before and after."""
    reports = []
    for name, table in tables.items():
        catalog.write_load(table.dropDuplicates(), name, "repaired")
        before = table.groupBy(INSERT_TIME).agg(F.count(F.lit(1)).alias("rows_before"), F.lit(0).alias("rows_after"))
        after = catalog.read(name).groupBy(INSERT_TIME).agg(F.lit(0).alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
        sums = [F.sum(c).alias(c) for c in ("rows_before", "rows_after")]
        reports.append(before.unionByName(after).groupBy(INSERT_TIME).agg(*sums).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
