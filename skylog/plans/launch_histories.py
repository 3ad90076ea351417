"""Histories read out of the repeatedly polled launch table: what changed and who flew again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylog.functions.times import parse_utc_text
from skylog.operators.ranking import with_previous
from skylog.operators.slots import join_slot
from skylog.sources.catalog import written_once

STATE = ["date_utc", "success", "upcoming"]


def newest_rows(launches: DataFrame) -> DataFrame:
    """Each launch id once, by its newest row: the greatest insert_time, then the greatest
    values of the other columns in table order up to cores_0_landpad, NULL smallest.

    A grouped maximum with map-side partial aggregation, so an id that holds a large share of
    the rows sends one row per task.
    """
    columns = launches.columns
    compared = columns[columns.index("name") : columns.index("cores_0_landpad") + 1]
    newest = launches.groupBy("id").agg(F.max(F.struct("insert_time", *compared)).alias("newest"))
    return newest.select("id", "newest.*")


def core_turnaround(launches: DataFrame) -> DataFrame:
    """For every flown launch, its first core's previous launch and the hours between them."""
    flown = newest_rows(launches).where(
        F.col("cores_0_core").isNotNull() & F.col("date_utc").isNotNull() & ~F.coalesce("upcoming", F.lit(False))
    )
    flown = flown.select("id", F.col("cores_0_core").alias("core"), parse_utc_text("date_utc").alias("launch_time"))
    by_core = Window.partitionBy("core").orderBy("launch_time", "id")
    hours = (F.unix_micros("launch_time") - F.unix_micros(F.lag("launch_time").over(by_core))) / F.lit(3.6e9)
    return flown.select(
        "*",
        F.row_number().over(by_core).cast("bigint").alias("flight_no"),
        F.lag("id").over(by_core).alias("previous_id"),
        hours.alias("turnaround_hours"),
    )


def launch_state_history(launches: DataFrame) -> DataFrame:
    """Per launch, each period in which date, outcome and upcoming flag stayed the same.

    Rows of one load with the same state collapse before the ordering, and only rows that
    changed something are numbered: a launch that is polled all the time still has few.
    """
    polled = launches.groupBy("id", "insert_time", *STATE).agg(F.count("*").alias("n"))
    polled = written_once(polled, "polled-states")
    looked = with_previous(polled, "id", "insert_time", STATE, STATE, weight="n")
    begins = looked.where(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.struct(*STATE)))
    in_order = Window.partitionBy("id").orderBy("earlier")
    return begins.select(
        "id",
        F.row_number().over(in_order).cast("bigint").alias("state_no"),
        *STATE,
        F.col("insert_time").alias("valid_from"),
        F.lead("insert_time").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("earlier").over(in_order), "total") - F.col("earlier")).alias("row_count"),
    )


def _newest_value(table: DataFrame, column: str) -> DataFrame:
    """Per id, ``column`` of the row with the greatest insert_time, the largest among equals."""
    newest = F.max(F.struct("insert_time", column))
    return table.groupBy("id").agg(newest[column].alias(column))


def launch_manifest(launches: DataFrame, payloads: DataFrame, launchpads: DataFrame, landpads: DataFrame) -> DataFrame:
    """Every launch once, in its newest stored state, with the names of its site and landing
    pad and the total mass of its payloads, unknown masses counting 0."""
    newest = newest_rows(launches)
    slots = F.array(*[c for c in launches.columns if c.startswith("payloads_")])
    carried = newest.select("id", F.explode(F.filter(slots, lambda p: p.isNotNull())).alias("payload"))
    carried = join_slot(carried, _newest_value(payloads, "mass_kg"), "payload", {"mass": "mass_kg"})
    loads = carried.groupBy(F.col("id").alias("_id")).agg(
        F.count("*").alias("n"), F.sum("mass").alias("mass"), F.count("mass").alias("known")
    )
    named = join_slot(newest, _newest_value(launchpads, "full_name"), "launchpad", {"site_name": "full_name"})
    named = join_slot(named, _newest_value(landpads, "full_name"), "cores_0_landpad", {"landpad_name": "full_name"})
    return named.join(loads, F.col("id") == F.col("_id"), "left").select(
        "id",
        named["name"],
        parse_utc_text("date_utc").alias("launch_time"),
        "success",
        "site_name",
        "landpad_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("payload_count"),
        F.coalesce("mass", F.lit(0.0)).cast("double").alias("total_mass_kg"),
        F.coalesce(F.col("n") - F.col("known"), F.lit(0)).cast("bigint").alias("unknown_masses"),
    )


def launch_window_conflicts(launches: DataFrame) -> DataFrame:
    """Launches whose launch windows overlap at the same launchpad, and with how many others.

    A window overlaps all windows that start by its end but those that ended before its start,
    so two running counts per launchpad answer it without comparing pairs. They are taken day by
    day, as a launchpad may have most of the launches.
    """
    dated = newest_rows(launches).where("launchpad IS NOT NULL AND date_utc IS NOT NULL AND date_precision = 'hour'")
    start = F.unix_micros(parse_utc_text("date_utc"))
    length = F.greatest(F.coalesce("window_col", F.lit(0)), F.lit(0)) * F.lit(1_000_000)
    windows = written_once(dated.select("id", "launchpad", start.alias("start"), (start + length).alias("end")), "launch-windows")
    # At one instant, windows start before others end: both ends belong to a window.
    edges = windows.select("id", "launchpad", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(0).alias("ends")), F.struct(F.col("end").alias("at"), F.lit(1).alias("ends"))
    )))
    edges = edges.withColumn("day", F.call_function("div", "at", F.lit(86_400_000_000)))
    counts = [F.sum(1 - F.col("ends")), F.sum("ends")]
    days = edges.groupBy("launchpad", "day").agg(counts[0].alias("started"), counts[1].alias("ended"))
    before = Window.partitionBy("launchpad").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("launchpad", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("started", "ended")])
    so_far = Window.partitionBy("launchpad", "day").orderBy("at", "ends").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = edges.select("id", "launchpad", "day", "ends", counts[0].over(so_far).alias("s"), counts[1].over(so_far).alias("e"))
    # Of each window: what had started by its end, less what had ended before its start.
    met = F.when(F.col("ends") == 1, F.col("started") + F.col("s")).otherwise(-F.col("ended") - F.col("e"))
    conflicts = counted.join(days, ["launchpad", "day"]).groupBy("id").agg((F.sum(met) - 1).alias("conflicts")).where("conflicts > 0")
    return windows.join(conflicts, "id").select(
        "id", "launchpad", F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"), "conflicts"
    )


def rideshare_partners(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every pair of customers with launches in common, how many, and the latest one's time.

    Pairs are formed within a launch, which has two customers per payload slot at most.
    """
    newest = newest_rows(launches)
    slots = F.array(*[c for c in launches.columns if c.startswith("payloads_")])
    carried = newest.select("id", "date_utc", F.explode(F.array_distinct(F.filter(slots, lambda p: p.isNotNull()))).alias("payload"))
    customers = ["customers_0", "customers_1"]
    booked = payloads.groupBy("id").agg(F.max(F.struct("insert_time", *customers)).alias("newest")).select("id", "newest.*")
    carried = join_slot(carried, booked, "payload", {c: c for c in customers})
    named = carried.select("id", "date_utc", F.explode(F.array(*customers)).alias("customer")).where("customer IS NOT NULL")
    aboard = named.groupBy("id", "date_utc").agg(F.sort_array(F.collect_set("customer")).alias("aboard"))

    def with_later(a, i):
        return F.transform(F.slice("aboard", i + 2, F.size("aboard")), lambda b: F.struct(a.alias("customer_a"), b.alias("customer_b")))

    pairs = aboard.select("date_utc", F.inline(F.flatten(F.transform("aboard", with_later))))
    shared = pairs.groupBy("customer_a", "customer_b").agg(F.count("*").alias("shared_launches"), F.max("date_utc").alias("last"))
    return shared.select("customer_a", "customer_b", "shared_launches", parse_utc_text("last").alias("last_shared"))
