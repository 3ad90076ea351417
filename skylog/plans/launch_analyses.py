"""Analyses over the stored launch and payload tables.

Every function takes DataFrames (the launch table, and where needed the payload or pad
tables) and returns a lazy DataFrame, so it runs on any tables of the same shape.

Semantics follow the stored data as it is:

* the launch table is a bag: repeated polls and retried chunks stay in and count each time;
* a launch row finds its payloads by position (``payloads_0``, ``payloads_1``); a NULL or
  unknown id keeps the row with a NULL mass, and a payload id stored k times repeats the
  row k times, two slots multiplying;
* event times are UTC texts, parsed strictly (bad text fails the job).

Scale: the launch table holds heavy repeats (one launch can hold a large share of all
rows). Aggregating analyses never materialise the multiplying join. They collapse
identical projected launch rows into one row with a ``copies`` count (map-side partial
aggregation absorbs the hot launch), join per-payload-id statistics (an N:1 join on a
pre-aggregated dimension), and weight each collapsed row by its copies and match counts.
Row-returning analyses expand copies only where they must return every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylog.functions.times import (
    count_true,
    fractional_hours_between,
    is_true,
    utc_year,
    whole_hours_between,
    whole_percent,
)
from skylog.operators.slots import (
    COPIES,
    collapse_copies,
    ensure_slots,
    expand_copies,
    join_slot,
    join_stats,
    merged_match_stats,
    payload_match_stats,
    two_slot_mass,
)
from skylog.operators.ranking import dense_rank_desc, running_sums, top_k_distinct_values
from skylog.sources.catalog import written_once

# ----------------------------------------------------------------------------------------
# Success rates
# ----------------------------------------------------------------------------------------


def _success_rate(launches: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows, successful rows and whole-percent success rate per group of ``keys``."""
    grouped = launches.select(*[c.alias(k) for k, c in keys.items()], "success").groupBy(*keys)
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total_launches"),
        count_true("success").alias("successful_launches"),
    )
    return agg.withColumn(
        "launches_success_rate", whole_percent(F.col("successful_launches"), F.col("total_launches"))
    )


def success_rate_by_year(launches: DataFrame) -> DataFrame:
    """Launches, successes and whole-percent success rate per UTC launch year, oldest first
    (the NULL year last). An unknown outcome counts in the denominator."""
    out = _success_rate(launches, {"launch_year": utc_year("date_utc")})
    return out.select(
        "total_launches", "successful_launches", "launches_success_rate", "launch_year"
    ).orderBy(F.asc_nulls_last("launch_year"))


def success_rate_by_site_year(launches: DataFrame) -> DataFrame:
    """Rows, successes and whole-percent success rate per launchpad and launch year."""
    out = _success_rate(launches, {"launchpad": F.col("launchpad"), "launch_year": utc_year("date_utc")})
    return out.select(
        "launchpad", "launch_year", "total_launches", "successful_launches", "launches_success_rate"
    )


def success_rate_by_rocket(launches: DataFrame) -> DataFrame:
    """Rows, successes and whole-percent success rate per rocket."""
    out = _success_rate(launches, {"rocket": F.col("rocket")})
    return out.select("rocket", "total_launches", "successful_launches", "launches_success_rate")


def landing_success_by_landpad(launches: DataFrame, landpads: DataFrame) -> DataFrame:
    """Attempted landings, successes and whole-percent rate per landing pad of the first
    core, named from the landpad table (which is small and keyed by a unique id)."""
    rows = launches.where(F.col("cores_0_landpad").isNotNull())
    agg = rows.groupBy("cores_0_landpad").agg(
        F.count(F.lit(1)).alias("landings"),
        count_true("cores_0_landing_success").alias("successes"),
    )
    names = landpads.select(F.col("id").alias("_pad"), "full_name")
    joined = agg.join(names, agg["cores_0_landpad"] == names["_pad"], "left")
    return joined.select(
        "cores_0_landpad",
        "full_name",
        "landings",
        "successes",
        whole_percent(F.col("successes"), F.col("landings")).alias("success_rate"),
    )


# ----------------------------------------------------------------------------------------
# Times
# ----------------------------------------------------------------------------------------


def typed_launch_times(launches: DataFrame) -> DataFrame:
    """Launch and static-fire texts parsed strictly into UTC timestamps, and the launch year."""
    from skylog.functions.times import parse_utc_text

    return launches.select(
        "id",
        parse_utc_text("date_utc").alias("launch_time"),
        parse_utc_text("static_fire_date_utc").alias("static_fire_time"),
        utc_year("date_utc").alias("launch_year"),
    )


def launch_delay_hours(launches: DataFrame) -> DataFrame:
    """Per launch row, static fire to launch in truncated whole hours and fractional hours."""
    return launches.select(
        "id",
        whole_hours_between("static_fire_date_utc", "date_utc").alias("whole_hours"),
        fractional_hours_between("static_fire_date_utc", "date_utc").alias("fractional_hours"),
    )


def _delay_by(launches: DataFrame, key: str, key_col: Column) -> DataFrame:
    rows = launches.select(
        key_col.alias(key), whole_hours_between("static_fire_date_utc", "date_utc").alias("_h")
    )
    return rows.groupBy(key).agg(
        F.avg("_h").alias("average_delay_hours"), F.max("_h").alias("max_delay_hours")
    )


def delay_by_year(launches: DataFrame) -> DataFrame:
    """Mean and maximum whole hours from static fire to launch per launch year, newest
    first (NULL year last). Hours are truncated before averaging."""
    out = _delay_by(launches, "launch_year", utc_year("date_utc"))
    return out.select("average_delay_hours", "max_delay_hours", "launch_year").orderBy(
        F.desc_nulls_last("launch_year")
    )


def delay_by_site(launches: DataFrame) -> DataFrame:
    """Mean and maximum whole hours from static fire to launch per launchpad."""
    out = _delay_by(launches, "launchpad", F.col("launchpad"))
    return out.select("launchpad", "average_delay_hours", "max_delay_hours")


# ----------------------------------------------------------------------------------------
# Repeats
# ----------------------------------------------------------------------------------------


def distinct_launches_by_year(launches: DataFrame) -> DataFrame:
    """Per launch year, stored rows against distinct launch ids.

    Two-level aggregation: (year, id) first, so that a hot id is counted map-side and the
    distinct count is a plain count over the much smaller per-id rows."""
    per_id = launches.groupBy(utc_year("date_utc").alias("launch_year"), "id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_id.groupBy("launch_year").agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count("id").alias("distinct_launches")
    )


def repeated_launch_ids(launches: DataFrame) -> DataFrame:
    """Launch ids stored more than once, with rows, distinct loads, exact copies and the
    first and last load time."""
    # Exact copies share id, load time and a hash of all values, so no long text is shuffled.
    # The hash skips NULLs; the flags tell where they are.
    nulls = F.array(*[F.col(c).isNull() for c in launches.columns])
    row = F.xxhash64(nulls, *launches.columns).alias("_row")
    distinct_rows = launches.groupBy("id", "insert_time", row).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count_distinct("insert_time").alias("distinct_loads"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_copies"),
        F.min("insert_time").alias("first_insert_time"),
        F.max("insert_time").alias("last_insert_time"),
    )
    return per_id.where(F.col("row_count") > 1).select(
        "id", "row_count", "distinct_loads", "exact_copies", "first_insert_time", "last_insert_time"
    )


# ----------------------------------------------------------------------------------------
# Payload slots
# ----------------------------------------------------------------------------------------


def launch_slot0_lookup(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each launch row with its first payload's name and mass (left lookup; unknown or NULL
    ids keep the row with NULLs, repeated payload ids repeat it)."""
    collapsed = collapse_copies(launches, ["id", "payloads_0"])
    joined = join_slot(collapsed, payloads, "payloads_0", {"payload_name": "name", "mass_kg": "mass_kg"})
    return expand_copies(joined.select("id", "payloads_0", "payload_name", "mass_kg", COPIES))


def launch_two_slot_mass(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per launch row and slot match, the masses of the first two payloads and their sum
    (NULL counting 0)."""
    rows = two_slot_mass(launches, payloads, keep=["id", "name", "launchpad"])
    return expand_copies(rows.select("id", "name", "launchpad", "mass_0", "mass_1", "total_mass_kg", COPIES))


def top_by_total_mass(launches: DataFrame, payloads: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` launch rows with the greatest two-slot mass, ties broken by id."""
    rows = two_slot_mass(launches, payloads, keep=["id", "name"])
    order = [F.desc("total_mass_kg"), F.asc("id")]
    # The k best collapsed rows always contain the k best rows once their copies expand.
    best = rows.orderBy(*order).limit(k)
    return expand_copies(best.select("id", "name", "total_mass_kg", COPIES)).orderBy(*order).limit(k)


def top_by_total_mass_ties(launches: DataFrame, payloads: DataFrame, k: int = 5) -> DataFrame:
    """Every launch row whose two-slot mass is one of the ``k`` largest distinct totals,
    ordered by total descending, then id."""
    rows = two_slot_mass(launches, payloads, keep=["id", "name"]).withColumnRenamed(
        "total_mass_kg", "total_mass"
    )
    rows = written_once(rows, "two-slot-mass")
    cut = top_k_distinct_values(rows, "total_mass", k)
    kept = rows.join(F.broadcast(cut), "total_mass", "left_semi")
    return expand_copies(kept.select("id", "name", "total_mass", COPIES)).orderBy(
        F.desc("total_mass"), F.asc("id")
    )


def mass_rank_all(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every launch row (and slot match) with its dense rank by two-slot mass, 1 for the
    largest; equal totals share a rank and ranks have no gaps."""
    rows = written_once(two_slot_mass(launches, payloads, keep=["id", "name"]), "two-slot-mass")
    ranked = dense_rank_desc(rows, "total_mass_kg", "mass_rank")
    return expand_copies(ranked.select("id", "name", "total_mass_kg", "mass_rank", COPIES))


def _weighted_two_slot(launches: DataFrame, payloads: DataFrame, keys: list[str]) -> DataFrame:
    """Collapsed launch rows with, per row, how many joined rows it stands for (``_rows``)
    and the sum of their two-slot masses (``_mass``), without materialising the join."""
    launches = ensure_slots(launches, 2)
    collapsed = collapse_copies(launches, [*keys, "payloads_0", "payloads_1"])
    # Both slots take the same columns, so that they share one computation of the statistics.
    stats = payload_match_stats(payloads).select("_pid", "_length", "matches", "msum")
    j = join_stats(collapsed, stats, "payloads_0", "0")
    j = join_stats(j, stats, "payloads_1", "1")
    k0 = F.coalesce(F.col("matches0"), F.lit(1))
    k1 = F.coalesce(F.col("matches1"), F.lit(1))
    s0 = F.coalesce(F.col("msum0"), F.lit(0.0))
    s1 = F.coalesce(F.col("msum1"), F.lit(0.0))
    return j.select(
        *keys,
        (F.col(COPIES) * k0 * k1).alias("_rows"),
        (F.col(COPIES) * (s0 * k1 + s1 * k0)).alias("_mass"),
    )


def site_utilization(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Launch rows and mean two-slot mass (unknown masses counting 0) per launchpad."""
    w = _weighted_two_slot(launches, payloads, ["launchpad"])
    agg = w.groupBy("launchpad").agg(F.sum("_rows").alias("_n"), F.sum("_mass").alias("_m"))
    return agg.select(
        "launchpad",
        F.col("_n").cast("bigint").alias("total_launches"),
        (F.col("_m") / F.col("_n")).cast("double").alias("average_payload"),
    )


def site_utilization_named(launches: DataFrame, payloads: DataFrame, launchpads: DataFrame) -> DataFrame:
    """Site utilization with each launchpad's full name from the launchpad table."""
    util = site_utilization(launches, payloads)
    names = launchpads.select(F.col("id").alias("_pad"), "full_name")
    joined = util.join(names, util["launchpad"] == names["_pad"], "left")
    return joined.select("launchpad", "full_name", "total_launches", "average_payload")


# ----------------------------------------------------------------------------------------
# KPI summary
# ----------------------------------------------------------------------------------------

KPI_DELAY_COLUMN = "average_delay_between_scheduled_and_actual_launch_times_hours"


def kpi_partial_sums(launches: DataFrame, keys: Mapping[str, Column] | None = None) -> DataFrame:
    """Launch rows merged per launch and first payload (and ``keys``), with all that the KPI
    measures take from them. Sums of different loads add up to those of the whole table."""
    keys = keys or {}
    rows = ensure_slots(launches, 1).select(
        *[c.alias(k) for k, c in keys.items()],
        "id",
        "payloads_0",
        is_true("success").cast("bigint").alias("_ok"),
        fractional_hours_between("static_fire_date_utc", "date_utc").alias("_delay"),
    )
    return rows.groupBy(*keys, "id", "payloads_0").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_ok").alias("n_ok"),
        F.sum("_delay").alias("delay_sum"),
        F.count("_delay").alias("n_delays"),
    )


def _with_payloads(sums: DataFrame, stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Partial sums as they are once each launch row has met its first payload's rows, which
    repeat it. ``stats`` are the payload table's match stats."""
    j = join_stats(sums, stats, "payloads_0", "0")
    matches = F.coalesce(F.col("matches0"), F.lit(1))
    return j.select(
        *keys,
        "id",
        (F.col("n_ok") * matches).alias("_ok_rows"),
        (F.col("n_rows") * F.coalesce(F.col("msum0"), F.lit(0.0))).alias("_mass_sum"),
        (F.col("n_rows") * F.coalesce(F.col("known0"), F.lit(0))).alias("_mass_n"),
        (F.col("delay_sum") * matches).alias("_delay_sum"),
        (F.col("n_delays") * matches).alias("_delay_n"),
    )


def _kpi_parts(launches: DataFrame, payloads: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    return _with_payloads(kpi_partial_sums(launches, keys), payload_match_stats(payloads), list(keys))


def _kpi_measures() -> list[Column]:
    return [
        F.count_distinct("id").alias("total_launches"),
        F.sum("_ok_rows").cast("bigint").alias("successful_launches"),
        (F.sum("_mass_sum") / F.nullif(F.sum("_mass_n"), F.lit(0))).cast("double").alias("average_payload_mass_kg"),
        (F.sum("_delay_sum") / F.nullif(F.sum("_delay_n"), F.lit(0))).cast("double").alias("average_delay_hours"),
    ]


def kpi_summary(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """One KPI row: distinct launches, successful rows, mean slot-0 mass (unknown masses
    skipped), mean fractional delay from static fire to launch, and the time of the query."""
    parts = _kpi_parts(launches, payloads, {})
    out = parts.agg(*_kpi_measures())
    return out.select(
        "total_launches",
        "successful_launches",
        "average_payload_mass_kg",
        F.col("average_delay_hours").alias(KPI_DELAY_COLUMN),
        F.current_timestamp().alias("insert_time"),
    )


# What the KPI measures are made of; each adds up over launch rows.
KPI_SUMS = ["total_launches", "_ok_rows", "_mass_sum", "_mass_n", "_delay_sum", "_delay_n"]


def kpi_totals(stored: DataFrame, payload_parts: DataFrame) -> dict[str, float]:
    """``KPI_SUMS`` of a launch table, from its partial sums (:func:`kpi_partial_sums`) and the
    match stats of the payload table's parts."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in KPI_SUMS[1:]]
    joined = _with_payloads(stored, merged_match_stats(payload_parts))
    return joined.agg(F.count_distinct("id").alias(KPI_SUMS[0]), *sums).first().asDict()


def kpi_additions(records: DataFrame, stored_ids: DataFrame, payload_parts: DataFrame) -> DataFrame:
    """What each of ``records`` adds to ``KPI_SUMS``, by its ``doc_id``.

    A launch counts with its first record unless it is among ``stored_ids``. The ids and the
    payload table's match stats are first cut down to those that the records name, so few
    records need no shuffle of either.
    """
    own = written_once(kpi_partial_sums(records, {"doc_id": F.col("doc_id")}), "kpi-records")
    known = stored_ids.select("id").join(own.select("id"), "id", "left_semi").distinct()
    first_seen = own.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    new = first_seen.join(known, "id", "left_anti").withColumn(KPI_SUMS[0], F.lit(1))
    named = payload_parts.join(own.select(F.col("payloads_0").alias("_pid")), "_pid", "left_semi")
    met = _with_payloads(own, merged_match_stats(named), ["doc_id"]).withColumn(KPI_SUMS[0], F.lit(0))
    parts = met.unionByName(new, allowMissingColumns=True)
    return parts.groupBy("doc_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in KPI_SUMS])


def kpi_snapshots(start: Mapping[str, float], added: DataFrame) -> DataFrame:
    """The KPI summary after each record was added to a launch table, in the order of their
    ``doc_id``: one row per record, with its ``doc_id`` first.

    ``start`` has the table's totals (:func:`kpi_totals`), to which every record adds its own
    part (:func:`kpi_additions`). ``added`` is read more than once.
    """
    running = running_sums(added, "doc_id", KPI_SUMS)
    n, ok, mass, mass_n, delay, delay_n = [F.col(c) + F.lit(start[c]) for c in KPI_SUMS]
    return running.select(
        "doc_id",
        n.cast("bigint").alias("total_launches"),
        ok.cast("bigint").alias("successful_launches"),
        (mass / F.nullif(mass_n, F.lit(0))).cast("double").alias("average_payload_mass_kg"),
        (delay / F.nullif(delay_n, F.lit(0))).cast("double").alias(KPI_DELAY_COLUMN),
        F.current_timestamp().alias("insert_time"),
    )


def kpi_summary_by_year(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """The KPI summary per UTC launch year."""
    parts = _kpi_parts(launches, payloads, {"launch_year": utc_year("date_utc")})
    return parts.groupBy("launch_year").agg(*_kpi_measures())


def kpi_summary_by_site(launches: DataFrame, payloads: DataFrame) -> DataFrame:
    """The KPI summary per launchpad."""
    parts = _kpi_parts(launches, payloads, {"launchpad": F.col("launchpad")})
    return parts.groupBy("launchpad").agg(*_kpi_measures())


# ----------------------------------------------------------------------------------------
# Reconciliation and references
# ----------------------------------------------------------------------------------------


def launchpad_attempts_reconciliation(launchpads: DataFrame, launches: DataFrame) -> DataFrame:
    """Each launchpad's reported attempts and successes next to what the launch table
    stores for it: rows, distinct launches, and distinct launches with a success."""
    per_launch = launches.where(F.col("launchpad").isNotNull()).groupBy("launchpad", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(is_true("success").cast("int")).alias("_ok")
    )
    per_pad = per_launch.groupBy("launchpad").agg(
        F.sum("_n").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).alias("stored_launches"),
        F.sum("_ok").cast("bigint").alias("stored_successes"),
    )
    j = launchpads.join(per_pad, launchpads["id"] == per_pad["launchpad"], "left")
    return j.select(
        launchpads["id"],
        "full_name",
        F.col("launch_attempts").cast("bigint").alias("reported_attempts"),
        F.col("launch_successes").cast("bigint").alias("reported_successes"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("stored_launches", F.lit(0)).cast("bigint").alias("stored_launches"),
        F.coalesce("stored_successes", F.lit(0)).cast("bigint").alias("stored_successes"),
    )


def unresolved_payload_refs(launches: DataFrame, payloads: DataFrame, slots: int = 6) -> DataFrame:
    """Payload references (launch id, slot, payload id) that match no stored payload, with
    the number of launch rows carrying each."""
    launches = ensure_slots(launches, slots)
    refs = launches.select(
        "id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("slot"), F.col(f"payloads_{i}").alias("payload_id"))
                    for i in range(slots)
                ]
            )
        ),
    ).where(F.col("payload_id").isNotNull())
    counted = refs.groupBy("id", "slot", "payload_id").agg(F.count(F.lit(1)).alias("rows"))
    known = payloads.select(F.col("id").alias("_pid")).distinct()
    return counted.join(known, counted["payload_id"] == known["_pid"], "left_anti").select(
        "id", F.col("slot").cast("int").alias("slot"), "payload_id", "rows"
    )


# ----------------------------------------------------------------------------------------
# Payload table
# ----------------------------------------------------------------------------------------


def payload_mass_by_orbit(payloads: DataFrame) -> DataFrame:
    """Per orbit, payload rows, rows with a known mass, and mean and maximum known mass."""
    return payloads.groupBy("orbit").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count("mass_kg").alias("with_mass"),
        F.avg("mass_kg").alias("average_mass_kg"),
        F.max("mass_kg").cast("double").alias("max_mass_kg"),
    )


def payload_mass_by_customer(payloads: DataFrame) -> DataFrame:
    """Per first-listed customer, payload rows and the total and mean known mass."""
    return payloads.groupBy("customers_0").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("mass_kg").cast("double").alias("total_mass_kg"),
        F.avg("mass_kg").alias("average_mass_kg"),
    )


def top_payloads_by_mass_ties(payloads: DataFrame, k: int = 5) -> DataFrame:
    """Every payload row whose known mass is one of the ``k`` largest distinct masses,
    heaviest first, then by id."""
    known = payloads.where(F.col("mass_kg").isNotNull()).select("id", "name", F.col("mass_kg").cast("double"))
    cut = top_k_distinct_values(known, "mass_kg", k)
    return known.join(F.broadcast(cut), "mass_kg", "left_semi").select("id", "name", "mass_kg").orderBy(
        F.desc("mass_kg"), F.asc("id")
    )
