"""Payload lookups by position ("slots") and the expansion of collapsed repeats.

A launch row names its payloads by position in the columns ``payloads_0``,
``payloads_1``, ... . Analyses look up the first one or two slots in the payload table
with left equi-joins: a NULL or unknown id keeps the launch row with a NULL mass, and a
payload id stored k times repeats the row k times (slots multiply).

The stored launch table is a bag in which a launch reappears every time it is polled, and
one launch can hold a large share of all rows. Joining those rows one by one would ship
every repeat through two shuffles and pile the hot launch onto a single join task. The
operators here therefore first collapse identical projected rows into one row with a
``copies`` count (map-side partial aggregation absorbs the hot key), join the collapsed
rows, and expand the copies only where a query must return every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def slot_column(i: int, prefix: str = "payloads_") -> str:
    return f"{prefix}{i}"


def ensure_slots(launches: DataFrame, slots: int, prefix: str = "payloads_") -> DataFrame:
    """Add missing slot columns as typed NULLs, so a table whose history never held
    ``slots`` payloads still joins (a missing later slot behaves like a NULL one)."""
    missing = [slot_column(i, prefix) for i in range(slots) if slot_column(i, prefix) not in launches.columns]
    if not missing:
        return launches
    return launches.withColumns({c: F.lit(None).cast("string") for c in missing})


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project onto ``columns`` and merge identical rows into one with a ``copies`` count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, chunk: int = 65536) -> DataFrame:
    """Turn each row with ``copies = n`` back into n identical rows, dropping ``copies``.

    A row is cut into chunks of at most ``chunk`` copies, which are spread over the cluster
    before being expanded, so one heavily repeated row does not expand inside a single task.
    """
    cols = [c for c in df.columns if c != COPIES]
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.call_function("div", F.col(COPIES) - 1, F.lit(chunk)))))
    chunks = chunks.withColumn("_n", F.least(F.lit(chunk), F.col(COPIES) - F.col("_chunk") * F.lit(chunk)))
    # Hashing the row itself gives the same partitions when a task is run again.
    spread = chunks.repartition("_chunk", *cols)
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*cols)


def payload_lookup(payloads: DataFrame, key: str, measures: dict[str, str], suffix: str) -> DataFrame:
    """Two-column (or wider) projection of the payload table renamed for one slot."""
    cols = [F.col(key).alias(f"_pid_{suffix}")] + [F.col(src).alias(dst) for dst, src in measures.items()]
    return payloads.select(*cols)


def _spread(df: DataFrame, slot: str) -> Column:
    """A second join key next to a slot's id: its length, or for NULL slots, which match
    nothing, a negative number that spreads them over the join's tasks."""
    return F.coalesce(F.length(slot), -1 - F.pmod(F.xxhash64(*df.columns), F.lit(100_000)).cast("int"))


def join_slot(launches: DataFrame, payloads: DataFrame, slot: str, measures: dict[str, str], key: str = "id") -> DataFrame:
    """Left-join one slot column to the payload table, adding ``measures`` (new name ->
    payload column). Unmatched and NULL slots keep the row with NULL measures."""
    dim = payload_lookup(payloads, key, measures, slot)
    return launches.join(
        dim,
        (launches[slot] == dim[f"_pid_{slot}"]) & (_spread(launches, slot) == F.length(dim[f"_pid_{slot}"])),
        "left",
    ).drop(f"_pid_{slot}")


def two_slot_mass(
    launches: DataFrame,
    payloads: DataFrame,
    keep: Sequence[str],
    slots: int = 2,
    mass: str = "mass_kg",
    total: str = "total_mass_kg",
    collapse: bool = True,
) -> DataFrame:
    """Per launch row, the mass of each of the first ``slots`` payloads (``mass_0``, ...)
    and their sum with NULL counting 0 (``total``).

    With ``collapse`` the result holds one row per distinct (``keep``, slots, masses)
    combination with a ``copies`` count; pass it to :func:`expand_copies` for one row per
    launch row and match.
    """
    launches = ensure_slots(launches, slots)
    slot_cols = [slot_column(i) for i in range(slots)]
    cols = list(dict.fromkeys([*keep, *slot_cols]))
    base = collapse_copies(launches, cols) if collapse else launches.select(*cols)
    for i, slot in enumerate(slot_cols):
        base = join_slot(base, payloads, slot, {f"mass_{i}": mass})
    summed: Column = sum((F.coalesce(F.col(f"mass_{i}"), F.lit(0.0)) for i in range(slots)), F.lit(0.0))
    out_cols = [*keep, *[f"mass_{i}" for i in range(slots)]]
    if collapse:
        out_cols.append(COPIES)
    return base.withColumn(total, summed.cast("double")).select(*out_cols, total)


def payload_match_stats(payloads: DataFrame, key: str = "id", mass: str = "mass_kg", keep: Sequence[str] = ()) -> DataFrame:
    """One row per payload id: how many payload rows carry it (``matches``), how many of
    them have a known mass (``known``) and the sum of the known masses (``msum``). Joining on
    this instead of the payload rows gives the same sums and counts as the multiplying join,
    with an N:1 join. With the columns ``keep`` there is one row per id and their values.

    Rows are grouped by the keys that :func:`join_stats` joins on, so the payload table is
    shuffled once, for the grouping, however many slots are then looked up in the result."""
    return payloads.groupBy(*keep, F.col(key).alias("_pid"), F.length(key).alias("_length")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(mass).alias("known"),
        F.sum(mass).alias("msum"),
    )


def merged_match_stats(parts: DataFrame) -> DataFrame:
    """The :func:`payload_match_stats` of a whole table from those of its parts."""
    return parts.groupBy("_pid", "_length").agg(*[F.sum(c).alias(c) for c in ("matches", "known", "msum")])


def join_stats(df: DataFrame, stats: DataFrame, slot: str, suffix: str) -> DataFrame:
    """Left-join per-id payload stats to one slot; columns get ``suffix``."""
    s = stats.select(*[F.col(c).alias(f"{c}{suffix}") for c in stats.columns])
    keys = [f"_pid{suffix}", f"_length{suffix}"]
    return df.join(s, (df[slot] == s[keys[0]]) & (_spread(df, slot) == s[keys[1]]), "left").drop(*keys)
