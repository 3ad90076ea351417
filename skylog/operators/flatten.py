"""Flattening nested records into flat columns.

Records are VARIANT values (see :mod:`skylog.functions.json_leaves`). A record's scalar
leaves are named by the object keys and zero-based array indexes on the way to them,
joined by ``_``; JSON null is a leaf, empty objects and arrays give nothing.

* :func:`record_leaves` is the long form: one row per leaf.
* :func:`infer_flat_schema` aggregates the long form into one row per (group, path) with
  the column type the values imply. It is a grouped aggregation with partial aggregation
  before its shuffle, so each task sends at most one row per path it has seen.
* :func:`widen` turns records into one column per path of such a schema. The schema is
  metadata (one entry per distinct path), the only thing that reaches the driver.
* :func:`positional_columns` spreads one array into fixed-width positional columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from skylog.functions.json_leaves import (
    DEFAULT_MAX_DEPTH,
    as_array,
    is_container,
    is_integral,
    kind_of,
    leaf_type,
    observed_depth,
    with_leaf_array,
)

# The flat column name ``window`` is reserved by SQL engines; the record key is stored
# under this name instead.
RESERVED_RENAMES = {"window": "window_col"}


def record_leaves(
    records: DataFrame,
    record: str = "record",
    keep: Sequence[str] = (),
    top_renames: dict[str, str] | None = None,
    max_depth: int | None = None,
    expected_depth: int | None = None,
) -> DataFrame:
    """One row per scalar leaf: the ``keep`` columns, ``path``, ``jpath`` (a JSON path
    that reaches the leaf) and ``node`` (the leaf as VARIANT).

    Finding out how deep the records nest takes a pass over them. With ``expected_depth``
    there is none: records are opened that many levels below their own, and one that nests
    deeper is a single row with a NULL ``path``."""
    mark = expected_depth is not None
    levels = expected_depth if mark else levels_needed(records, record, max_depth)
    with_leaves = with_leaf_array(records.select(*keep, record), record, "_leaves", levels, top_renames, mark)
    exploded = with_leaves.select(*keep, F.explode("_leaves").alias("_l"))
    return exploded.select(*keep, F.col("_l.path").alias("path"), F.col("_l.jpath").alias("jpath"), F.col("_l.node").alias("node"))


def levels_needed(records: DataFrame, record: str, max_depth: int | None = None) -> int:
    """How many nested levels below a record the flattening must open: the deepest nesting
    present for a batch. Each level costs a pass over every record's open nodes, so flat data
    stays cheap. A stream opens a fixed number. Records deeper than ``max_depth``, where it
    is given, or than a stream opens fail the job."""
    if records.isStreaming:
        return max_depth or DEFAULT_MAX_DEPTH
    depth = max(observed_depth(records, record) - 1, 0)
    return depth if max_depth is None else min(max_depth, depth)


def typed_values(node: Column) -> list[Column]:
    """``kind``, ``value_string``, ``value_number`` (double) and ``value_boolean`` of a
    scalar leaf; each value is NULL unless the leaf has its kind."""
    stype = leaf_type(node)
    kind = kind_of(stype)
    return [
        kind.alias("kind"),
        F.when(kind == "string", F.variant_get(node, "$", "string")).alias("value_string"),
        F.when(kind == "number", F.variant_get(node, "$", "double")).alias("value_number"),
        F.when(kind == "boolean", F.variant_get(node, "$", "boolean")).alias("value_boolean"),
    ]


def infer_flat_schema(leaves: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per ``group`` and ``path``: ``column_type``, ``records_with_path`` (leaves seen,
    JSON null included), ``non_null_values`` and ``jpaths`` (the distinct JSON paths that
    lead to the path).

    The type is 'boolean' when every non-null value is a boolean, 'bigint' when every one
    is a number written without fraction or exponent, 'double' when every one is a number,
    and 'string' otherwise (mixed kinds, strings only, or no non-null value at all). Two
    paths of one group equal ignoring case fail the job when the result is evaluated.
    """
    g = list(group)
    stype = leaf_type(F.col("node"))
    typed = leaves.select(*g, "path", "jpath", stype.alias("_t"))
    kind = kind_of(F.col("_t"))
    agg = typed.groupBy(*g, "path").agg(
        F.count(F.lit(1)).alias("records_with_path"),
        F.count(F.when(kind != "null", F.lit(1))).alias("non_null_values"),
        F.count(F.when(kind == "boolean", F.lit(1))).alias("_bool"),
        F.count(F.when(kind == "number", F.lit(1))).alias("_num"),
        F.count(F.when((kind == "number") & is_integral(F.col("_t")), F.lit(1))).alias("_int"),
        F.array_sort(F.collect_set("jpath")).alias("jpaths"),
    )
    nn = F.col("non_null_values")
    column_type = (
        F.when(nn == 0, F.lit("string"))
        .when(F.col("_bool") == nn, F.lit("boolean"))
        .when(F.col("_int") == nn, F.lit("bigint"))
        .when(F.col("_num") == nn, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    same_name = F.count(F.lit(1)).over(Window.partitionBy(*g, F.lower(F.col("path"))))
    checked = F.when(
        same_name > 1, F.raise_error(F.concat(F.lit("flat paths equal ignoring case: "), F.lower(F.col("path"))))
    ).otherwise(column_type)
    return agg.select(
        *g,
        "path",
        checked.alias("column_type"),
        F.col("records_with_path").cast("bigint").alias("records_with_path"),
        nn.cast("bigint").alias("non_null_values"),
        "jpaths",
    )


@dataclass(frozen=True)
class FlatColumn:
    """One column of a flat schema: its name, Spark type and the JSON paths reaching it."""

    name: str
    type: str
    jpaths: tuple[str, ...]


def leaf_value(record: Column, jpath: str, type_name: str) -> Column:
    """The scalar at ``jpath`` cast to ``type_name``; NULL when the path is missing, holds
    JSON null or holds an object or array. A value the type cannot hold fails the job."""
    node = F.try_variant_get(record, jpath, "variant")
    return F.when(~is_container(node), F.variant_get(node, "$", type_name))


def _leaf_named(path: str) -> Column:
    return F.get(F.filter("_leaves", lambda leaf: leaf["path"] == path), 0)["node"]


def widen(
    records: DataFrame,
    columns: Sequence[FlatColumn],
    record: str = "record",
    keep: Sequence[str] = (),
    top_renames: dict[str, str] | None = None,
) -> DataFrame:
    """One column per flat schema column, in the given order, after the ``keep`` columns."""
    if not all(c.jpaths for c in columns):
        # A key holding both quote characters has no JSON path, so its leaves are found by name.
        records = with_leaf_array(
            records.select(*keep, record), record, "_leaves", levels_needed(records, record), top_renames
        )
    out = []
    for c in columns:
        values = [leaf_value(F.col(record), jp, c.type) for jp in c.jpaths]
        if not values:
            values = [leaf_value(_leaf_named(c.name), "$", c.type)]
        value = values[0] if len(values) == 1 else F.coalesce(*values)
        out.append(value.alias(c.name))
    return records.select(*keep, *out)


def positional_columns(record: Column, key: str, width: int, field: str | None = None, type_name: str = "string") -> list[Column]:
    """Columns ``<key>_<i>`` (or ``<key>_<i>_<field>``) for ``i`` below ``width``: element
    ``i`` of the record's array ``key`` (or its key ``field``), NULL past the end."""
    arr = as_array(F.try_variant_get(record, f'$["{key}"]', "variant"))
    cols = []
    for i in range(width):
        el = F.get(arr, i)
        node = el if field is None else F.try_variant_get(el, f'$["{field}"]', "variant")
        name = f"{key}_{i}" if field is None else f"{key}_{i}_{field}"
        cols.append(F.when(~is_container(node), F.variant_get(node, "$", type_name)).alias(name))
    return cols


def array_length(record: Column, key: str) -> Column:
    """Length of the record's array ``key``; NULL when missing, null or not an array."""
    arr = as_array(F.try_variant_get(record, f'$["{key}"]', "variant"))
    return F.when(arr.isNotNull(), F.size(arr))


def fit_to_schema(flat: DataFrame, target: Sequence[tuple[str, str]]) -> DataFrame:
    """Project ``flat`` onto ``target`` (name, type) pairs in order: present columns cast,
    missing ones NULL of the target type."""
    have = set(flat.columns)
    return flat.select(
        *[(F.col(n).cast(t) if n in have else F.lit(None).cast(t)).alias(n) for n, t in target]
    )


def fitted_value(node: Column, type_name: str) -> Column:
    """A scalar leaf cast to a stored column's type: numbers into integer columns rounded
    to the nearest integer, other values cast as they are; NULL for JSON null or a
    container. A value the type cannot hold fails the job."""
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        integral = is_integral(leaf_type(node))
        rounded = F.round(F.variant_get(node, "$", "double"), 0).cast(type_name)
        value = F.when(integral, F.variant_get(node, "$", type_name)).otherwise(rounded)
    else:
        value = F.variant_get(node, "$", type_name)
    return F.when(~is_container(node) & ~F.is_variant_null(node), value)


def fit_records(
    records: DataFrame,
    target: Sequence[tuple[str, str]],
    record: str = "record",
    keep: Sequence[str] = (),
    top_renames: dict[str, str] | None = None,
) -> DataFrame:
    """Each record fitted to ``target`` (name, type) columns: a column takes the leaf whose
    flat path equals its name; leaves without a column are dropped, columns without a
    leaf are NULL."""
    with_leaves = with_leaf_array(
        records.select(*keep, record), record, "_leaves", levels_needed(records, record), top_renames
    )
    by_path = F.map_from_entries(F.transform(F.col("_leaves"), lambda x: F.struct(x["path"], x["node"])))
    staged = with_leaves.select(*keep, by_path.alias("_by_path"))
    return staged.select(
        *keep, *[fitted_value(F.element_at(F.col("_by_path"), F.lit(n)), t).alias(n) for n, t in target]
    )


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per leaf of nested struct columns: ``a.b.c`` becomes ``a_b_c``; arrays,
    maps and scalars stay as they are. The schema walk happens on the driver (it reads
    metadata only); the rows are one ``select`` of field accesses. Two leaves flattening
    to the same name raise ``ValueError``."""
    out: list[Column] = []
    seen: dict[str, str] = {}

    def walk(col: Column, dtype, name: str, shown: str) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), f.dataType, f"{name}{sep}{f.name}", f"{shown}.{f.name}")
            return
        if name in seen:
            raise ValueError(f"{seen[name]} and {shown} both flatten to {name}")
        seen[name] = shown
        out.append(col.alias(name))

    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            for sub in f.dataType.fields:
                walk(F.col(f.name).getField(sub.name), sub.dataType, f"{f.name}{sep}{sub.name}", f"{f.name}.{sub.name}")
        else:
            walk(F.col(f.name), f.dataType, f.name, f.name)
    return df.select(*out)



def record_type(records: DataFrame, record: str = "record") -> str:
    """The struct type (DDL) that holds every key of the VARIANT objects in ``record``, from
    one aggregation over them. Fields that are always null are strings, numbers with a
    fraction doubles, and fields of mixed kinds stay VARIANT."""
    merged = records.agg(F.schema_of_variant_agg(F.col(record))).first()[0] or "OBJECT<>"
    parts = merged.split("`")  # every second part is a quoted name
    for i in range(0, len(parts), 2):
        parts[i] = re.sub(r"DECIMAL\(\d+,\d+\)", "double", parts[i].replace("OBJECT<", "struct<"))
        parts[i] = re.sub(r"(?<=[ <])VOID(?=[,>])", "string", parts[i])
    return "`".join(parts)


def typed_records(records: DataFrame, record: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """Records cast to the struct type of all of them; fields that a record lacks are NULL."""
    return records.select(*keep, F.variant_get(F.col(record), "$", record_type(records, record)).alias(record))
