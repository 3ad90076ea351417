"""Column expressions that take fetched JSON apart on the executors.

Bodies are parsed once with ``parse_json`` into Spark's binary VARIANT; everything after
that navigates the binary form inside the JVM (no Python UDF, no re-parsing of text).

* :func:`body_records` turns a body into its records: the elements of a top-level array,
  or the body itself when it is one object. Malformed JSON fails the job
  (``parse_json`` raises), and so does JSON that is neither an array nor an object.
* :func:`leaf_array` flattens one record into an array of its scalar leaves, each with
  its flat path (object keys and zero-based array indexes joined by ``_``), a JSON path
  that reaches it again with ``variant_get``, and the leaf value.
* :func:`leaf_kind` and friends type a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nesting levels expanded below a streamed record before the job fails rather than lose
# leaves; a batch is opened as deep as it goes.
DEFAULT_MAX_DEPTH = 16

# Closes a body while it is parsed.
BODY_END = "end of body 5c1f0f4e"

_MAP = "map<string,variant>"
_ARRAY = "array<variant>"


def parse_body(body: Column) -> Column:
    """Strictly parsed JSON body (VARIANT). Malformed text and text after the first value
    fail the job. Objects may repeat a key if the session's variants may
    (:func:`accept_repeated_keys`)."""
    return _only_value(F.parse_json(_closed(body)), F.raise_error(F.lit("a response body is not one JSON value")))


def try_parse_body(body: Column) -> Column:
    """Like :func:`parse_body`, with NULL for text that is not one JSON value."""
    return _only_value(F.try_parse_json(_closed(body)), F.lit(None))


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, in whose session JSON objects may from now on repeat a key; the last one counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def _closed(body: Column) -> Column:
    # The parser stops after a first value, so the body stands before a known last element:
    # text after its value breaks the array or moves that element.
    return F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]'))


def _only_value(closed: Column, otherwise: Column) -> Column:
    def value(v: Column) -> Column:
        whole = F.try_variant_get(v, "$[1]", "string") == F.lit(BODY_END)
        return F.when(v.isNull(), F.lit(None)).when(whole, F.try_variant_get(v, "$[0]", "variant")).otherwise(otherwise)

    # The lambda reads the parsed text once.
    return F.get(F.transform(F.array(closed), value), 0)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a cheap type check, no field is decoded)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for anything else."""
    return F.try_variant_get(v, "$", _ARRAY)


def body_records(parsed: Column) -> Column:
    """``array<variant>`` of the records in a parsed body: the elements of a top-level
    array, or a one-element array for a single object. Other JSON fails the job."""
    arr = as_array(parsed)
    return (
        F.when(parsed.isNull(), F.lit(None))
        .when(arr.isNotNull(), arr)
        .when(is_object(parsed), F.array(parsed))
        .otherwise(F.raise_error(F.lit("a successful response body is JSON but neither an array nor an object")))
    )


def string_field(record: Column, key: str) -> Column:
    """Top-level ``key`` of a record when its value is a JSON string, exactly as written;
    NULL when missing, null, of another type, or when the record is not an object."""
    node = F.try_variant_get(record, f'$["{key}"]', "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"), F.variant_get(node, "$", "string"))


def key_count(record: Column) -> Column:
    """Number of top-level keys of an object record; NULL otherwise."""
    m = F.try_variant_get(record, "$", _MAP)
    return F.when(m.isNotNull(), F.size(m))


# ----------------------------------------------------------------------------------------
# Leaf flattening
# ----------------------------------------------------------------------------------------


def _join_path(parent: Column, segment: Column) -> Column:
    # The record itself has a NULL path; its children are named by their segment alone.
    return F.when(parent.isNull(), segment).otherwise(F.concat(parent, F.lit("_"), segment))


def _key_jpath(parent: Column, key: Column) -> Column:
    # Bracket form reaches any key; a key holding both quote characters has no path form.
    double = F.concat(parent, F.lit('["'), key, F.lit('"]'))
    single = F.concat(parent, F.lit("['"), key, F.lit("']"))
    return F.when(~key.contains('"'), double).when(~key.contains("'"), single)


def _node(path: Column, jpath: Column, node: Column) -> Column:
    return F.struct(path.alias("path"), jpath.alias("jpath"), node.alias("node"))


def _open_node(path: Column, jpath: Column, node: Column) -> Column:
    # ``c`` marks containers once, so that later levels pass scalars through undecoded.
    return F.struct(path.alias("path"), jpath.alias("jpath"), node.alias("node"), is_container(node).alias("c"))


def _renamed(key: Column, renames: dict[str, str]) -> Column:
    out = key
    for old, new in renames.items():
        out = F.when(key == F.lit(old), F.lit(new)).otherwise(out)
    return out


def _open_one(x: Column, top_renames: dict[str, str] | None) -> Column:
    """The children of a container node, or the node itself when it is a scalar."""
    m = F.try_variant_get(x["node"], "$", _MAP)
    a = F.try_variant_get(x["node"], "$", _ARRAY)

    def segment(key: Column) -> Column:
        # Renames apply to the keys of the record itself, never to nested keys.
        if not top_renames:
            return key
        return F.when(x["path"].isNull(), _renamed(key, top_renames)).otherwise(key)

    from_object = F.transform(
        F.map_entries(m),
        lambda e: _open_node(_join_path(x["path"], segment(e["key"])), _key_jpath(x["jpath"], e["key"]), e["value"]),
    )
    from_array = F.transform(
        a,
        lambda el, i: _open_node(
            _join_path(x["path"], i.cast("string")),
            F.concat(x["jpath"], F.lit("["), i.cast("string"), F.lit("]")),
            el,
        ),
    )
    return F.when(~x["c"], F.array(x)).when(m.isNotNull(), from_object).otherwise(from_array)


def type_nesting(type_text: str) -> int:
    """Container nesting of a ``schema_of_variant`` type text: 0 for a scalar, 1 for an
    object or array of scalars, and so on. Backtick-quoted field names are skipped."""
    depth = deepest = 0
    quoted = False
    for ch in type_text:
        if ch == "`":
            quoted = not quoted
        elif not quoted and ch == "<":
            depth += 1
            deepest = max(deepest, depth)
        elif not quoted and ch == ">":
            depth -= 1
    return deepest


def text_nesting(record: Column) -> Column:
    """Container nesting of a VARIANT value, counted in its JSON text without strings."""
    bare = F.regexp_replace(F.to_json(record), r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    steps = F.split(F.regexp_replace(bare, r"[^\[\]{}]", ""), "")

    def step(seen: Column, mark: Column) -> Column:
        at = seen["at"] + F.when(mark.isin("[", "{"), 1).when(mark.isin("]", "}"), -1).otherwise(0)
        return F.struct(at.alias("at"), F.greatest(seen["most"], at).alias("most"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.lit(0).alias("most")), step, lambda seen: seen["most"])


def observed_depth(records, record: str) -> int:
    """Deepest container nesting among the VARIANT values of column ``record``, from one
    aggregation (``schema_of_variant_agg`` merges per task before its shuffle, so only a
    type text per task moves). Where values of different kinds meet at one place, the merged
    type is VARIANT and hides what lies below; then the texts are counted instead."""
    text = records.agg(F.schema_of_variant_agg(F.col(record))).first()[0] or ""
    if "VARIANT" in text:
        return records.agg(F.max(text_nesting(F.col(record)))).first()[0] or 0
    return type_nesting(text)


def checked_leaves(
    leaves: Column, remaining: Column, max_depth: int = DEFAULT_MAX_DEPTH, mark_deeper: bool = False
) -> Column:
    """``leaves`` with the record's own path as ''. Two leaves with the same flat path fail the
    job. So do containers still ``remaining`` (nesting deeper than ``max_depth``), unless they
    are only to be marked: then one leaf with a NULL path stands for the whole record."""
    paths = F.transform(leaves, lambda x: F.coalesce(x["path"], F.lit("")))
    nothing = F.lit(None).cast("string")
    deeper = (
        F.array(_node(nothing, nothing, F.lit(None).cast("variant")))
        if mark_deeper
        else F.raise_error(F.lit(f"record nests deeper than {max_depth} levels"))
    )
    return (
        F.when(F.size(remaining) > 0, deeper)
        .when(
            F.size(F.array_distinct(paths)) < F.size(paths),
            F.raise_error(F.lit("two leaves of one record flatten to the same path")),
        )
        .otherwise(F.transform(leaves, lambda x: _node(F.coalesce(x["path"], F.lit("")), x["jpath"], x["node"])))
    )


def with_leaf_array(
    df,
    record: str,
    out: str,
    max_depth: int = DEFAULT_MAX_DEPTH,
    top_renames: dict[str, str] | None = None,
    mark_deeper: bool = False,
):
    """``df`` plus column ``out``: the scalar leaves of the VARIANT column ``record`` as
    ``array<struct<path, jpath, node>>``. Empty objects and arrays vanish, JSON null is a
    leaf, a scalar record is one leaf with path ''. ``top_renames`` renames keys of the
    record's top level in the flat path (the JSON path keeps the key as written).
    ``mark_deeper`` is that of :func:`checked_leaves`.

    Level by level, the still-open containers are replaced by their children; the
    scalars found at a level are set aside and never touched again, so a level with
    nothing left to open costs next to nothing. Each level's children come out of a
    one-element generator, which keeps the optimizer from inlining (and so repeating)
    the previous levels where the children are read twice.
    """
    keep = list(df.columns)
    open_col = f"_{out}_open"
    kids_col = f"_{out}_kids"
    root = F.array(_open_node(F.lit(None).cast("string"), F.lit("$"), F.col(record)))
    empty = F.array().cast("array<struct<path:string,jpath:string,node:variant,c:boolean>>")
    cur = df.select(*keep, F.when(F.col(record).isNotNull(), root).otherwise(empty).alias(open_col))
    done: list[str] = []
    for level in range(max_depth + 1):
        kids = F.flatten(F.transform(F.col(open_col), lambda x: _open_one(x, top_renames)))
        cur = cur.select(*keep, *done, F.explode(F.array(kids)).alias(kids_col))
        done_col = f"_{out}_l{level}"
        cur = cur.select(
            *keep,
            *done,
            F.filter(F.col(kids_col), lambda x: ~x["c"]).alias(done_col),
            F.filter(F.col(kids_col), lambda x: x["c"]).alias(open_col),
        )
        done.append(done_col)
    leaves = F.concat(*[F.col(c) for c in done])
    return cur.select(*keep, checked_leaves(leaves, F.col(open_col), max_depth, mark_deeper).alias(out))


# ----------------------------------------------------------------------------------------
# Leaf typing
# ----------------------------------------------------------------------------------------


def leaf_type(node: Column) -> Column:
    """Spark's name for the stored type of a scalar variant (STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID for JSON null)."""
    return F.schema_of_variant(node)


def kind_of(stype: Column) -> Column:
    """'string', 'number', 'boolean' or 'null' from :func:`leaf_type`."""
    return (
        F.when(stype == "STRING", F.lit("string"))
        .when(stype == "BOOLEAN", F.lit("boolean"))
        .when(stype == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def is_integral(stype: Column) -> Column:
    """True for numbers written without fraction or exponent: stored as an integer, or as
    a decimal of scale 0 when beyond the bigint range. A shorter decimal of scale 0 was
    written with a fraction, such as 1.0."""
    return stype.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | stype.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def is_container(node: Column) -> Column:
    """True for a JSON object or array."""
    return is_object(node) | as_array(node).isNotNull()
