"""Fetched feed responses: validation, quarantine and records.

A response table has one row per HTTP fetch: ``doc_id`` (larger ids landed later),
``feed``, ``url``, ``fetched_at``, ``http_status`` and the raw ``body``. Only status 200
responses carry records; every other response is set aside with a note of what its body
holds, so that loads never read error pages or truncated JSON.

Everything here is a narrow projection or a small aggregate over the response table; a
body is parsed on the executor that reads it, and only per-feed counts ever leave them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.functions.json_leaves import (
    accept_repeated_keys,
    body_records,
    is_container,
    is_object,
    key_count,
    parse_body,
    string_field,
    try_parse_body,
)
from skylog.operators.flatten import (
    RESERVED_RENAMES,
    array_length,
    flatten_structs,
    infer_flat_schema,
    positional_columns,
    record_leaves,
    typed_records,
    typed_values,
)

OK_STATUS = 200


def ok_responses(docs: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Responses with status 200, optionally only those of ``feeds``."""
    out = docs.where(F.col("http_status") == F.lit(OK_STATUS))
    if feeds is not None:
        out = out.where(F.col("feed").isin(list(feeds)))
    return out


def response_records(docs: DataFrame, feeds: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of every status 200 response: ``doc_id``, ``feed``, ``pos``
    (zero-based position in a top-level array, 0 for a single-object body), ``record``
    (VARIANT) and the response columns in ``keep``. Malformed JSON fails the job."""
    ok = accept_repeated_keys(ok_responses(docs, feeds))
    cols = list(dict.fromkeys(["doc_id", "feed", *keep]))
    # The parsed body is its own projection so that it is computed once per response.
    parsed = ok.select(*cols, parse_body(F.col("body")).alias("_v"))
    return parsed.select(*cols, F.posexplode(body_records(F.col("_v"))).alias("pos", "record"))


def json_records(docs: DataFrame) -> DataFrame:
    """Records of status 200 bodies with their top-level string ``id`` and key count."""
    recs = response_records(docs)
    return recs.select(
        "doc_id",
        "feed",
        F.col("pos").cast("int").alias("pos"),
        string_field(F.col("record"), "id").alias("record_id"),
        key_count(F.col("record")).cast("int").alias("key_count"),
    )


def body_kind(body) -> F.Column:
    """'none' for a missing body, 'json' for valid JSON, 'text' for anything else
    (error pages, truncated JSON)."""
    return (
        F.when(body.isNull(), F.lit("none"))
        .when(try_parse_body(body).isNotNull(), F.lit("json"))
        .otherwise(F.lit("text"))
    )


def failed_responses(docs: DataFrame) -> DataFrame:
    """Every response whose status is not 200, with what its body holds; repeats kept."""
    bad = accept_repeated_keys(docs).where(F.col("http_status").isNull() | (F.col("http_status") != F.lit(OK_STATUS)))
    return bad.select("doc_id", "feed", "url", "http_status", "fetched_at", body_kind(F.col("body")).alias("body_kind"))


def fetch_summary(docs: DataFrame) -> DataFrame:
    """Per feed: responses, successful and failed ones, records delivered by the
    successful ones, and distinct top-level string ids among those records.

    Each body is parsed once: a response becomes one row per record id (one row when it
    has none), the first of which carries the response's own counts, and a single
    per-feed aggregation with partial aggregation before its shuffle sums the counts and
    counts the distinct ids.
    """
    ok = F.col("http_status") == F.lit(OK_STATUS)
    parsed = accept_repeated_keys(docs).select(
        "feed",
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        F.when(ok, parse_body(F.col("body"))).alias("_v"),
    )
    per_doc = parsed.select("feed", "_ok", body_records(F.col("_v")).alias("_records"))
    per_id = per_doc.select(
        "feed",
        "_ok",
        F.size("_records").alias("_n"),
        F.posexplode_outer(F.transform("_records", lambda r: string_field(r, "id"))).alias("_i", "_id"),
    )
    first = F.col("_i").isNull() | (F.col("_i") == 0)
    out = per_id.groupBy("feed").agg(
        F.count(F.when(first, F.lit(1))).alias("responses"),
        F.count(F.when(first & F.col("_ok"), F.lit(1))).alias("ok_responses"),
        F.count(F.when(first & ~F.col("_ok"), F.lit(1))).alias("failed_responses"),
        F.coalesce(F.sum(F.when(first, F.col("_n"))), F.lit(0)).cast("bigint").alias("records"),
        F.count_distinct("_id").alias("distinct_record_ids"),
    )
    return out


# ----------------------------------------------------------------------------------------
# Launch records and flattening
# ----------------------------------------------------------------------------------------

LATEST_LAUNCH_FEED = "launches_latest"


def launch_records(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Launch records of both paths: elements of status 200 ``launches`` array bodies and
    the object bodies of status 200 ``launches_latest`` responses (``pos`` 0)."""
    recs = response_records(docs, ["launches", LATEST_LAUNCH_FEED], keep)
    latest_not_object = (F.col("feed") == LATEST_LAUNCH_FEED) & ~is_object(F.col("record"))
    checked = F.when(
        latest_not_object, F.raise_error(F.lit("a latest launch response is not one JSON object"))
    ).otherwise(F.col("record"))
    return recs.withColumn("record", checked)


def flatten_leaves(docs: DataFrame) -> DataFrame:
    """Every scalar leaf of every record with its flat path and typed value."""
    recs = response_records(docs).select("doc_id", F.col("pos").cast("int").alias("pos"), "record")
    leaves = record_leaves(recs, keep=["doc_id", "pos"])
    return leaves.select("doc_id", "pos", "path", *typed_values(F.col("node")))


def rename_reserved_keys(docs: DataFrame) -> DataFrame:
    """Per launch record: its id, whether its top level has the key ``window`` (even when
    null) and that value as bigint under the stored name ``window_col``."""
    recs = launch_records(docs)
    rec = F.col("record")
    node = F.try_variant_get(rec, '$["window"]', "variant")
    keys = F.map_keys(F.try_variant_get(rec, "$", "map<string,variant>"))
    return recs.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        string_field(rec, "id").alias("id"),
        F.coalesce(F.array_contains(keys, F.lit("window")), F.lit(False)).alias("has_window"),
        F.when(~is_container(node), F.variant_get(node, "$", "bigint")).alias(RESERVED_RENAMES["window"]),
    )


def flatten_arrays(docs: DataFrame, payload_width: int = 3, core_width: int = 2) -> DataFrame:
    """Per launch record: id, payload count and the first payload ids and core ids as
    positional columns of fixed width."""
    recs = launch_records(docs)
    rec = F.col("record")
    return recs.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        string_field(rec, "id").alias("id"),
        array_length(rec, "payloads").cast("int").alias("payload_count"),
        *positional_columns(rec, "payloads", payload_width),
        *positional_columns(rec, "cores", core_width, "core"),
    )


def feed_leaves(docs: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Leaves of the records of status 200 responses with their ``feed``; the top-level
    key ``window`` is named ``window_col``."""
    recs = response_records(docs, feeds)
    return record_leaves(recs, keep=["feed"], top_renames=RESERVED_RENAMES)


def infer_feed_schema(docs: DataFrame) -> DataFrame:
    """Per feed and flat path: the column type its values imply and how often it occurs."""
    schema = infer_flat_schema(feed_leaves(docs), ["feed"])
    return schema.select("feed", "path", "column_type", "records_with_path", "non_null_values")


def launch_structs(docs: DataFrame) -> DataFrame:
    """Launch records as typed structs, nested objects widened to one column per leaf
    (``links.patch.small`` becoming ``links_patch_small``), arrays kept as arrays."""
    recs = launch_records(docs, ["doc_id"]).select("doc_id", F.col("pos").cast("int").alias("pos"), "record")
    typed = typed_records(recs, keep=["doc_id", "pos"])
    return flatten_structs(typed.select("doc_id", "pos", "record.*"))
