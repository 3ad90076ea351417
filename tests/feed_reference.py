"""Plain-Python reference results for the feed jobs, computed with the json module over
the response table read by pyarrow. Small tables only; used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq


def responses(base_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, "feed_docs.parquet")).to_pylist()


def records(doc: dict) -> list:
    """Records of one status 200 response (empty for other statuses)."""
    if doc["http_status"] != 200 or doc["body"] is None:
        return []
    v = json.loads(doc["body"])
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return [v]
    raise ValueError("neither array nor object")


def leaves(v, path=None):
    """(path, value) for each scalar leaf; keys and indexes joined by '_'."""
    if isinstance(v, dict):
        for k, x in v.items():
            yield from leaves(x, k if path is None else f"{path}_{k}")
    elif isinstance(v, list):
        for i, x in enumerate(v):
            yield from leaves(x, str(i) if path is None else f"{path}_{i}")
    else:
        yield ("" if path is None else path), v


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return "string"


def record_id(r):
    return r.get("id") if isinstance(r, dict) and isinstance(r.get("id"), str) else None


def is_integral_text(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def finite(x):
    return x if not (isinstance(x, float) and math.isnan(x)) else None
