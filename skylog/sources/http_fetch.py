"""Fetching feed URLs in parallel on the executors.

A DataFrame of URLs is spread over tasks; each task fetches its URLs with a small thread
pool (the work is waiting on the network) and a per-request timeout, and returns one row
per URL with the status, the body text and the fetch time, ready to be landed as
response files for the loads. By default any reply other than 200 (or a timeout or
connection error) fails the job; with ``fail_on_error=False`` such replies are kept as
rows (status NULL for no reply) so that they can be set aside instead.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_TIMEOUT_SECONDS = 10
FETCH_SCHEMA = "url string, fetched_at timestamp, http_status int, body string, error string"


def _fetch_one(url: str, timeout: float) -> tuple:
    started = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            # Non-HTTP schemes (file://) have no status; reading them counts as success.
            status = resp.status if resp.status is not None else 200
            return url, started, status, body, None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return url, started, exc.code, body, f"HTTP {exc.code}"
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        return url, started, None, None, f"{type(exc).__name__}: {exc}"


def _fetcher(timeout: float, threads: int, fail_on_error: bool):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                rows = list(pool.map(lambda u: _fetch_one(u, timeout), batch["url"].tolist()))
                if fail_on_error:
                    bad = [r for r in rows if r[2] != 200]
                    if bad:
                        raise RuntimeError(f"fetch of {bad[0][0]} failed: {bad[0][4]}")
                yield pd.DataFrame(rows, columns=["url", "fetched_at", "http_status", "body", "error"])

    return fetch


def fetch_urls(
    urls: DataFrame,
    timeout: float = FETCH_TIMEOUT_SECONDS,
    threads_per_task: int = 8,
    tasks: int | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Fetch the distinct values of column ``url``; one row per URL. ``tasks`` spreads the
    URLs over that many tasks (default: as they come)."""
    distinct = urls.select(F.col("url").cast("string")).where(F.col("url").isNotNull()).distinct()
    if tasks is not None:
        distinct = distinct.repartition(tasks)
    return distinct.mapInPandas(_fetcher(timeout, threads_per_task, fail_on_error), FETCH_SCHEMA)
