"""Reading the stored tables.

Tables are Parquet folders or files named after the table under one base directory
(``<base>/<name>.parquet``). Reads go through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches only itself: a stream reads folders or patterns,
    and a table may be a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread ``df`` round-robin over the session's parallelism when its scan yields
    fewer partitions than that.

    A response table written as a few large files scans into a handful of tasks, and
    every JSON step after the scan would inherit that. A table already split into enough
    partitions is returned as it is, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
