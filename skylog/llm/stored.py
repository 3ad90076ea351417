"""Writing an intermediate table once and reading it back."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from skylog.sources.catalog import new_run_folder


def new_folder(spark: SparkSession, what: str) -> str:
    """A new folder for one run of the operator ``what`` under the shared folder."""
    return new_run_folder(spark, what)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back.

    This cuts the lineage: later steps read files that every executor can reach.
    """
    path = posixpath.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
