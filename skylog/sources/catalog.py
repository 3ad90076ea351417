"""A folder of append-only tables.

A table is a Parquet folder partitioned by load (``<root>/<table>/load_id=<load>/``), which any
Spark session can read as it is. Appending never touches earlier loads, and a load that is
written again (a replayed streaming micro-batch) replaces only its own partition. A table
exists once it has a load.

Paths go through Hadoop's FileSystem API, so the root may be on any file system Spark
can write to (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load_id"
# The load that holds the rows a table had before it grew in a catalog.
STORED = "stored"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state: the session's
    checkpoint directory (``spark.checkpoint.dir``).

    A local-mode session without one gets a new temporary folder (every task runs on
    this machine then); a cluster session without one fails, since a machine-local
    folder would not be reachable from the executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="skylog-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, prefix: str = "skylog-run") -> str:
    """A fresh, empty folder under the shared folder for one run's tables and checkpoints."""
    return posixpath.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def written_once(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` to a new folder named after ``what`` under the shared folder and read it
    back, so that several later steps share one computation."""
    path = new_run_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableCatalog:
    """Append-only Parquet tables under one root folder.

    ``stored`` names tables that already lie elsewhere, with their paths. They are read in
    place; what is appended to them goes under the root.
    """

    def __init__(self, spark: SparkSession, root: str, stored: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored = dict(stored or {})

    def table_path(self, table: str) -> str:
        return posixpath.join(self.root, table)

    def load_path(self, table: str, load: str) -> str:
        return posixpath.join(self.table_path(table), f"{LOAD}={load}")

    def exists(self, table: str) -> bool:
        """True for a stored table, and once ``table`` has a load."""
        return table in self.stored or bool(self.loads(table))

    def loads(self, table: str) -> list[str]:
        """Names of the loads that ``table`` got in this catalog, sorted."""
        jvm = self.spark.sparkContext._jvm
        # A load that is still being written has only a temporary folder.
        files = jvm.org.apache.hadoop.fs.Path(self.load_path(table, "*"), "part-*")
        fs = files.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted({f.getPath().getParent().getName().split("=", 1)[1] for f in fs.globStatus(files) or []})

    def read_with_loads(self, table: str) -> DataFrame:
        """All rows of ``table`` with the load of each in a last column ``load_id``; only the
        partitions that a filter on it names are read. Fails when there is no such table."""
        parts = []
        if table in self.stored:
            parts.append(self.spark.read.parquet(self.stored[table]).withColumn(LOAD, F.lit(STORED)))
        if self.loads(table):
            grown = self.spark.read.parquet(self.table_path(table))
            parts.append(grown.withColumn(LOAD, F.col(LOAD).cast("string")))
        if not parts:
            raise FileNotFoundError(f"table {table!r} does not exist under {self.root}")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self, table: str) -> DataFrame:
        """All rows of ``table``. Fails when there is no such table."""
        return self.read_with_loads(table).drop(LOAD)

    def write_load(self, df: DataFrame, table: str, load: str) -> str:
        """Write ``df`` as load ``load`` of ``table``, replacing an earlier write of the same
        load (and nothing else). Returns the load's path."""
        self.write_loads(df.withColumn(LOAD, F.lit(load)), table)
        path = self.load_path(table, load)
        if load not in self.loads(table):  # a load without rows still has its columns
            df.limit(0).write.mode("overwrite").parquet(path)
        return path

    def write_loads(self, df: DataFrame, table: str) -> None:
        """Write each row of ``df`` to the load that its ``load_id`` names, replacing earlier
        writes of these loads (and nothing else)."""
        dynamic = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        dynamic.partitionBy(LOAD).parquet(self.table_path(table))

    @staticmethod
    def load_name(kind: str) -> str:
        """A new, unique load name."""
        return f"{kind}-{uuid.uuid4().hex}"
