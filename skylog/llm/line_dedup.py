"""Dropping lines that many documents share.

The store of known lines is levelled: every batch of documents adds one run, a table of
line hashes sorted by hash with the number of documents holding each. A run is written
once and never changed; when a level has collected ``fan_in`` runs they are merged into
one run of the next level. A new batch is merge-anti-joined with the runs first, so lines
already known to be common are not written again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylog.llm.stored import new_folder, stored

BATCHES = 4
BROADCAST_LINES = 100_000
SPREAD = 32


def line_hashes(text: bytes | None) -> list[bytes | None]:
    """One 128-bit hash per line of ``text`` (split at newlines; None has one empty line).

    A line's key is the line without ASCII white space at both ends and with A-Z
    lower-cased. A line with an empty key has no hash (None): blank lines are never common.
    """
    keys = (text or b"").lower().split(b"\n")
    return [xxhash.xxh3_128_digest(k) if k else None for k in map(bytes.strip, keys)]


def _distinct_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes: list[bytes] = []
        for text in batch.column("text"):
            hashes.extend(h for h in set(line_hashes(text.as_py())) if h)
        yield pa.record_batch([pa.array(hashes, pa.binary())], ["line"])


class LineRuns:
    """Levelled runs of ``(line, n_docs)`` under ``folder``, a new folder that this object fills."""

    SCHEMA = "line binary, n_docs long"

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fan_in: int = 4):
        self.spark, self.folder, self.min_docs, self.fan_in = spark, folder, min_docs, fan_in
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = posixpath.join(self.folder, f"run-{self.written:06d}")
        counts.sortWithinPartitions("line").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, documents: DataFrame) -> None:
        """Count the lines of a batch of documents and add them as a run."""
        texts = documents.select(F.col("text").cast("binary").alias("text"))
        counts = texts.mapInArrow(_distinct_hashes, "line binary").groupBy("line").agg(F.count("*").alias("n_docs"))
        runs = [path for level in self.levels for path in level]
        if runs:
            common = self._read(runs).where(F.col("n_docs") >= self.min_docs).select("line")
            counts = counts.join(common.hint("merge"), "line", "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def common_lines(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents of all batches."""
        runs = [path for level in self.levels for path in level]
        if not runs:
            return self.spark.createDataFrame([], "line binary")
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select("line")


def _hashes_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hashes = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            own = {h for h in line_hashes(text.as_py()) if h}
            ids.extend([doc_id] * len(own))
            hashes.extend(own)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "line"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(batch.column("text"), batch.column("_dropped"), strict=True):
            text, dropped = text.as_py() or "", dropped.as_py()
            lines = text.split("\n")
            n_lines.append(len(lines))
            if dropped:
                gone = set(dropped)
                hashes = line_hashes(text.encode())
                lines = [x for x, h in zip(lines, hashes, strict=True) if h not in gone]
                text = "\n".join(lines)
            texts.append(text)
            n_dropped.append(n_lines[-1] - len(lines))
        batch = batch.drop_columns(["_dropped"])
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield batch.append_column("n_lines", pa.array(n_lines, pa.int64())).append_column(
            "n_dropped", pa.array(n_dropped, pa.int64())
        )


def _in_batches(documents: DataFrame) -> list[DataFrame]:
    """``documents`` in ``BATCHES`` parts by a hash of their ids, whatever files they lie in."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES))
    return [documents.where(part == i) for i in range(BATCHES)]


def _with_common(hashes: DataFrame, common: DataFrame) -> DataFrame:
    """The rows of ``hashes`` whose line is in ``common``. A line may be in most documents, so
    few common lines go to every task, and many are dealt to ``SPREAD`` tasks each."""
    if common.count() <= BROADCAST_LINES:
        return hashes.join(F.broadcast(common), "line")
    spread = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return hashes.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).join(spread, ["line", "part"])


def drop_common_lines(
    documents: DataFrame, min_docs: int = 10, batches: Iterable[DataFrame] | None = None
) -> DataFrame:
    """Drop from every document the lines whose key is found in ``min_docs`` documents or more.

    ``batches`` may give the same documents in parts, as they arrived; by default they are
    split by a hash of their ids. Returns all columns of ``documents`` with the kept lines as ``text``, joined
    by newlines, and adds ``n_lines`` (before dropping) and ``n_dropped``.

    Every row counts as a document, repeated rows and ids included. A null text is one
    empty line and comes back as an empty text. Columns named like the added ones are
    replaced. An empty table gives an empty table.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped", "_dropped")
    runs = LineRuns(spark, new_folder(spark, "line-runs"), min_docs)
    for batch in batches or _in_batches(documents):
        runs.add(batch)
    # Only the hashes meet the common lines; each text moves once, to the hashes it loses.
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    hashes = texts.mapInArrow(_hashes_by_document, "doc_id long, line binary")
    common = stored(runs.common_lines(), new_folder(spark, "common-lines"), "lines")
    dropped = (
        _with_common(hashes, common)
        .groupBy(F.col("doc_id").alias("_doc_id"))
        .agg(F.collect_set("line").alias("_dropped"))
    )
    joined = documents.join(dropped, documents["doc_id"].eqNullSafe(dropped["_doc_id"]), "left").drop("_doc_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInArrow(_without_lines, schema + ", n_lines long, n_dropped long")
