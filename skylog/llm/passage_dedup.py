"""Removing passages that a document with a smaller id has too.

Every run of ``window`` words is assigned to the smallest hash among the short word groups
in it, its anchor; equal runs have the same anchor. Neighbouring runs with one anchor form
a passage. Most passages are met once, or always with the same words, and are settled by
counting hashes. Only anchors with differing surroundings need a comparison word by word:
their passages are dealt by anchor to shards, each shard builds an FM-index, and backward
search finds for every run the smallest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.llm.fm_index import FmIndex
from skylog.llm.stored import new_folder, stored

ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_digest
    return np.frombuffer(b"".join([digest(w) for w in words]), np.uint64)


def passages(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First run, number of runs and anchor of each passage of a document."""
    n_groups = len(hashes) - ANCHOR_WORDS + 1
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    low = np.zeros(n_groups, np.uint64)
    for i in range(ANCHOR_WORDS):
        low = low * _FACTOR + hashes[i : i + n_groups]
    low = (low ^ (low >> np.uint64(32))) * _FACTOR
    low ^= low >> np.uint64(29)
    span, wanted = 1, window - ANCHOR_WORDS + 1
    while span < wanted:  # minima over 2, 4, 8... groups, and at last over all in a run
        by = min(span, wanted - span)
        low, span = np.minimum(low[:-by], low[by:]), span + by
    starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return starts, np.diff(np.r_[starts, len(low)]), low[starts].view(np.int64)


def _contents(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    digest, ends = xxhash.xxh3_64_digest, starts + counts + window - 1
    found = [digest(hashes[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return np.frombuffer(b"".join(found), np.int64)


def _cut(documents: DataFrame, window: int) -> DataFrame:
    """One row per passage: its document, place, anchor and a hash of its words."""
    names = ["doc_id", "text_key", "start", "n_runs", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
            ids = zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), strict=True)
            for (doc_id, key), text in zip(ids, batch.column("text"), strict=True):
                hashes = word_hashes(text.as_py().split())
                starts, counts, anchors = passages(hashes, window)
                if len(starts):
                    own = (np.full(len(starts), doc_id), np.full(len(starts), key), starts, counts, anchors)
                    for col, values in zip(cols, (*own, _contents(hashes, starts, counts, window)), strict=True):
                        col.append(values)
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in cols], names)

    return documents.mapInArrow(run, "doc_id long, text_key long, start long, n_runs long, anchor long, content long")


def _shipped(documents: DataFrame, window: int) -> DataFrame:
    """The words of the passages whose contents are listed in ``wanted`` of their document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted")), strict=True):
                words, wanted = text.as_py().split(), set(wanted.as_py())
                hashes = word_hashes(words)
                starts, counts, anchors = passages(hashes, window)
                contents = _contents(hashes, starts, counts, window)
                for at in np.flatnonzero(np.isin(contents, list(wanted))):
                    if contents[at] in wanted:
                        wanted.remove(contents[at])
                        own = b" ".join(words[starts[at] : starts[at] + counts[at] + window - 1])
                        rows.append((int(anchors[at]), int(contents[at]), doc_id.as_py(), own))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                cols = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
                yield pa.record_batch(cols, ["anchor", "content", "low", "words"])

    return documents.mapInArrow(run, "anchor long, content long, low long, words binary")


def _searched(shards: DataFrame, window: int) -> DataFrame:
    """For each passage, the smallest document that has each of its runs."""

    def search(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        split = [row[3].split() for row in rows]
        sizes = np.array([len(words) for words in split])
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(ends[-1] + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.unique(np.concatenate([word_hashes(words) for words in split]), return_inverse=True)[1] + 1
        owners = np.repeat(np.array([row[2] for row in rows]), sizes + 1)
        found = FmIndex(text, owners, window).smallest_owners(ends - sizes, ends)
        lows = [found[a : b - window + 1] for a, b in zip(ends - sizes, ends, strict=True)]
        cols = [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array(lows, pa.list_(pa.int64()))]
        return pa.record_batch(cols, ["anchor", "content", "lows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "low", "words")), strict=True):
                if size > SHARD_WORDS and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += row[3].count(b" ") + 2
        if rows:
            yield search(rows)

    by_anchor = shards.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(run, "anchor long, content long, lows array<long>")


def _without_passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found")), strict=True):
            words, doc_id = text.as_py().split(), doc_id.as_py()
            edges = np.zeros(len(words) + 1, np.int64)
            for passage in found.as_py() or ():
                earlier = np.broadcast_to(np.array(passage["lows"]) < doc_id, passage["n_runs"])
                at = passage["start"] + np.flatnonzero(earlier)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
            kept = np.cumsum(edges[:-1]) == 0
            texts.append(b" ".join([words[i] for i in np.flatnonzero(kept)] if found.is_valid else words))
            n_words.append(len(words))
            n_removed.append(len(words) - int(np.count_nonzero(kept)))
        cols = [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(n_words), pa.array(n_removed)]
        yield pa.record_batch(cols, ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word of a run of ``window`` words that also starts in a document with a
    smaller doc_id.

    Returns ``(doc_id, text, n_words, n_removed)`` per row of ``documents``: the kept words
    joined by one space, and the counts. Words are separated by ASCII white space and
    compared as they are. A run may overlap others; all are judged on the input.

    Null and empty texts have no words. Rows with one doc_id count as one document, so they
    never remove from each other. A row without a doc_id keeps all its words and removes
    nothing elsewhere.
    """
    folder = new_folder(documents.sparkSession, "passages")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64("text").alias("text_key"))
    cut = stored(_cut(documents.where("doc_id is not null"), window), folder, "cut")
    met = cut.groupBy("anchor", "content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    met = stored(met, folder, "met")
    anchors = met.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("low").alias("first"), F.max("high").alias("last")
    )
    shared = met.join(anchors.where("first < last").select("anchor", "n"), "anchor")
    shared = stored(shared, folder, "shared")

    wanted = shared.where("n > 1").groupBy(F.col("low").alias("doc_id")).agg(F.collect_set("content").alias("wanted"))
    searched = _searched(_shipped(documents.join(wanted, "doc_id"), window), window)
    # One low for all runs of a passage whose anchor always has the same surroundings.
    settled = shared.where("n = 1").select("anchor", "content", F.array("low").alias("lows"))
    lows = searched.unionByName(settled)
    earlier = cut.join(lows, ["anchor", "content"]).where(F.array_min("lows") < F.col("doc_id"))
    found = earlier.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n_runs", "lows")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _without_passages(batches, window)

    joined = documents.join(found, ["doc_id", "text_key"], "left").select("doc_id", "text", "found")
    kept = joined.mapInArrow(run, "doc_id long, text binary, n_words long, n_removed long")
    return kept.withColumn("text", F.col("text").cast("string"))
