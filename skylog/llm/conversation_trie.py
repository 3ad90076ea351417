"""The prefix tree of conversations: which openings they share, and what sharing saves.

A turn's node is named by a digest chained over all turns up to it, so a conversation is a
path of node names, and sorted paths keep every subtree together. Sampled paths split that
order into shards. A node can lie in several shards only if it is on a splitter's path:
these nodes are the skeleton, which every task knows. All other nodes are finished within
their shard; skeleton nodes get one partial row per shard, summed up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.llm.stored import new_folder, stored

NAME_BYTES = 16
SHARD_TURNS = 1_000_000
SAMPLES_PER_SHARD = 30
NO_ENDS = hashlib.sha256().hexdigest()
NODES = (
    "name binary, parent binary, shard long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, n_words long, ends binary, ends_sha256 string"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of node names from each conversation's turn digests."""
    for batch in batches:
        paths = []
        for digests in batch.column("digests").to_pylist():
            name, path = b"", []
            for digest in digests:
                name = hashlib.blake2b(name + digest, digest_size=NAME_BYTES).digest()
                path.append(name)
            paths.append(b"".join(path))
        yield pa.record_batch([batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("words")], ["conv_id", "path", "words"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, words)`` per conversation: its node names and each turn's word count."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turn = F.struct(F.col("turn").alias("turn"), digest.alias("digest"), words.alias("words"))
    said = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).alias("turn"))
        said = said.unionByName(every)
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))  # leaves nulls out
    lists = ordered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    return lists.mapInArrow(_chained, "conv_id long, path binary, words array<long>")


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards - 1`` keys that cut the sorted paths into parts with about as many turns."""
    fraction = min(1.0, shards * SAMPLES_PER_SHARD / max(paths.count(), 1))
    sample = sorted((r.path, r.conv_id) for r in paths.sample(fraction, 0).select("path", "conv_id").collect())
    if not sample:
        return []
    weights = np.cumsum([len(path) // NAME_BYTES + 1 for path, _ in sample])
    cuts = np.searchsorted(weights, weights[-1] * np.arange(1, shards) / shards)
    return [sample[i] for i in np.unique(cuts)]


def _names(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint64).reshape(-1, 2)


def _binary(names: np.ndarray, kept: np.ndarray) -> pa.Array:
    fixed = pa.Array.from_buffers(pa.binary(NAME_BYTES), len(names), [None, pa.py_buffer(np.ascontiguousarray(names).tobytes())])
    return pc.if_else(pa.array(kept), fixed.cast(pa.binary()), pa.scalar(None, pa.binary()))


class _Level:
    """The nodes of one depth within a shard, in the order of their paths."""

    def __init__(self, names: np.ndarray, parent: np.ndarray, low: np.ndarray, n: np.ndarray, words: np.ndarray, shared: np.ndarray):
        self.names, self.parent, self.low, self.n, self.words, self.shared = names, parent, low, n, words, shared
        self.children, self.leaves, self.saved = (np.zeros(len(n), np.int64) for _ in range(3))
        self.ends: dict[int, bytes] = {}

    def finish(self, above: _Level | None) -> None:
        """Complete the nodes that lie in this shard alone and add them to their parents."""
        own = ~self.shared
        self.leaves[own & (self.children == 0)] = 1
        self.saved[own] += ((self.n - 1) * self.words)[own]
        if above:
            for sums, values in ((above.children, 1), (above.leaves, self.leaves[own]), (above.saved, self.saved[own])):
                np.add.at(sums, self.parent[own], values)

    def rows(self, shard: int, depth: int, above: _Level | None) -> pa.RecordBatch:
        n, own = len(self.n), ~self.shared
        if above:
            parent_shared = above.shared[self.parent]
            parents = _binary(above.names[self.parent], parent_shared) if depth > 1 else pa.array([b""] * n, pa.binary())
            parent_low = pa.array(above.low[self.parent], mask=parent_shared)
        else:
            parents, parent_low = pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64())
        names = _binary(self.names, self.shared) if depth else pa.array([b""], pa.binary())
        ends = [self.ends.get(i) if shared else None for i, shared in enumerate(self.shared.tolist())]
        digests = [NO_ENDS if alone else None for alone in own.tolist()]
        for i, text in self.ends.items():
            if own[i]:
                digests[i] = hashlib.sha256(text).hexdigest()
        columns = [names, parents, pa.array([shard] * n, pa.int64()), self.low, pa.array([depth] * n, pa.int64()), parent_low]
        columns += [self.n, self.children, self.leaves, self.saved, self.words, pa.array(ends, pa.binary()), pa.array(digests, pa.string())]
        return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in NODES.split(", ")])


def _shard_nodes(shard: int, rows: pa.Table, borders: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard, whose ``rows`` are sorted by path and then by conversation.

    ``borders`` are the paths of the splitters on both sides: in this shard, only nodes on
    them can belong to the skeleton.
    """
    convs, paths = rows["conv_id"].to_numpy(), rows["path"].to_pylist()
    lengths = np.array([len(p) // NAME_BYTES for p in paths])
    first = np.cumsum(lengths) - lengths
    names, words = _names(b"".join(paths)), rows["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    texts = [b"%d" % c for c in convs.tolist()]

    root = _Level(np.zeros((1, 2), np.uint64), np.zeros(1, np.int64), convs.min(keepdims=True), np.array([len(convs)]), np.zeros(1, np.int64), np.ones(1, bool))
    levels, alive, node = [root], np.arange(len(convs)), np.zeros(len(convs), np.int64)
    while True:
        depth = len(levels) - 1
        ending = alive[lengths[alive] == depth]
        if len(ending):
            starts = np.flatnonzero(np.diff(node[ending], prepend=-1))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ending)], strict=True):
                levels[-1].ends[int(node[ending[a]])] = b",".join([texts[i] for i in ending[a:b].tolist()])
        alive = alive[lengths[alive] > depth]
        if not len(alive):
            break
        at = first[alive] + depth
        starts = np.flatnonzero(np.r_[True, (names[at[1:]] != names[at[:-1]]).any(axis=1)])
        own = names[at[starts]]
        shared = np.zeros(len(starts), bool)
        for border in borders:
            if len(border) > depth:
                shared |= (own == border[depth]).all(axis=1)
        sizes = np.diff(np.r_[starts, len(alive)])
        levels.append(_Level(own, node[alive[starts]], np.minimum.reduceat(convs[alive], starts), sizes, words[at[starts]], shared))
        node[alive] = np.repeat(np.arange(len(starts)), sizes)
    for depth in range(len(levels) - 1, -1, -1):
        levels[depth].finish(levels[depth - 1] if depth else None)
    for depth, level in enumerate(levels):
        yield level.rows(shard, depth, levels[depth - 1] if depth else None)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each shard; batches are sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if waiting and waiting[0].column("shard")[0].as_py() != numbers[a]:
                yield waiting[0].column("shard")[0].as_py(), pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield waiting[0].column("shard")[0].as_py(), pa.Table.from_batches(waiting)


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each skeleton node's conversations, whose parts come in order."""
    name, digest = None, None
    for batch in batches:
        done = []
        for own, part in zip(batch.column("name").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own == name:
                digest.update(b",")
            else:
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = own, hashlib.sha256()
            digest.update(part)
        yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["name", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def _finished_skeleton(partials: DataFrame) -> list[tuple]:
    """The skeleton's nodes with whole subtrees: ``(name, *RESULT without ends)``.

    There are at most as many as turns on all splitters' paths, however large the input.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    first = [F.first(c).alias(c) for c in ("parent", "depth", "n_words")]
    nodes = {r.name: r for r in partials.groupBy("name").agg(F.min("conv_id").alias("conv_id"), *first, *sums).collect()}
    below: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])
    rows = []
    for r in sorted(nodes.values(), key=lambda r: -r.depth):
        children, leaves, saved = (a + b for a, b in zip(below[r.name], (r.n_children, r.n_leaves, r.saved_tokens), strict=True))
        leaves, saved = leaves or 1, saved + (r.n_convs - 1) * r.n_words
        parent = nodes[r.parent].conv_id if r.depth else None
        rows.append((r.name, r.conv_id, r.depth, parent, r.n_convs, children, leaves, saved))
        if r.depth:
            below[r.parent] = [a + b for a, b in zip(below[r.parent], (1, leaves, saved), strict=True)]
    return rows


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name
    further ones by ``conv_id``, which count as members of the root if they have no turns.
    A node's members are the conversations starting with it. Columns: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (words that need not be processed again when openings are shared: per
    node of the subtree the members but one, times the words of its last text) and
    ``ends_sha256`` (SHA-256 of the ids of the conversations that end here, ascending, joined
    by commas).

    Turns are ordered by ``turn``, nulls first; repeated rows are turns of their own. Null
    roles and texts are empty. Rows without a ``conv_id`` belong to no conversation and are
    left out. An empty table gives an empty table. Other columns are ignored.
    """
    spark = turns.sparkSession
    folder = new_folder(spark, "conversation-trie")
    paths = stored(conversation_paths(turns, conversations), folder, "paths")
    total = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // shard_turns)
    splitters = spark.sparkContext.broadcast(_splitters(paths, shards))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(splitters.value, key) for key in keys], pa.int64()))

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _shards(batches):
            borders = [_names(path) for path, _ in splitters.value[max(shard - 1, 0) : shard + 1]]
            yield from _shard_nodes(shard, rows, borders)

    sharded = paths.mapInArrow(placed, "conv_id long, path binary, words array<long>, shard long").repartition(shards, "shard")
    nodes = stored(sharded.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(grown, NODES), folder, "nodes")

    partials = nodes.where("name IS NOT NULL")
    columns = [c for c in RESULT if c != "ends_sha256"]
    skeleton = spark.createDataFrame(_finished_skeleton(partials), "name binary, " + ", ".join(f"{c} long" for c in columns))
    parts = partials.where("ends IS NOT NULL").select("name", "shard", "ends")
    ends = parts.repartition("name").sortWithinPartitions("name", "shard").mapInArrow(_joined_ends, "name binary, ends_sha256 string")
    upper = skeleton.join(ends, "name", "left").select(*columns, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))

    above = F.broadcast(skeleton.select(F.col("name").alias("parent"), F.col("conv_id").alias("above")))
    lower = nodes.where("name IS NULL").join(above, "parent", "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(RESULT)
    return lower.unionByName(upper)
