"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes. Two fingerprints that differ in at most ``max_bits`` bits
agree in at least ``8 - max_bits`` byte positions, so the inverted index holds one entry
per fingerprint for every choice of that many positions and the bytes found there. A pair
that meets in a list has reached the guaranteed minimum of shared positional bytes; its
bit distance is then verified. (Lists of single bytes would each hold a 256th of the
corpus; lists of whole minimum sets stay short however large the corpus is.)
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.llm.components import connected_components
from skylog.llm.stored import new_folder, stored

SEED = 42
LONG_LIST = 64
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of every shingle of ``text``, repeats included, as unsigned 64-bit numbers.

    Words are separated by ASCII white space, A-Z are lower-cased, and the words of a
    shingle are joined by one space. A text with fewer words is one shingle; one without
    words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)]), ">u8").astype(
        np.uint64
    )


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of ``hashes``; zero for none."""
    counts = np.zeros((8, 8), np.int64)  # by bit within its byte, by byte
    blocks = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    blocks[: len(hashes)] = hashes
    blocks = blocks.reshape(-1, 255)  # sums of up to 255 bits fit a byte, so eight are added at once
    for bit in range(8):
        lanes = ((blocks >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    majority = 2 * counts > len(hashes)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if majority[bit, byte])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` per row of ``documents``; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(t.as_py() or b"", shingle_words)) for t in batch.column("text")]
            fps = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), fps], ["doc_id", "fp"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def _links_in_short_lists(lists: np.ndarray, fps: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Verified links between neighbours at every distance within equal ``lists`` numbers."""
    found = []
    for step in range(1, len(fps)):
        same = np.flatnonzero(lists[step:] == lists[:-step])
        if not len(same):
            break
        a, b = fps[same], fps[same + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append(np.stack([a[near], b[near]]))
    return found


def _links_in_long_list(fps: np.ndarray, free: list[int], max_bits: int) -> list[np.ndarray]:
    """Verified links of one long list, by looking up each possible difference.

    Only the bytes ``free`` differ within the list, so a partner is found by flipping each
    choice of up to ``max_bits`` of their bits: linear in the list, without all its pairs.
    """
    bits = [8 * byte + bit for byte in free for bit in range(8)]
    found = []
    for n in range(1, max_bits + 1):
        for flipped in combinations(bits, n):
            partner = fps ^ np.uint64(sum(1 << b for b in flipped))
            at = np.minimum(np.searchsorted(fps, partner), len(fps) - 1)
            hit = (fps[at] == partner) & (fps < partner)
            found.append(np.stack([fps[hit], partner[hit]]))
    return found


def near_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints at most ``max_bits`` bits apart.

    ``fps`` has one column ``fp`` without repeats.
    """
    free_bytes = [list(c) for c in combinations(range(8), max_bits)]
    masks = [~sum(0xFF << (8 * b) for b in free) & (2**64 - 1) for free in free_bytes]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    entries = [F.struct(F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]
    index = fps.select("fp", F.explode(F.array(*entries)).alias("entry")).select("entry.positions", "entry.shared", "fp")

    def verified(positions: np.ndarray, shared: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (positions[1:] != positions[:-1]) | (shared[1:] != shared[:-1])])
        sizes = np.diff(np.r_[starts, len(fp)])
        lists = np.repeat(np.arange(len(starts)), sizes)
        short = np.repeat((sizes > 1) & (sizes <= LONG_LIST), sizes)
        found = _links_in_short_lists(lists[short], fp[short], max_bits)
        for at in np.flatnonzero(sizes > LONG_LIST):
            own = np.sort(fp[starts[at] : starts[at] + sizes[at]])
            found += _links_in_long_list(own, free_bytes[positions[starts[at]]], max_bits)
        links = np.unique(np.concatenate([np.empty((2, 0), np.uint64), *found], axis=1), axis=1).view(np.int64)
        return pa.record_batch([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A list may go on in the next batch: its rows wait. It has at most 256**max_bits.
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("positions", "shared", "fp")]
            cols[2] = cols[2].view(np.uint64)
            if waiting is not None:
                cols = [np.concatenate(x) for x in zip(waiting, cols, strict=True)]
            last = (cols[0] == cols[0][-1]) & (cols[1] == cols[1][-1])
            whole = int(np.argmax(last))
            waiting = [c[whole:] for c in cols]
            if whole:
                yield verified(*(c[:whole] for c in cols))
        if waiting is not None:
            yield verified(*waiting)

    lists = index.repartition("positions", "shared").sortWithinPartitions("positions", "shared")
    return lists.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``(doc_id, fp, component_id)`` per row of ``documents``; ``component_id`` is the
    smallest doc_id that can be reached over links, the row's own included.

    Null, empty and blank texts have fingerprint zero and link like any other. Rows with the
    same id or text each keep their row. A null doc_id stays null and never names a group
    unless the whole group has none. ``max_bits`` may be 1 to 3.
    """
    folder = new_folder(documents.sparkSession, "simhash")
    fps = stored(fingerprints(documents, shingle_words), folder, "fingerprints")
    smallest = fps.groupBy("fp").agg(F.min("doc_id").alias("low"))
    links = stored(near_fingerprints(smallest.select("fp"), max_bits), folder, "near")
    linked = connected_components(links, folder)
    groups = smallest.join(linked, smallest["fp"] == linked["node"], "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    groups = stored(groups, folder, "groups")
    names = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    by_fingerprint = groups.join(names, "root").select("fp", "component_id")
    return fps.join(by_fingerprint, "fp").select("doc_id", "fp", "component_id")
