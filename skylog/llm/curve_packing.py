"""Packing documents into training sequences along a space-filling curve.

Each document's token counts are hashed into a short vector and projected to three
dimensions; the place of that point on a Hilbert curve is its sort key, so documents with
similar words are neighbours. All documents, in that order, form one stream of tokens that
is cut every ``sequence_tokens``: only the last sequence of the corpus can need padding.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylog.llm.stored import new_folder, stored

BUCKETS = 64
AXES = 3
BITS = 16
CACHED_WORDS = 500_000
TOGETHER = 500
BETWEEN = "\u0001"
FLUSH_BYTES = 16 << 20


class WordTokenizer:
    """Token ids of texts, remembering those of words.

    For vocabularies whose pre-tokenizer drops white space, as the ids of a text are then
    those of its words one after the other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        upper, lower = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in "Aa")
        self.lower_case = upper == lower
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = self._encoded([b".", b","])

    def _encoded(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word. They are encoded as one text with a control character between
        them, which costs far less than a call for each."""
        text = f" {BETWEEN} ".join([w.decode() for w in words])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        cuts = np.flatnonzero(ids == self.between[0])
        if len(self.between) != 1 or len(cuts) != len(words) - 1:  # a word holds that character itself
            each = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            return {w: np.array(e.ids, self.dtype).tobytes() for w, e in zip(words, each, strict=True)}
        raw, size = ids.tobytes(), ids.itemsize
        starts, ends = [0, *((cuts + 1) * size).tolist()], [*(cuts * size).tolist(), len(raw)]
        return {w: raw[a:b] for w, a, b in zip(words, starts, ends, strict=True)}

    def ids(self, texts: list[bytes], end_id: int) -> list[np.ndarray]:
        """The ids of each text and then ``end_id``."""
        # Special tokens keep their case.
        texts = [text.lower() if self.lower_case and b"<|" not in text else text for text in texts]
        split = [text.split() for text in texts]
        known = self.known
        new = set().union(*split).difference(known)
        if new:
            # A full stop or comma after a letter or digit is always a token group of its own.
            stems = {w: w[:-1] for w in new if w[-1:] in (b".", b",") and w[-2:-1].isalnum()}
            found = self._encoded(list({stems.get(w, w) for w in new}.difference(known)) or [b"."])
            for word, stem in stems.items():
                found[word] = (found.get(stem) or known[stem]) + known[word[-1:]]
            if len(known) + len(new) <= CACHED_WORDS:
                known.update(found)
            else:  # the memory is full: what it lacks serves these texts only
                known = ChainMap(known, found)
        last = np.array([end_id], self.dtype).tobytes()
        return [np.frombuffer(b"".join([known[w] for w in words]) + last, self.dtype) for words in split]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker and vocabulary."""
    return WordTokenizer(path)


def curve_points(ids: list[np.ndarray]) -> np.ndarray:
    """A cell of the ``AXES``-dimensional grid per document, from its hashed token counts."""
    vectors = np.empty((len(ids), BUCKETS))
    for row, own in zip(vectors, ids, strict=True):
        buckets = (own.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(26)
        row[:] = np.sqrt(np.bincount(buckets, minlength=BUCKETS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = np.random.default_rng(0).standard_normal((BUCKETS, AXES))
    axes, _ = np.linalg.qr(axes)
    return ((vectors @ axes + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each grid cell on the Hilbert curve (by Skilling's transposed axes)."""
    x = [points[:, i].copy() for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            inverted = (x[i] >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | (((axis ^ turned) >> bit) & 1)
    return keys


def _tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = []
            for start in range(0, batch.num_rows, TOGETHER):
                texts = batch.column("text").slice(start, TOGETHER).to_pylist()
                ids += tokenizer.ids([t or b"" for t in texts], end_id)
            cols = {
                "row": batch.column("row"),
                "doc_id": batch.column("doc_id"),
                "place": pa.array(hilbert_keys(curve_points(ids))),
                "n": pa.array([len(x) for x in ids], pa.int64()),
                "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
            }
            yield pa.record_batch(cols)

    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(run, "row long, doc_id long, place long, n long, ids binary")


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = before + np.cumsum(batch.column("n").to_numpy())
        starts = pa.array(ends - batch.column("n").to_numpy())
        before = int(ends[-1]) if len(ends) else before
        parts = pa.array([part] * batch.num_rows, pa.int32())
        yield pa.record_batch([batch.column("row"), batch.column("n"), parts, starts], ["row", "n", "part", "within"])


def pack_along_curve(
    documents: DataFrame, tokenizer_path: str, sequence_tokens: int = 4096, end_id: int = 2
) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    ``end_id`` that ends each document), ``sequence_id`` and ``offset`` there.

    Null and empty texts are a single ``end_id``. Repeated rows and ids are packed once each.
    ``tokenizer_path`` must be readable by the executors and name a vocabulary whose
    pre-tokenizer drops white space.
    """
    folder = new_folder(documents.sparkSession, "packing")
    tokens = stored(_tokenized(documents, tokenizer_path, end_id), folder, "tokens")
    # Only keys and lengths are sorted; ties of the key are spread by row.
    ordered = tokens.select("place", "row", "n").repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    placed = stored(ordered.select("row", "n").mapInArrow(_running, "row long, n long, part int, within long"), folder, "order")
    # One row per partition of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    positions = placed.join(F.broadcast(parts), "part").select("row", (F.col("base") + F.col("within")).alias("at"))
    dtype = word_tokenizer(tokenizer_path).dtype

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows, size = [], 0
        for batch in batches:
            for doc_id, at, raw in zip(*(batch.column(c) for c in ("doc_id", "at", "ids")), strict=True):
                doc_id, at, ids = doc_id.as_py(), at.as_py(), np.frombuffer(raw.as_py(), dtype)
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(at + start, sequence_tokens)
                    piece = ids[start : start + sequence_tokens - offset].astype("<u4").tobytes()
                    rows.append((doc_id, start, len(piece) // 4, piece, len(ids), sequence, offset))
                    start += len(piece) // 4
                    size += len(piece)
                if size > FLUSH_BYTES:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return tokens.select("row", "doc_id", "ids").join(positions, "row").select("doc_id", "at", "ids").mapInArrow(cut, schema)
