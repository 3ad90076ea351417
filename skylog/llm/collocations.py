"""Phrases whose words stand together more often than their parts suggest.

Texts are parsed into chunks that begin where the words themselves say so, so repeated
passages give the same chunks wherever they stand. Each distinct chunk is kept once with
its frequency, and phrases are counted inside the distinct chunks. A chunk goes on for up
to ``longest - 1`` words of the next one, which lend their words to phrases that begin
before them but begin none of their own here: every phrase is counted exactly once.

Counting is exact. Filters of a fixed size only leave out phrases with a rare part, which
are rare themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylog.llm.stored import new_folder, stored

WORD, BLANK, PIECE_END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = PIECE_END
CHUNK_WORDS = 60
PORTION_BYTES = 2 << 20
FILTER_BITS = 1 << 26
_MIX = np.uint64(0x9E3779B97F4A7C15)


class SplitTexts:
    """The words of many texts: ``codes`` into ``distinct`` words, and where each word stands."""

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
        kinds = KINDS[raw]
        in_word = kinds == WORD
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        lengths = ends - starts
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        self.piece = np.searchsorted(np.flatnonzero(kinds == PIECE_END), starts)
        offsets = np.r_[0, np.cumsum(lengths)]
        letters = pa.py_buffer(raw[in_word].tobytes())
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.codes, self.distinct = words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.binary())
        hashes = [xxhash.xxh64_intdigest(w) for w in self.distinct.to_pylist()]
        self.hashes = np.array(hashes, np.uint64)
        # All words with one separator behind each, a newline where a piece ends.
        behind = np.zeros(len(raw), bool)
        behind[ends] = True
        self.joined = raw[in_word | behind]
        self.begins = offsets[:-1] + np.arange(len(starts))
        last = np.r_[self.piece[1:] != self.piece[:-1], True][: len(starts)]
        self.joined[self.begins + lengths] = np.where(last, ord("\n"), ord(" "))


def _language(documents: DataFrame) -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("und"))


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """All rows in turn, with about ``PORTION_BYTES`` of ``column`` at a time.

    Splitting takes some fifty bytes of memory for each byte of text.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths) // PORTION_BYTES, prepend=-1))
        for start, stop in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def _parsed(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    for batch in _portions(batches, "text"):
        split = SplitTexts([t or b"" for t in batch.column("text").to_pylist()])
        n = len(split.codes)
        if not n:
            continue
        # A chunk begins with a text, and where the hash of two words of one text says so.
        hashes, same_text = split.hashes[split.codes], split.text[1:] == split.text[:-1]
        opens = np.r_[True, ~same_text]
        window = (hashes[:-1] + np.uint64(3) * hashes[1:]) * _MIX >> np.uint64(32)
        opens[:-1] |= same_text & (window % np.uint64(CHUNK_WORDS) == 0)
        starts = np.flatnonzero(opens)
        stops = np.r_[starts[1:], n]
        lent = np.zeros(len(starts), np.int64)
        for more in range(longest - 1):
            at = stops + more
            lent += (at < n) & (split.piece[np.minimum(at, n - 1)] == split.piece[stops - 1])
        ends = np.r_[split.begins, len(split.joined)][stops + lent] - 1
        joined = split.joined.tobytes()
        chunks = [joined[a:b] for a, b in zip(split.begins[starts].tolist(), ends.tolist(), strict=True)]
        langs = batch.column("lang").take(pa.array(split.text[starts]))
        yield pa.record_batch([langs, pa.array(chunks, pa.binary()), pa.array(stops - starts)], ["lang", "chunk", "n_own"])


def parse(documents: DataFrame, longest: int) -> DataFrame:
    """The distinct chunks of all texts: ``(lang, chunk, n_own, times)``.

    Words are joined by spaces and pieces by newlines; phrases begin in the first ``n_own``.
    """
    texts = documents.select(_language(documents).alias("lang"), F.col("text").cast("binary").alias("text"))
    chunks = texts.mapInArrow(partial(_parsed, longest=longest), "lang string, chunk binary, n_own long")
    return chunks.groupBy("lang", "chunk", "n_own").agg(F.count("*").alias("times"))


def _buckets(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The place of each phrase in a filter, from the hashes of its language and words."""
    mixed = langs
    for word in words:
        mixed = (mixed ^ word) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(FILTER_BITS)).astype(np.int64)


def _language_hashes(langs: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(x.encode()) for x in langs.to_pylist()], np.uint64)


def _passes(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 6] >> (buckets & 63)) & 1 == 1


def _counted(batches: Iterator[pa.RecordBatch], sizes: range, filters: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """Phrases of ``sizes`` words with their counts, unless a filter knows a part to be rare.

    ``filters[k]`` holds the frequent phrases of ``k + 1`` words.
    """
    for batch in _portions(batches, "chunk"):
        split = SplitTexts(batch.column("chunk").to_pylist())
        if not len(split.codes):
            continue
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[split.text]
        lang_hash = _language_hashes(langs.dictionary)[lang]
        times, place = batch.column("times").to_numpy()[split.text], np.arange(len(split.codes))
        first = np.searchsorted(split.text, np.arange(batch.num_rows))
        begins = place - first[split.text] < batch.column("n_own").to_numpy()[split.text]
        frequent = [np.ones(len(place), bool)]  # by size, whether all parts of the phrase at a place may be frequent
        hashes = split.hashes[split.codes]
        for size, known in enumerate(filters, 1):
            whole = place[: len(place) - size + 1]
            passed = np.zeros(len(place), bool)
            passed[whole] = _passes(known.value, _buckets(lang_hash[whole], [hashes[whole + i] for i in range(size)]))
            frequent.append(passed)
        # Phrases get numbers that grow with them: a phrase is its beginning's number and one word more.
        at, number = place, lang.astype(np.int64)
        for size in range(1, sizes.stop):
            if size > 1:
                inside = at + size - 1 < len(place)
                at, number = at[inside], number[inside]
            kept = split.piece[at] == split.piece[at + size - 1]
            for part in range(1, min(size, len(filters)) + 1):
                kept &= frequent[part][at + size - part]
            if size == 1:
                kept &= begins
            at, number = at[kept], number[kept]
            number = number * len(split.distinct) + split.codes[at + size - 1]
            if size == 1 and size not in sizes:
                continue
            _, where, number = np.unique(number, return_index=True, return_inverse=True)
            if size not in sizes or not len(at):
                continue
            sums = np.bincount(number, times[at]).astype(np.int64)
            words = [split.distinct.take(pa.array(split.codes[at[where] + i])) for i in range(size)]
            phrases = pc.binary_join_element_wise(*words, b" ")
            named = langs.dictionary.take(pa.array(lang[at[where]]))
            yield pa.record_batch([named, phrases, pa.array([size] * len(where), pa.int32()), pa.array(sums)], ["lang", "phrase", "n_words", "n"])


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            split = [p.split(b" ") for p in batch.column("phrase").to_pylist()]
            words = [np.array([xxhash.xxh64_intdigest(w) for w in column], np.uint64) for column in zip(*split, strict=True)]
            yield pa.record_batch([pa.array(_buckets(_language_hashes(batch.column("lang")), words))], ["bucket"])


def _phrase_filter(phrases: DataFrame) -> Broadcast:
    """A filter of ``FILTER_BITS`` bits that passes all ``phrases`` (of one size) and few others."""
    buckets = phrases.select("lang", "phrase").mapInArrow(_filter_words, "bucket long")
    own = F.expr("bit_or(shiftleft(1L, cast(bucket & 63 AS int)))")
    found = buckets.groupBy(F.shiftright("bucket", 6).alias("at")).agg(own.alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bits)


def _frequent_phrases(chunks: DataFrame, longest: int, min_count: int, folder: str) -> DataFrame:
    """``(lang, phrase, n_words, n)`` of all phrases of one to ``longest`` words counted at
    least ``min_count`` times."""
    found, filters = [], []
    for sizes in (range(1, 2), range(2, 3), range(3, longest + 1)):
        counts = chunks.mapInArrow(partial(_counted, sizes=sizes, filters=list(filters)), "lang string, phrase binary, n_words int, n long")
        counts = counts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        found.append(stored(counts, folder, f"phrases-{sizes.start}"))
        filters.append(_phrase_filter(found[-1]) if sizes.start < 3 else None)
    return found[0].unionByName(found[1]).unionByName(found[2]).withColumn("phrase", F.col("phrase").cast("string"))


def collocations(documents: DataFrame, min_count: int = 100, per_language: int = 2000, longest: int = 5) -> DataFrame:
    """The strongest phrases of two to ``longest`` words of each language.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``. ``a`` is how often the phrase
    occurs, at least ``min_count``; ``l`` and ``r`` are the counts of its two parts and ``n``
    is the language's number of words. The score, ``floor(1000 * a * n / (l * r))``, is that
    of the cut that explains the phrase best, the first of equals. A phrase that never occurs
    outside one longer phrase is left out. Each language keeps its first ``per_language`` by
    score, then count, then phrase.

    A-Z are lower-cased. Words are parted by spaces and tabs; phrases never cross any of
    ``.,;:!?`` or a line end. Null texts have no words, and a null ``lang`` is ``und``.
    Repeated rows count each time. An empty table gives an empty table.
    """
    folder = new_folder(documents.sparkSession, "collocations")
    chunks = stored(parse(documents, longest), folder, "chunks")
    words = chunks.groupBy("lang").agg(F.sum(F.col("n_own") * F.col("times")).alias("n"))
    counts = stored(_frequent_phrases(chunks, longest, min_count, folder), folder, "phrases")

    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    # If a longer phrase holds this one each time, so does one that is longer by one word.
    inner = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))
    held = phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = phrases.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    cuts = alone.join(words, "lang").select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - n_words)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Products may pass 64 bits.
    score = F.expr("(1000 * cast(a AS decimal(16)) * cast(n AS decimal(16))) div (cast(l AS decimal(16)) * cast(r AS decimal(16)))")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "n", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
