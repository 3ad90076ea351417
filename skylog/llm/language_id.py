"""Language identification with a Bloom filter sliced by language.

The filter has one word per slot with one bit per language. The words at an n-gram's slots,
combined by AND, name all languages that hold the n-gram in one lookup. A document's score
for a language is the share of its n-grams found there, less what the fill of the
language's slice yields by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
SLOT_BITS = 20
PROBES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
SPACE = 32


class LanguageFilter(NamedTuple):
    """``slots`` has one row per slot and one 64-bit word per 64 languages."""

    languages: list[str]
    slots: np.ndarray
    by_chance: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> np.ndarray:
    """Hashes of the runs of four letters of ``text`` in lower case, repeats included; what
    stands between words counts as one space. Empty if there is no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    points = np.where(letter, points, SPACE)[letter | np.r_[False, letter[:-1]]]
    points = np.r_[SPACE, points, SPACE, SPACE].astype(np.uint64)
    grams = points[: 1 - GRAM]
    for i in range(1, GRAM):
        grams = (grams << np.uint64(16)) ^ (grams >> np.uint64(48)) ^ points[i : len(points) - GRAM + 1 + i]
    return grams


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams ^ (grams >> np.uint64(29))) * probe) >> np.uint64(64 - SLOT_BITS) for probe in PROBES]


def fit_language_filter(
    labelled: DataFrame, docs_per_language: int = 1000, min_share: float = 0.01
) -> LanguageFilter:
    """Learn from ``labelled`` rows with ``text`` and ``lang``; nulls are left out.

    About ``docs_per_language`` documents of each language, drawn at random with a fixed
    seed, are read; an n-gram belongs to a language if at least the share ``min_share`` of
    its documents hold it. One row per language and one bit per slot and language reach the
    driver, however large the corpus is.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    sample = labelled.sampleBy("lang", {x: min(1.0, docs_per_language / n) for x, n in counts.items()}, seed=7)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                own = np.unique(letter_grams(text.as_py())).view(np.int64)
                yield pa.record_batch([pa.array([lang] * len(own), pa.string()), pa.array(own)], ["lang", "gram"])

    held = sample.mapInArrow(grams, "lang string, gram long").groupBy("lang", "gram").count()
    least = F.lit(0.0)
    for lang, n in counts.items():
        least = F.when(F.col("lang") == lang, F.lit(max(2.0, min_share * min(n, docs_per_language)))).otherwise(least)

    def slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot in _slots(batch.column("gram").to_numpy(zero_copy_only=False).view(np.uint64)):
                yield pa.record_batch([batch.column("lang"), pa.array(slot.view(np.int64))], ["lang", "slot"])

    table = np.zeros((1 << SLOT_BITS, -(-max(1, len(languages)) // 64)), np.uint64)
    bits = held.where(F.col("count") >= least).mapInArrow(slots_of, "lang string, slot long").distinct().toArrow()
    number = {lang: i for i, lang in enumerate(languages)}
    own = np.fromiter((number[x] for x in bits.column("lang").to_pylist()), np.int64, bits.num_rows)
    at = (bits.column("slot").to_numpy(), own // 64)
    np.bitwise_or.at(table, at, np.uint64(1) << (own % 64).astype(np.uint64))
    fill = np.bincount(own, minlength=len(languages)) / len(table)
    return LanguageFilter(languages, table, fill ** len(PROBES))


def shares(grams: np.ndarray, known: LanguageFilter) -> np.ndarray:
    """For each language, the share of ``grams`` it holds, corrected for chance hits."""
    first, *others = (known.slots[s] for s in _slots(grams))
    for more in others:
        first = first & more
    hits = np.array(
        [np.count_nonzero(first[:, i // 64] & np.uint64(1 << (i % 64))) for i in range(len(known.languages))], float
    )
    return np.clip((hits / len(grams) - known.by_chance) / (1 - known.by_chance + 1e-9), 0, 1)


def identify_languages(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``documents``, from the whole text alone.

    The score is the winner's part of all languages' shares. A null text, one without a
    letter, and any text when no language was learned get ``und`` and 0. Where no n-gram is
    known, or languages tie, the alphabetically first wins.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(known)

    def predict(text: str | None) -> tuple[str, float]:
        known = shipped.value
        grams = letter_grams(text)
        if not len(grams) or not known.languages:
            return "und", 0.0
        found = shares(grams, known)
        best = int(np.argmax(found))
        return known.languages[best], float(found[best] / max(found.sum(), 1e-9))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                lang, score = predict(text.as_py())
                langs.append(lang)
                scores.append(score)
            cols = [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(cols, ["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
