"""Quality rules: simple limits, and robust outliers per language and source.

Every document gets a vector of length-independent statistics. For each group of language
and source, the mean and covariance of the most concentrated three quarters of its vectors
(the minimum-covariance-determinant estimate) say what is usual there; a document far from
it by Mahalanobis distance is rejected. The estimates are found by concentration steps,
each of which is one grouped aggregation over all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylog.llm.stored import new_folder, stored
from skylog.llm.text_statistics import text_statistics

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# Spread that a statistic has in short clean texts anyway, for: log of the mean word length,
# symbols per character, shares of repeated lines and of repeated words. Most texts have no
# symbols or repeats at all, which alone would make any of them an outlier.
USUAL_SPREAD = [0.03, 0.01, 0.15, 0.15]
CORE = 0.75
# Makes the covariance of a normal distribution's inner 75 % that of the whole (4 dimensions).
CORE_SCALE = 1.486
DIM = len(USUAL_SPREAD)
PAIRS = [(i, j) for i in range(DIM) for j in range(i, DIM)]


def with_statistics(documents: DataFrame, repeat_window: int = 8) -> DataFrame:
    """All columns of ``documents`` and the counts named in ``STATISTICS``, which replace
    columns of those names. A null text has no words."""
    documents = documents.drop(*STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py(), repeat_window) for t in batch.column("text")]
            for name, values in zip(STATISTICS, np.array(rows, np.int64).reshape(-1, len(STATISTICS)).T, strict=True):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema] + [f"{c} long" for c in STATISTICS]
    return documents.mapInArrow(run, ", ".join(schema))


def _vector() -> Column:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return F.array(
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(0.5))),
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
    )


def _distance(x: str, centre: str, shape: str) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under the inverse covariance ``shape``."""
    off = [F.col(x)[i] - F.col(centre)[i] for i in range(DIM)]
    return sum(((1 if i == j else 2) * F.col(shape)[DIM * i + j] * off[i] * off[j] for i, j in PAIRS), F.lit(0.0))


def _inverse(spread: np.ndarray) -> list[float]:
    return np.linalg.inv(spread.reshape(DIM, DIM) + np.diag(np.square(USUAL_SPREAD))).ravel().tolist()


def _concentrated(rings: pd.DataFrame) -> pd.DataFrame:
    """New estimates of one group from sums over rings of equal distance: the inner rings
    that together hold the core share of its documents."""
    rings = rings.sort_values("ring")
    counts = rings["n"].to_numpy()
    inner = rings[np.r_[0, np.cumsum(counts)[:-1]] < CORE * counts.sum()]
    n = inner["n"].sum()
    centre = inner[[f"s{i}" for i in range(DIM)]].to_numpy().sum(axis=0) / n
    spread = np.empty((DIM, DIM))
    for i, j in PAIRS:
        spread[i, j] = spread[j, i] = CORE_SCALE * (inner[f"p{i}{j}"].sum() / n - centre[i] * centre[j])
    found = {"usual": rings["usual"].iloc[0], "n": counts.sum(), "centre": centre.tolist(), "spread": spread.ravel().tolist()}
    return pd.DataFrame([found | {"shape": _inverse(spread)}])


def _blended(own: DataFrame, wider: DataFrame, prior: int) -> DataFrame:
    """``own`` estimates, each drawn towards that of its ``wider`` group as if ``prior`` more
    documents lay there."""
    wider = wider.select(F.col("usual").alias("wider"), F.col("centre").alias("_centre"), F.col("spread").alias("_spread"))

    def drawn(column: str) -> Column:
        return F.zip_with(column, f"_{column}", lambda a, b: (F.col("n") * a + prior * b) / (F.col("n") + prior)).alias(column)

    kept = [c for c in own.columns if c not in ("wider", "centre", "spread")]
    return own.join(wider, "wider").select(*kept, drawn("centre"), drawn("spread"))


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(shape=[_inverse(np.array(s)) for s in batch["spread"]]).drop(columns="spread")


def robust_estimates(measured: DataFrame, prior: int = 100, steps: int = 4) -> DataFrame:
    """Where the documents of each language and source usually lie.

    ``measured`` has ``lang``, ``source`` and the statistics, and should be a stored table,
    as each step reads it. Each group's estimate is blended with that of its language, and that
    with the whole corpus's, which count like ``prior`` documents: small groups follow the wider
    ones, large ones speak for themselves. Returns ``(lang, source, centre, shape)``; only
    groups without any words have no row.
    """
    folder = new_folder(measured.sparkSession, "quality")
    known = measured.where("n_words > 0").select("lang", "source", _vector().alias("x"))

    def named(level: str, *columns: str) -> Column:
        return F.to_json(F.struct(F.lit(level).alias("of"), *columns))

    source, language, corpus = named("source", "lang", "source"), named("language", "lang"), named("corpus")
    vectors = stored(known.select(F.explode(F.array(source, language, corpus)).alias("usual"), "x"), folder, "vectors")
    medians = [F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(DIM)]
    start = np.diag(1 / np.square(USUAL_SPREAD)).ravel().tolist()
    estimates = vectors.groupBy("usual").agg(*medians).select(
        "usual",
        F.array(*[f"m{i}" for i in range(DIM)]).alias("centre"),
        F.array(*[F.lit(v) for v in start]).alias("shape"),
    )
    estimates = stored(estimates, folder, "start")
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(DIM)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}{j}") for i, j in PAIRS]
    for step in range(steps):
        ring = F.floor(20 * F.log(_distance("x", "centre", "shape") + F.lit(1e-3)))
        rings = vectors.join(estimates.select("usual", "centre", "shape"), "usual").groupBy("usual", ring.alias("ring"))
        rings = rings.agg(F.count("*").alias("n"), *sums, *products)
        new = rings.groupBy("usual").applyInPandas(
            _concentrated, "usual string, n long, centre array<double>, spread array<double>, shape array<double>"
        )
        estimates = stored(new, folder, f"step-{step}")

    found = estimates.drop("shape")
    groups = known.select("lang", "source", source.alias("usual"), language.alias("wider")).distinct()
    languages = known.select(language.alias("usual"), corpus.alias("wider")).distinct()
    languages = _blended(languages.join(found, "usual"), found, prior)
    blended = _blended(groups.join(found, "usual"), languages, prior).select("lang", "source", "centre", "spread")
    types = {f.name: f.dataType.simpleString() for f in measured.schema}
    schema = f"lang {types['lang']}, source {types['source']}, centre array<double>, shape array<double>"
    return blended.mapInPandas(_inverted, schema)


def judged(
    measured: DataFrame, estimates: DataFrame, min_words: int = 20, max_repeated: float = 0.3, max_distance: float = 25.0
) -> DataFrame:
    """All columns of ``measured`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than the share ``max_repeated``
    of them in repeated runs. ``kept``: not that, and the squared distance from the usual is
    at most ``max_distance`` (a normal vector exceeds 25 once in 20,000 times).
    """
    measured = measured.drop("base_failed", "kept")
    where = estimates.toDF("_lang", "_source", "_centre", "_shape")
    same = measured["lang"].eqNullSafe(where["_lang"]) & measured["source"].eqNullSafe(where["_source"])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    joined = measured.join(where, same, "left").withColumns({"base_failed": failed, "_x": _vector()})
    usual = F.coalesce(_distance("_x", "_centre", "_shape") <= max_distance, F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).drop(*where.columns, "_x")
