"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it kept, and
returns a DataFrame; all but the last return the columns of ``documents``. ``run`` writes
every stage's result to a new folder under the session's shared folder and reads it back,
so a failure repeats at most one stage's tasks.

An empty table stays empty in every stage, and any other columns of ``documents`` are carried
along, whatever their names. A null language or source is a group of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylog.llm.curve_packing import pack_along_curve
from skylog.llm.decontamination import find_benchmark_leaks
from skylog.llm.line_dedup import drop_common_lines
from skylog.llm.quality_rules import judged, robust_estimates, with_statistics
from skylog.llm.simhash_dedup import near_duplicate_groups
from skylog.llm.stored import new_folder, stored
from skylog.sources.tables import read_table

USED = ["doc_id", "text", "lang", "source"]


def _carried(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage looks at in one, so that their names never clash."""
    rest = [c for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(*rest).alias("rest"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``_carried`` had, with ``n_chars`` after the text as it is now."""
    own = {"n_chars": F.char_length("text").cast("long")}
    return docs.select(*[F.col(c) if c in USED else own.get(c, F.col("rest")[c]).alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts have too few words and
    go; repeated rows and rows without a ``doc_id`` are each judged like any other."""
    measured = with_statistics(_carried(docs))
    light = with_statistics(docs.select("text", "lang", "source")).drop("text")
    light = stored(light, new_folder(spark, "statistics"), "documents")
    return judged(measured, robust_estimates(light)).where("kept").transform(_restored, docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the text.

    Every row stays, if need be with an empty text, which a null one becomes. Each row counts
    as a document, repeated ones included."""
    return _restored(drop_common_lines(_carried(docs), min_docs=10), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Null, empty and blank texts are copies of each other. Ids are taken to be unique: rows
    without one stay, and so do all rows that share a group's smallest id."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    copies = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts hold none. All rows with the id of such a document go; rows without an
    id are told apart by their texts."""
    key = F.coalesce("doc_id", F.xxhash64("text"))
    leaks = find_benchmark_leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, key == leaked["_leaked"], "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences, similar ones next to each other.

    A null or empty text is packed as its end token alone; repeated rows are each packed."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_along_curve(docs, tokenizer, sequence_tokens=4096, end_id=2)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
