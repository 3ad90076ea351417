"""The training-data operators applied to stored tables.

Each job takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` and returns one
row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylog.llm.chat_format import format_conversations, formatted_text, loss_text, read_turns
from skylog.llm.collocations import collocations
from skylog.llm.curve_packing import pack_along_curve
from skylog.llm.decontamination import find_benchmark_leaks
from skylog.llm.language_id import fit_language_filter, held_out, identify_languages
from skylog.llm.line_dedup import drop_common_lines
from skylog.llm.passage_dedup import drop_repeated_passages
from skylog.llm.personal_data import BASE_KINDS, find_personal_data
from skylog.llm.quality_rules import judged, robust_estimates, with_statistics
from skylog.llm.simhash_dedup import near_duplicate_groups
from skylog.llm.stored import new_folder, stored
from skylog.llm.token_counts import count_tokens
from skylog.llm.warc import archive_pages, new_archive_folder, page_of, read_archives
from skylog.sources.tables import read_table


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many of them ten or more documents share,
    and a digest of the text without those."""
    kept = drop_common_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint over three-word shingles and the group of
    documents linked to it by two or fewer differing bits."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the counts that the quality rules use and whether it is kept."""
    documents = read_table(spark, base_dir, "documents")
    measured = with_statistics(documents.select("doc_id", "text", "lang", "source")).drop("text")
    measured = stored(measured, new_folder(spark, "statistics"), "documents")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged(measured, robust_estimates(measured)).select(*columns)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, where personal data lies, with counts and a digest of the certain kinds."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def joined(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(texts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its language as learned from two thirds of the labelled documents."""
    documents = read_table(spark, base_dir, "documents")
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    known = fit_language_filter(documents.where(learned))
    found = identify_languages(documents, known)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, each with the item and how much of it."""
    return find_benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def web_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, read those back, and say of each page how it was kept."""
    pages = read_table(spark, base_dir, "pages")
    records = read_archives(archive_pages(pages, new_archive_folder(pages)))
    read = F.when(F.col("record_type") == "response", F.sha2("payload", 256))
    return records.select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(read, F.replace("payload_digest", F.lit("sha256:"), F.lit(""))).alias("payload_digest"),
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: per conversation, its turns and the text
    under the loss mask as digests."""
    formatted = format_conversations(conversations)
    formatted = formatted.select("conv_id", formatted_text().alias("formatted"), loss_text().alias("loss"))
    read = formatted.select("conv_id", "formatted", "loss", read_turns("formatted").alias("turns"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def curve_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into 4096-token sequences.
    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_along_curve(read_table(spark, base_dir, "documents"), tokenizer, sequence_tokens=4096, end_id=2)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words it has, how many lie in 50-word passages that an earlier
    document has too, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, base_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it is longer than 2048 tokens.
    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer, new_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur 100 times or more."""
    return collocations(read_table(spark, base_dir, "documents"), min_count=100, per_language=2000)
