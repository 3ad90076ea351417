"""Counting tokens with a cache of digests.

Counts are stored under two digests: that of the tokenizer (its file and its library's
version) names a table, that of the normalised text is the key in it. Only texts that the
table lacks are encoded, each distinct one once; their counts are appended to the table,
and every document then finds its count there. Texts are moved only when they are encoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylog.llm.curve_packing import word_tokenizer
from skylog.llm.stored import new_folder, stored
from skylog.sources.catalog import TableCatalog

TOGETHER = 500
BROADCAST_DIGESTS = 100_000


def tokenizer_version(path: str) -> str:
    """A digest of everything that decides a count besides the text."""
    with open(path, "rb") as f:
        own = hashlib.file_digest(f, "sha256").hexdigest()
    return hashlib.sha256(f"{own} {tokenizers.__version__} {sentencepiece.__version__}".encode()).hexdigest()


def ignores_white_space(path: str) -> bool:
    """Whether the tokens of a text are those of its words, however they are set apart."""
    if path.endswith(".model"):
        return False
    tokenizer = tokenizers.Tokenizer.from_file(path)
    spaced, a, b = (tokenizer.encode(x, add_special_tokens=False).ids for x in (" a \n\t b ", "a", "b"))
    return spaced == a + b


@cache
def token_counter(path: str) -> Callable[[list[bytes]], list[int]]:
    """A function from texts to their numbers of tokens, without begin and end tokens."""
    if path.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode([t.decode() for t in texts], num_threads=1)]
    if ignores_white_space(path):
        words = word_tokenizer(path)
        return lambda texts: [len(ids) - 1 for ids in words.ids(texts, 0)]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]


def _encoded(texts: DataFrame, path: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path)
        for batch in batches:
            counts: list[int] = []
            for start in range(0, batch.num_rows, TOGETHER):
                counts += count(batch.column("content").slice(start, TOGETHER).to_pylist())
            yield pa.record_batch([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", F.col("content").cast("binary").alias("content")).mapInArrow(run, "digest binary, n_tokens long")


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_folder: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per row of ``documents``.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library or a ``.model`` file
    of sentencepiece that driver and executors can read. Counts are those of the library
    without begin and end tokens, truncation or padding. ``cache_folder`` holds the counts of
    earlier calls and gets the new ones; it may be shared by any number of tokenizers and
    concurrent calls.

    A null text counts as empty: no bytes, no tokens. Repeated rows and ids each keep their
    row, and null ids stay null. Other columns are ignored. An empty table gives an empty one.
    """
    spark = documents.sparkSession
    known, table = TableCatalog(spark, cache_folder), f"tokens-{tokenizer_version(tokenizer_path)}"
    text = F.coalesce("text", F.lit(""))
    content = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if ignores_white_space(tokenizer_path) else text
    texts = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("content", 256)))

    folder = new_folder(spark, "token-counts")
    digests = stored(texts.select("doc_id", "n_bytes", "digest"), folder, "digests")
    distinct = digests.select("digest").distinct()
    if known.exists(table):
        distinct = distinct.join(known.read(table), "digest", "left_anti")
    missing = stored(distinct, folder, "missing")
    # Few misses pick their texts where they lie; many meet them after copies are merged.
    wanted = texts.select("digest", "content")
    if missing.count() <= BROADCAST_DIGESTS:
        wanted = wanted.join(F.broadcast(missing), "digest", "left_semi")
    wanted = wanted.groupBy("digest").agg(F.first("content").alias("content")).join(missing, "digest", "left_semi")
    known.write_load(_encoded(wanted, tokenizer_path), table, known.load_name("counts"))

    # Concurrent calls may both have added a digest.
    counts = known.read(table).join(digests.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(stored(counts, folder, "counts"), "digest").select("doc_id", "n_bytes", "n_tokens")
