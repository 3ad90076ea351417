"""Token counts against the libraries' own, and what the cache keeps."""

import os

import pytest
import sentencepiece
from invented import DOCUMENTS, document, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylog.llm.token_counts import count_tokens, tokenizer_version
from skylog.sources.catalog import TableCatalog

SPECIAL = ["<|endoftext|> and <|ENDOFTEXT|>", "a b\x85c \x1cd", "I'll\n\nit's  3,000.5", "é ́x", "\x01 \x00 a"]


def own_count(path):
    if path.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(pieces.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_of_the_library(spark, documents, tmp_path, name):
    more = spark.createDataFrame([document(200 + i, text) for i, text in enumerate(SPECIAL)], DOCUMENTS)
    every = documents.where("doc_id <> 97").unionByName(more)
    got = count_tokens(every, vocabulary(name), str(tmp_path)).collect()
    count = own_count(vocabulary(name))
    want = [(r.doc_id, len((r.text or "").encode()), count(r.text or "")) for r in every.collect()]
    assert sorted(map(tuple, got)) == sorted(want)


def test_known_texts_are_not_encoded_again(spark, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    first = spark.createDataFrame([document(1, prose(1, 30)), document(2, prose(1, 30).replace("\n", "  ")), document(None, None)], DOCUMENTS)
    count_tokens(first, path, str(tmp_path))
    cache, table = TableCatalog(spark, str(tmp_path)), f"tokens-{tokenizer_version(path)}"
    assert cache.read(table).count() == 2  # white space makes no difference to this tokenizer

    # Counts changed in the cache show that they are read from there; a second copy is harmless.
    cache.write_load(cache.read(table).withColumn("n_tokens", F.col("n_tokens") + 5000), table, "changed")
    more = first.unionByName(spark.createDataFrame([document(3, prose(2, 30))], DOCUMENTS)).withColumn("digest", F.lit("own"))
    got = {r.doc_id: r.n_tokens for r in count_tokens(more, path, str(tmp_path)).collect()}
    assert got[1] == got[2] > 5000 and got[None] == 5000 and 0 < got[3] < 5000
    assert cache.read(table).count() == 5


def test_no_documents(no_documents, tmp_path):
    assert count_tokens(no_documents, vocabulary("word_bpe_49k.json"), str(tmp_path)).collect() == []
