"""Every operator and pipeline stage on an empty table, and on rows without ids, repeated
rows and columns whose names clash with its own."""

import os

import pytest
from invented import prose

import corpus_pipeline
from skylog.llm.curve_packing import pack_along_curve
from skylog.llm.decontamination import find_benchmark_leaks
from skylog.llm.language_id import fit_language_filter, identify_languages
from skylog.llm.line_dedup import drop_common_lines
from skylog.llm.passage_dedup import drop_repeated_passages
from skylog.llm.personal_data import find_personal_data
from skylog.llm.quality_rules import judged, robust_estimates, with_statistics
from skylog.llm.simhash_dedup import near_duplicate_groups


def rated(docs):
    measured = with_statistics(docs)
    return judged(measured, robust_estimates(measured))


PER_ROW = {
    "lines": drop_common_lines,
    "simhash": near_duplicate_groups,
    "passages": drop_repeated_passages,
    "quality": rated,
    "personal data": find_personal_data,
    "language": lambda docs: identify_languages(docs, fit_language_filter(docs)),
    "packing": lambda docs: pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "leaks": lambda docs: find_benchmark_leaks(docs, docs.selectExpr("doc_id AS item_id", "text").limit(0)),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_operator(name, odd_documents, no_documents):
    assert PER_ROW[name](no_documents).collect() == []
    rows = PER_ROW[name](odd_documents).collect()
    assert sorted(str(r.doc_id) for r in rows) == ([] if name == "leaks" else ["3", "3", "None", "None"])


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stage(number, spark, odd_documents, no_documents, tmp_path):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    _, stage = corpus_pipeline.STAGES[number]
    assert stage(spark, no_documents, str(tmp_path)).collect() == []
    got = stage(spark, odd_documents, str(tmp_path))
    assert number == 4 or got.columns == odd_documents.columns
    assert got.count() == (3 if number == 0 else 4)


def test_benchmark_items_in_rows_without_an_id(spark, odd_documents, tmp_path):
    spark.createDataFrame([(1, prose(200, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.decontamination(spark, odd_documents, str(tmp_path))
    assert sorted((str(r.doc_id), r.text is None) for r in got.collect()) == [("3", False), ("3", False), ("None", True)]


def test_pipeline(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    item = documents.where("doc_id = 10").selectExpr("doc_id AS item_id", "text")
    item.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not left & {10, 90, 91, 93, 94, 95, 96, 97, 98}
    assert set(range(60)) - {10} <= left
