import os

import pytest
from pyspark.sql import functions as F
from rows import documents, texts

import corpus_pipeline

needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
ALL_BUT_LAST = corpus_pipeline.STAGES[:-1]


@needs_tokenizer
def test_stages_keep_columns_and_clean_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = before = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in ALL_BUT_LAST:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == before.columns
    assert 0.5 * before.count() < docs.count() < before.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {r.doc_id: r.text for r in last.collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_documents_stay_when_none_has_a_language_label(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.identify_language(spark, docs, data_root)
    assert left.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0


@needs_tokenizer
@pytest.mark.parametrize("rows", [[], texts()])
def test_odd_and_empty_tables_pass_all_stages(spark, data_root, rows):
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs = docs.union(docs.where("doc_id > 20"))  # repeated ids
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
    found = docs.select("doc_id", "text").collect()
    assert bool(found) == bool(rows)
    assert all(r.text and r.text.strip() for r in found)
