"""The stages in a row: what each may drop or change, and odd input."""

from pyspark.sql import functions as F

import corpus_pipeline
from incident_lakehouse.llm.columns import table


def test_each_stage_keeps_the_columns_and_takes_effect(spark, small_root):
    docs = table(spark, small_root, "documents")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        was, docs = docs, stage(spark, docs, small_root)
        assert docs.columns == before, name
        if name == "secrets":
            assert docs.count() == was.count()
            assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
        if name == "near-duplicates":
            assert docs.groupBy("text").count().where("count > 1").count() == 0


def test_run_returns_encoded_documents(spark, small_root):
    got = corpus_pipeline.run(spark, small_root)
    assert got.columns == ["doc_id", "n_pieces", "pieces", "text"]
    assert 0 < got.count()
    assert got.where(F.col("n_pieces") != F.size("pieces")).count() == 0


def test_stages_take_an_empty_table(spark, small_root):
    docs = table(spark, small_root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_root)
    assert docs.count() == 0
