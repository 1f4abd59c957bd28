"""The corpus pipeline from documents to token ids."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_handle_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for extra in ("score", "spans", "found", "print", "label", "passages", "passage_doc", "row"):  # names that operators use themselves
        docs = docs.withColumn(extra, F.lit(1))
    docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))).cache()
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        docs = after
    assert docs.count() < before
    assert docs.filter("n_chars <> length(text)").count() == 0


def test_documents_without_labels_are_an_error(spark, data_root):
    folder = os.path.join(data_root, "odd")
    unlabelled = spark.createDataFrame([(-1, "Made-up text for this test.")], "doc_id long, text string")
    with pytest.raises(ValueError, match="no labelled documents"):
        corpus_pipeline.keep_good(spark, unlabelled, folder)


def test_run_gives_token_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "ids", "n_tokens"]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = found.join(labels, "doc_id").groupBy("quality").count().collect()
    assert {row.quality: row["count"] for row in kept}[1] > 30
    assert {row.quality: row["count"] for row in kept}.get(0, 0) <= 2
