"""The quality classifier: held-out accuracy, word order, odd texts, and labels that must not be seen."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from gridledger.llm import quality


def test_held_out_documents_are_ranked_by_their_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = quality.document_quality(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held = [(row.score, labels[row.doc_id]) for row in found if row.held_out and labels.get(row.doc_id) is not None]
    good, bad = (np.array([score for score, label in held if label == kind]) for kind in (1, 0))
    assert len(good) > 20 and len(bad) > 20
    # How often a good document scores above a bad one.
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.95


def test_order_of_neighbours_counts():
    def pairs(text):
        return set(quality.features(text)) - {int(k) for word in text.split() for k in quality.features(word)}

    assert pairs(b"not good").isdisjoint(pairs(b"good not"))
    assert pairs(b"very very") == pairs(b"so so") != set()


def test_odd_texts_and_labels_outside_the_training(spark):
    # Made-up texts: good ones speak of rivers, bad ones of prizes.
    rows = [(k, f"the river runs past mill {k % 7}" if k % 2 else f"win win prize {k % 7} now !!!") for k in range(80)]
    odd = [(100, None), (101, ""), (102, " \n"), (103, "win"), (103, "win"), (None, "river"), (104, "river " * 200_000)]
    texts = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = [(k, k % 2) for k in range(80)] + [(103, None), (500, 1)]
    usable = F.col("doc_id") % 5 != 0

    def scores(known):
        weights = quality.fit_quality(texts, spark.createDataFrame(known, "doc_id long, quality int"), usable)
        score = quality.quality_score(spark, weights)
        return sorted(texts.select("doc_id", score(F.col("text")).alias("score")).collect(), key=lambda row: (row.doc_id or -1, row.score))

    found = scores(labels)
    assert len(found) == len(rows) + len(odd)
    of = {row.doc_id: row.score for row in found}
    assert of[100] == of[101] == of[102] and of[None] > of[103]
    assert min(of[k] for k in range(1, 80, 2)) > max(of[k] for k in range(0, 80, 2))
    # Labels that may not be used change nothing.
    assert scores([(k, 1 - label if label is not None and k % 5 == 0 else label) for k, label in labels]) == found
    assert scores([]) and {row.score for row in scores([])} == {0.5}
