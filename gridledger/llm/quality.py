"""Quality scores of documents: logistic regression over hashed word n-grams.

The weights are learned one document at a time with follow-the-regularised-leader updates, which
keep rare features at exactly zero.  A score is the dot product of a document's features with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.texts import WORDS, as_bytes, documents, fold, sequences
from gridledger.llm.training import fit_in_task, labelled_sample
from gridledger.sources.tables import read_table

BITS = 20
TRAINING_ROWS = 20_000
ACCEPTED = 0.7
DOUBLED = np.uint64(0)
# Runs of letters and digits, and runs of other signs, so that decorated words share their signs.
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def features(text: bytes) -> np.ndarray:
    """Feature numbers of all words and of pairs of neighbours in their order, repeats included.

    A word followed by itself is one feature whatever the word, so texts that stutter are known by it.
    """
    words = WORDS.of(TOKENS.findall(text))
    grams = np.concatenate([words, np.where(words[1:] == words[:-1], DOUBLED, sequences(words, 2))])
    return (grams >> np.uint64(64 - BITS)).astype(np.int64)


def fit_weights(pairs: Iterator[tuple[str | None, object]], rate: float = 0.3, smoothing: float = 1.0,
                l1: float = 0.05, l2: float = 0.1, passes: int = 2) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last one is the intercept."""
    gradient, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights_at(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(gradient[at]) * l1 - gradient[at]
        return np.where(np.abs(gradient[at]) <= l1, 0, pull / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    examples = []
    for text, label in pairs:
        found, counts = np.unique(features((text or "").encode()), return_counts=True)
        values = counts / np.sqrt(max(1, counts.sum()))
        examples.append((np.append(found, 1 << BITS).astype(np.int32), np.append(values, 1).astype(np.float32), float(label)))
    for _ in range(passes):
        for at, values, label in examples:
            weights = weights_at(at)
            slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
            change = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / rate
            gradient[at] += slope - change * weights
            squares[at] += slope * slope
    return weights_at(slice(None)).astype(np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray) -> object:
    """A function from a text column to the probability (0 to 1) that the text is good.

    Null and empty texts get the score of a text without features.
    """
    shared = spark.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        sums = []
        for text in as_bytes(texts):
            found = features(text)
            sums.append(known[found].sum(dtype=np.float64) / np.sqrt(max(1, len(found))) + known[-1])
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())

    return score


def fit_quality(texts: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from about ``rows`` of the labelled documents (``labels``: doc_id, quality 0 or 1)."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_in_task(labelled_sample(texts, known if usable is None else known.filter(usable), rows), fit_weights)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of the training."""
    texts = documents(spark, tables_dir)
    held_out = fold("doc_id", 4) == 2
    score = quality_score(spark, fit_quality(texts, read_table(spark, tables_dir, "labels"), ~held_out))
    scored = texts.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
