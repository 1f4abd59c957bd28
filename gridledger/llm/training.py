"""Fitting small models on bounded samples of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 20


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, within: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents, for each value of ``within`` if given.

    ``labels`` has one ``label`` per ``doc_id`` (the largest wins if several).  A document is picked by
    the hash of its id, so the same rows are picked every time; all are taken where there are fewer.
    The picked ids are broadcast: their number is bounded by ``rows``, so no text moves to find them.
    """
    known = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    known = known.withColumn("part", within if within is not None else F.lit(""))
    sizes = known.groupBy("part").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(STEPS))
    picked = known.join(F.broadcast(sizes), "part").filter(place * F.col("size") < rows * STEPS)
    return documents.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "label")), "doc_id")


def fit_in_task(sample: DataFrame, fit: Callable[[Iterator[tuple[str | None, object]]], object]) -> object:
    """The model that ``fit`` makes of a bounded sample's (text, label) pairs, in one task, in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((row["text"], row["label"]) for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(pairs))], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    row = ordered.select("text", "label").mapInArrow(run, "model binary").first()
    return pickle.loads(row.model) if row else fit(iter(()))
