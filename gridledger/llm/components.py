"""Connected components of links, in one array and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.texts import settled


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``size`` positions over the links left-right."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[left], roots[right])
        before = roots.copy()
        for ends in (left, right):
            np.minimum.at(roots, roots[ends], low)
            np.minimum.at(roots, ends, low)
        roots = roots[roots]
        if np.array_equal(roots, before):
            return roots


def connected(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node it is linked to over any number of ``a``-``b`` links.

    Each pass hangs the neighbours of every node under the smallest of them, first the larger ones,
    then the smaller ones, until nothing moves.  The links never leave the executors, and each pass
    is checkpointed.  Nodes without links do not appear.
    """
    links = settled(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or now[0] == 0:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settled(least.select("a", F.col("least").alias("b")).union(smaller).distinct())
