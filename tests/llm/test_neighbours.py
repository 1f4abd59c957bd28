"""Nearest vectors against a search over all pairs."""

import math
import os
import random

import pytest

from gridledger.llm import neighbours
from gridledger.llm.vectors import finite

LAYOUT = "vec_id long, vector array<float>"


def slow_search(queries, candidates, count, scale=256):
    found = []
    for asking, vector in queries:
        own = [math.floor(x * scale) for x in vector]
        scores = [(-sum(a * math.floor(x * scale) for a, x in zip(own, other)), number) for number, other in candidates if number != asking]
        found += [(asking, rank, number, -loss) for rank, (loss, number) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


def rows_of(frame):
    return sorted(map(tuple, frame.select("query_id", "rank", "vec_id", "score").collect()))


@pytest.mark.parametrize("sizes", [(16_384, (4_096, 262_144)), (7, (16, 30))])
def test_matches_equal_a_full_search(spark, monkeypatch, sizes):
    monkeypatch.setattr(neighbours, "QUERIES", sizes[0])
    monkeypatch.setattr(neighbours, "SHARD", sizes[1])
    rng = random.Random(3)
    rows = [(k, [float(rng.randint(-3, 3)) / 4 for _ in range(5)]) for k in range(-20, 380)]
    rows += [(k, [0.5] * 5) for k in range(400, 460)]  # a vector that many rows share
    table = spark.createDataFrame(rows, LAYOUT)
    asked = [row for row in rows if row[0] % 10 == 0]
    found = neighbours.nearest(table.filter("vec_id % 10 = 0"), table)
    assert rows_of(found) == slow_search(asked, rows, 5)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, []), (4, [float("nan"), 1.0]), (5, None), (6, [None, 1.0]), (7, [float("inf")]),
            (None, [9.0, 9.0]), (8, [1e30, 1.0]), (9, [1.0, 2.0])]
    table = spark.createDataFrame(rows, LAYOUT).filter(finite(neighbours.F.col("vector")))
    found = rows_of(neighbours.nearest(table.filter("vec_id = 1"), table))
    longest = 2**63 - 1
    assert found == [(1, 1, 8, longest), (1, 2, 9, 5 * 256**2), (1, 3, 2, 256**2), (1, 4, 3, 0)]
    assert rows_of(neighbours.nearest(table, table.limit(0))) == []
    assert rows_of(neighbours.nearest(table.limit(0), table)) == []
    assert rows_of(neighbours.nearest(table.filter("vec_id = 1"), table.filter("vec_id = 1"))) == []


def test_stored_vectors(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert rows_of(neighbours.nearest_vectors(spark, folder)) == slow_search([r for r in rows if r[0] % 50 == 0], rows, 5)
