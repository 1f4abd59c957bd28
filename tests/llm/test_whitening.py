"""Whitened vectors against numpy on all rows at once."""

import os

import numpy as np
import pytest

from gridledger.llm.whitening import whitened, whitened_vectors

LAYOUT = "vec_id long, vector array<float>"


def check(result, rows, width):
    """Compare a result with the eigenvectors of the distinct fixed-point vectors."""
    x = {number: np.floor(np.pad(np.float64(vector), (0, width - len(vector))) * 64).astype(int) + 1_000_000 for number, vector in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, centred = len(fit), fit - fit.mean(axis=0)
    cov = centred.T @ centred / n
    variances, axes = np.linalg.eigh(cov)
    variances, axes = variances[::-1], axes[:, ::-1]
    found = {(r.vec_id, r.component): r for r in result.collect()}
    components = max(k for _, k in found)
    assert len(found) == len(rows) * components
    signs = {}
    for (number, k), row in found.items():
        apart = n * x[number].astype(object) - fit.sum(axis=0)
        assert row.n == n and row.deviation == sum(int(d) ** 2 for d in apart)
        expected = (x[number] - fit.mean(axis=0)) @ axes[:, k - 1] / np.sqrt(variances[k - 1])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
        if abs(expected) > 1e-3:
            assert signs.setdefault(k, np.sign(expected * row.whitened)) == np.sign(expected * row.whitened)
        assert row.explained == pytest.approx(variances[k - 1] / np.trace(cov), rel=1e-6)
        assert row.identity_error < 1e-6
    return components


def test_stored_vectors(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    assert check(whitened_vectors(spark, folder), rows, 64) == 16


def test_repeated_and_short_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(size=3) * (4, 2, 1)]) for k in range(300)]
    rows += [(k, [1.0, -1.0, 0.5]) for k in range(300, 500)] + [(500, [2.0]), (501, [])]
    assert check(whitened(spark.createDataFrame(rows, LAYOUT)), rows, 3) == 3


def test_nothing_to_scale(spark):
    # The second component never changes, so only the first one is returned.
    rows = spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0]), (None, [3.0, 5.0])], LAYOUT)
    found = sorted((r.component, round(abs(r.whitened), 9), r.explained) for r in whitened(rows).collect())
    assert found == [(1, 1.0, pytest.approx(1.0))] * 3
    for none in (rows.filter("vec_id = 1"), rows.limit(0), spark.createDataFrame([(1, [])], LAYOUT)):
        assert whitened(none).collect() == []
