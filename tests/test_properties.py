"""Randomized checks against brute-force Python versions: cleaning and versioned upserts.

The series are made up for the test: random spans, gaps, level shifts and spikes.
"""

import datetime as dt
import math
import random

import pytest

from gridledger.operators import cleaning


def _brute_force(points: dict[dt.date, float]):
    """Calendar, 4-sigma mask (sample deviation, outliers included), linear fill."""
    first, last = min(points), max(points)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    known = list(points.values())
    mean = sum(known) / len(known)
    sd = math.sqrt(sum((v - mean) ** 2 for v in known) / (len(known) - 1)) if len(known) > 1 else None
    masked = {}
    for day in days:
        v = points.get(day)
        outlier = v is not None and bool(sd) and abs((v - mean) / sd) > 4
        masked[day] = (None if outlier else v, day not in points, outlier)
    out = {}
    for i, day in enumerate(days):
        v, missing, outlier = masked[day]
        if v is None:
            before = [(d, masked[d][0]) for d in days[:i] if masked[d][0] is not None]
            after = [(d, masked[d][0]) for d in days[i + 1:] if masked[d][0] is not None]
            if not before:
                v = None
            elif not after:
                v = before[-1][1]
            else:
                (d0, v0), (d1, v1) = before[-1], after[0]
                v = v0 + (v1 - v0) * (day - d0).days / (d1 - d0).days
        out[day] = (v, missing, outlier)
    return out


def _random_series(rng: random.Random, n_series: int):
    rows, expected = [], {}
    for k in range(n_series):
        key = f"K{k:03d}"
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(400))
        length = rng.choice([1, 2, 3, 17, 18, 25, 60])
        level = rng.choice([0, 5, 1000, 25000])
        points = {}
        for i in range(length):
            if i not in (0, length - 1) and rng.random() < 0.2:
                continue
            value = level + rng.randrange(0, 50) if rng.random() < 0.9 else level
            if rng.random() < 0.05:
                value *= rng.choice([40, 0])
            points[start + dt.timedelta(days=i)] = float(value)
        rows += [(key, day, value) for day, value in points.items()]
        expected.update({(key, day): res for day, res in _brute_force(points).items()})
    return rows, expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cleaning_matches_brute_force(spark, seed):
    rows, expected = _random_series(random.Random(seed), 40)
    assert any(flags[2] for flags in expected.values()) and any(flags[1] for flags in expected.values())
    frame = spark.createDataFrame(rows, "respondent string, period date, value double")
    got = {(r.respondent, r.period): (r.value, r.was_missing, r.is_outlier)
           for r in cleaning.clean_view(cleaning.clean_series(frame, "respondent"), "respondent").collect()}
    assert set(got) == set(expected)
    for key, (value, missing, outlier) in expected.items():
        g_value, g_missing, g_outlier = got[key]
        assert (g_missing, g_outlier) == (missing, outlier), key
        if value is None:
            assert g_value is None, key
        else:
            assert g_value is not None and math.isclose(g_value, value, rel_tol=1e-9, abs_tol=1e-9), key


def test_upserts_in_any_order_end_in_the_newest_versions(spark, tmp_path):
    from gridledger.sources.warehouse import Warehouse

    rng = random.Random(7)
    schema = "respondent string, period date, value double, version date"
    batches = []
    for b in range(6):
        version = dt.date(2026, 1, 1) + dt.timedelta(days=b)
        rows = [(f"K{rng.randrange(5)}", dt.date(2025, rng.choice([11, 12]), rng.randrange(1, 29)),
                 float(rng.randrange(1000)), version) for _ in range(30)]
        unique = {(k, p): (k, p, v, ver) for k, p, v, ver in rows}
        batches.append(list(unique.values()))
    expected = {}
    for batch in batches:
        for key, period, value, version in batch:
            if (key, period) not in expected or expected[(key, period)][1] <= version:
                expected[(key, period)] = (value, version)

    order = list(range(len(batches)))
    rng.shuffle(order)
    store = Warehouse.open(spark, str(tmp_path)).respondent_series
    for index in order:
        store.upsert(spark.createDataFrame(batches[index], schema))
    got = {(r.respondent, r.period): (r.value, r.version) for r in store.read().collect()}
    assert got == expected
