"""Audits of stored demand and rollups kept current, on small made-up snapshots and against full recomputation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import compare
from gridledger.operators.totals import latest_totals_long
from gridledger.plans import audit
from gridledger.sources.tables import read_table
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.rollups import refresh_rollups, rollups

LINES = "snapshot_date date, period date, respondent string, timezone string, type string, value double"
D1, D2, D3, D4 = (dt.date(2026, 1, day) for day in (1, 2, 3, 4))


def test_series_as_known_equals_the_totals_of_the_snapshots_up_to_then(spark, data_root):
    snapshots = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_snapshots")
    history = audit.total_history(snapshots).cache()
    for day in (dt.date(2025, 7, 20), dt.date(2025, 11, 2), dt.date(2026, 1, 1)):
        expected = latest_totals_long(snapshots.where(F.col("snapshot_date") <= F.lit(day))).select("series", "key", "period", "value")
        assert compare(audit.as_known_on(history, day).toPandas(), expected.toPandas()) is None


def test_a_value_that_comes_back_starts_a_new_stretch(spark):
    rows = [(D1, D1, "A", None, "D", 5.0), (D2, D1, "A", None, "D", 5.0 + 1e-12), (D3, D1, "A", None, "D", 7.0), (D4, D1, "A", None, "D", 5.0)]
    found = audit.total_history(spark.createDataFrame(rows, LINES)).orderBy("known_from").collect()
    assert [(r.value, r.known_from, r.known_to) for r in found] == [(5.0, D1, D3), (7.0, D3, D4), (5.0, D4, None)]


def test_snapshot_faults(spark):
    rows = [(D1, D1, "A", None, "D", 5.0)] * 3 + [(D1, D1, "A", None, "D", 1.0), (D1, D1, "B", "E", "D", 2.0), (D1, D1, "C", "E", "D", 3.0),
            (D2, D1, "B", "E", " d\t", 2.0), (D2, D1, "C", "E", "D", 3.0), (D2, D1, "C", "E", "DF", 3.0), (D3, D2, "C", "E", "D", 3.0)]
    found = {(r.snapshot_date, r.respondent, r.issue, r.lines, r.amount) for r in audit.snapshot_faults(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {(D1, "A", "repeated", 2, 10.0), (D2, "A", "vanished", 4, 16.0), (D2, "B", "miscoded", 1, 2.0), (D2, "B", "vanished", 1, 2.0)}


def test_forecasts_count_as_first_published(spark):
    rows = [(D1, D2, "A", None, "DF", 10.0), (D2, D2, "A", None, "DF", 99.0), (D2, D2, "A", None, "D", 1.0), (D3, D2, "A", None, "D", 8.0),
            (D3, D2, "A", None, "D", 12.0), (D1, D2, "A", "E", "DF", 5.0), (D1, D3, "A", "E", "DF", 4.0), (D3, D3, "A", "E", "D", 1.0),
            (D3, D3, "B", "E", "DF", 1.0), (D3, D3, "B", "E", "D", 0.0)]
    found = {r.respondent: tuple(r)[1:] for r in audit.forecast_errors(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {"A": (2, 1.5, 1.5, pytest.approx(300 / 11), D3), "B": (1, 1.0, 1.0, None, D3)}


def test_rollups_follow_corrections(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    warehouse = Warehouse.open(spark, scratch, timezone_base=read_table(spark, tables, "timezone_series"))

    def check():
        long = warehouse.series_long()
        grains = [long.select("series", "key", F.lit(grain).alias("grain"), F.trunc("period", grain).alias("start"), "value")
                  for grain in ("week", "month", "year")]
        expected = grains[0].union(grains[1]).union(grains[2]).groupBy("series", "key", "grain", "start").agg(
            F.sum("value").alias("value"), F.count("value").alias("days"))
        refresh_rollups(warehouse)
        assert compare(rollups(warehouse).toPandas(), expected.toPandas()) is None

    def update(value, *days):
        rows = [(series, "Eastern", day, value, D1) for series in ("timezone", "respondent") for day in days]
        warehouse.upsert_totals(spark.createDataFrame(rows, "series string, key string, period date, value double, version date"))

    check()
    update(1.0, dt.date(2024, 12, 31), dt.date(2025, 1, 1))  # one week in two months and years
    update(2.0, dt.date(2025, 1, 1))  # no refresh came between these two
    check()
    update(3.0, dt.date(2025, 1, 1), dt.date(2026, 5, 1))
    check()
    number = warehouse.timezone_series.versions.read()[0]
    refresh_rollups(warehouse)
    assert warehouse.timezone_series.versions.read()[0] == number  # nothing changed, nothing written
