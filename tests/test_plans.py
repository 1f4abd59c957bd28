"""Physical-plan checks: JVM-only expressions, pushed filters, shuffle counts."""

import os
import re

import pytest

from gridledger.operators import cleaning
from gridledger.operators.revisions import line_counts
from gridledger.plans import dashboard, history
from gridledger.sources.tables import read_table


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _formatted(frame) -> str:
    return frame._sc._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("query", [
     history.revision_counts,
    history.latest_respondent_demand, dashboard.contribution_top_n, dashboard.market_share,
    dashboard.demand_kpis, dashboard.trend_weekly,
])
def test_no_python_in_plans(spark, data_root, query):
    text = _formatted(query(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_window_reaches_the_scan(spark, data_root):
    text = _formatted(dashboard.trend_weekly(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(period), GreaterThanOrEqual(period,2024-02-01)" in text
    assert "ReadSchema: struct<period:date,value:double>" in text


def test_cleaning_chain_shuffles_once(spark, data_root):
    series = read_table(spark, os.path.join(data_root, "sf0.001"), "respondent_series")
    plan = _formatted(cleaning.clean_series(series, "respondent"))
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert len(exchanges) == 1, exchanges


def test_top_n_is_a_bounded_sort(spark, data_root):
    text = _formatted(dashboard.top_respondents(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_report_scans_each_series_once(spark, data_root, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    written = []
    monkeypatch.setattr(dashboard.reports, "days_by_key", lambda *args, made=dashboard.reports.days_by_key: written.append(
        made(*args)) or written[-1])
    texts = [_formatted(dashboard.demand_report(spark, tables)), *map(_formatted, written)]
    for name in ("respondent_series", "timezone_series"):
        scans = [line for text in texts for line in text.splitlines() if line.startswith("Location") and name in line]
        assert len(scans) == 1, (name, scans)


def test_revision_lines_shuffle_once(spark, data_root):
    text = _formatted(history.revision_history_frame(spark, os.path.join(data_root, "sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning") and "period" in line]
    assert len(exchanges) == 1, exchanges
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    # Only the list of snapshot dates is broadcast.
    broadcasts = [line for line in text.splitlines() if line.startswith("Arguments: HashedRelationBroadcastMode")]
    assert len(broadcasts) == 1, broadcasts


def _steps(frame, kind: str) -> list[str]:
    """The plan's steps whose name ends with ``kind``, each with its arguments."""
    return [step for step in re.split(r"\n(?=\(\d+\) )", _formatted(frame)) if re.match(rf"\(\d+\) \w*{kind}\b", step)]


def test_revision_lines_are_sorted_once_and_held_by_no_aggregate(spark, data_root):
    trail = history.revision_history_frame(spark, os.path.join(data_root, "sf0.001"))
    assert len([step for step in _steps(trail, "Sort") if "period" in step]) == 1
    assert not [step for step in _steps(trail, "Aggregate") if "period" in step]


def test_lines_to_land_are_counted_without_a_hash_table(spark):
    rows = [(day, "2025-01-01", "A", zone, "D", value) for day in ("2025-01-02", "2025-01-03")
            for zone, value in ((None, 1.0), (None, 1.0), (None, 2.0), ("Eastern", None), ("Eastern", None), ("Eastern", 1.0))]
    lines = spark.createDataFrame(rows, "snapshot_date string, period string, respondent string, timezone string, type string, value double")
    counts = line_counts(lines)
    assert not _steps(counts, "Aggregate")
    assert {(row.snapshot_date, row.timezone, row.value): row.lines for row in counts.collect()} == {
        (day, zone, value): times for day in ("2025-01-02", "2025-01-03")
        for zone, value, times in ((None, 1.0, 2), (None, 2.0, 1), ("Eastern", None, 2), ("Eastern", 1.0, 1))}
    assert counts.count() == 8
