"""Queries without result SQL, checked against brute-force equivalents."""

import os

from pyspark.sql import functions as F

from frames import compare, duckdb_result
from gridledger.plans import dashboard


def _tables(data_root, folder="sf0.01"):
    return os.path.join(data_root, folder)


def test_pivot_equals_long_form_sums(spark, data_root):
    tables = _tables(data_root)
    wide = dashboard.pivot_by_respondent(spark, tables)
    long = wide.select("period", F.explode("values").alias("respondent", "value")).toPandas()
    expected = duckdb_result(tables, """
        SELECT period, respondent, sum(value) AS value FROM respondent_series
        WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31' GROUP BY ALL""")
    assert compare(long, expected) is None
    assert [r.period for r in wide.select("period").collect()] == sorted(r.period for r in wide.collect())


def test_report_is_the_union_of_its_views(spark, data_root):
    tables = _tables(data_root)
    report = dashboard.demand_report(spark, tables)

    def view(name):
        return report.where(F.col("view") == name)

    trend = view("trend").select("period", "value").toPandas()
    assert compare(trend, dashboard.trend_daily(spark, tables).toPandas()) is None
    regions = view("regions").select(F.col("label").alias("timezone"), F.col("value").alias("total")).toPandas()
    assert compare(regions, dashboard.demand_by_region(spark, tables).toPandas()) is None
    contribution = view("contribution").select("period", "label", "value").toPandas()
    assert compare(contribution, dashboard.contribution_top_n(spark, tables).toPandas()) is None
    share = view("market_share").select("label", F.col("value").alias("share")).toPandas()
    assert compare(share, dashboard.market_share(spark, tables).select("label", "share").toPandas()) is None
    kpis = {r.label: (r.period, r.value) for r in view("kpis").collect()}
    k = dashboard.demand_kpis(spark, tables).first()
    assert kpis["total"][1] == k.total and kpis["avg_daily"][1] == k.avg_daily
    assert kpis["peak"] == (k.peak_date, k.peak)


def test_report_filters_follow_their_scope(spark, data_root):
    tables = _tables(data_root)
    only = dashboard.ReportFilters(dashboard.STANDARD_WINDOW.start, dashboard.STANDARD_WINDOW.end,
                                   timezones=("Eastern",), respondents=("JHGSC",), grain="monthly")
    report = dashboard.demand_report(spark, tables, only)
    regions = {r.label for r in report.where("view = 'regions'").collect()}
    assert regions == {"Eastern"}
    labels = {r.label for r in report.where("view = 'market_share'").collect()}
    assert labels <= {"JHGSC"}
    months = [r.period for r in report.where("view = 'trend'").collect()]
    assert all(m.day == 1 for m in months)
    empty = dashboard.ReportFilters(dashboard.STANDARD_WINDOW.start, dashboard.STANDARD_WINDOW.end, respondents=())
    k = {r.label: r.value for r in dashboard.demand_report(spark, tables, empty).where("view = 'kpis'").collect()}
    assert k["total"] == 0.0 and k["peak"] is None


def test_top_n_plus_others_equals_each_days_total(spark, data_root):
    tables = _tables(data_root)
    per_day = (dashboard.contribution_top_n(spark, tables).groupBy("period").agg(F.sum("value").alias("value")))
    assert compare(per_day.toPandas(), dashboard.trend_daily(spark, tables).toPandas()) is None
    share = dashboard.market_share(spark, tables).agg(F.sum("share")).first()[0]
    assert abs(share - 100.0) < 1e-9
