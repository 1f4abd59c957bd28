"""The demand dashboard's queries under one set of filters.

Filters follow the dashboard's scope rules: the date range applies to both
series, the timezone selection only to the regional totals, the operator
selection to everything else, and the grain only to the trend (the
contribution view is always daily).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.calendar import BUCKET_COLUMNS, normalise_grain
from gridledger.operators import reports
from gridledger.operators.observations import date_range, members
from gridledger.operators.totals import to_long
from gridledger.session import new_run_dir
from gridledger.sources.tables import read_table


@dataclass(frozen=True)
class ReportFilters:
    """Dashboard filter state; ``None`` selections keep every member."""

    start: dt.date | None = None
    end: dt.date | None = None
    timezones: tuple[str, ...] | None = None
    respondents: tuple[str, ...] | None = None
    grain: str = "daily"
    top_n: int = reports.TOP_N
    others_label: str = reports.OTHERS


# The standard report window used by the named queries below: twelve months
# from February 2024.
STANDARD_WINDOW = ReportFilters(start=dt.date(2024, 2, 1), end=dt.date(2025, 1, 31))
EXAMPLE_RESPONDENTS = ("JHGSC", "GWMVS", "DLTYI")
EXAMPLE_TIMEZONES = ("Eastern", "Pacific", "Hawaii")


def ranged(series: DataFrame, filters: ReportFilters) -> DataFrame:
    """The date range, which reaches the Parquet scan as a pushed filter."""
    return date_range(series, filters.start, filters.end)


def respondent_view(series: DataFrame, filters: ReportFilters) -> DataFrame:
    return members(ranged(series, filters), "respondent", filters.respondents)


def timezone_view(series: DataFrame, filters: ReportFilters) -> DataFrame:
    return members(ranged(series, filters), "timezone", filters.timezones)


def build_report(respondent_series: DataFrame, timezone_series: DataFrame,
                 filters: ReportFilters) -> dict[str, DataFrame]:
    """Every dashboard view as a named DataFrame under one set of filters.

    Each series is scanned once.  The selected operators' days are kept by operator in the shared folder,
    and from them one small table of sums per day for the top operators and the rest; both stay there,
    since the views read them.
    """
    spark, n, others = respondent_series.sparkSession, filters.top_n, filters.others_label
    folder = new_run_dir(spark, "report")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    selected = kept(reports.days_by_key(respondent_view(respondent_series, filters), "respondent", others), "respondents")
    totals = selected.select("respondent", "total")
    days = selected.select("respondent", F.inline("days"))
    daily = kept(reports.label_days(days, reports.top_totals(totals, "respondent", n), "respondent", others), "days")
    return {
        "trend": reports.trend(daily, filters.grain),
        "kpis": reports.kpis_of_days(daily.groupBy("period").agg(F.sum("value").alias("day_total"),
                                                                 F.max("peak").alias("day_peak"))),
        "regions": reports.totals_by_key(timezone_view(timezone_series, filters), "timezone"),
        "contribution": daily.select("period", "label", "value"),
        "market_share": reports.shares_of_totals(totals, "respondent", n, others),
    }


def report_long(views: dict[str, DataFrame], grain: str) -> DataFrame:
    """All views stacked as ``view, label, period, value`` for one result set."""
    bucket = BUCKET_COLUMNS[normalise_grain(grain)]
    null_day = F.lit(None).cast("date")
    parts = [
        views["trend"].select(F.lit("trend").alias("view"), F.lit(grain).alias("label"),
                              F.col(bucket).alias("period"), "value"),
        views["kpis"].select(F.lit("kpis").alias("view"),
                             F.inline(F.array(
                                 F.struct(F.lit("total").alias("label"), null_day.alias("period"),
                                          F.col("total").alias("value")),
                                 F.struct(F.lit("avg_daily").alias("label"), null_day.alias("period"),
                                          F.col("avg_daily").alias("value")),
                                 F.struct(F.lit("peak").alias("label"), F.col("peak_date").alias("period"),
                                          F.col("peak").alias("value")),
                             ))),
        views["regions"].select(F.lit("regions").alias("view"), F.col("timezone").alias("label"), null_day.alias(
            "period"), F.col("total").alias("value")),
        views["contribution"].select(F.lit("contribution").alias("view"), "label", "period", "value"),
        views["market_share"].select(F.lit("market_share").alias("view"), "label", null_day.alias("period"),
                                     F.col("share").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)


def _respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "respondent_series")


def _timezones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timezone_series")


# ---------------------------------------------------------------- named queries

def demand_report(spark: SparkSession, tables_dir: str, filters: ReportFilters = STANDARD_WINDOW) -> DataFrame:
    """The whole dashboard under one set of filters, as one long result."""
    views = build_report(_respondents(spark, tables_dir), _timezones(spark, tables_dir), filters)
    return report_long(views, filters.grain)


def _resp(spark: SparkSession, tables_dir: str, filters: ReportFilters = STANDARD_WINDOW) -> DataFrame:
    return respondent_view(_respondents(spark, tables_dir), filters)


def total_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of the selected operators over the window."""
    return reports.kpis(_resp(spark, tables_dir)).select("total")


def peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest single operator-day value over the window."""
    return reports.kpis(_resp(spark, tables_dir)).select("peak")


def avg_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily total over the window's days that have data."""
    return reports.kpis(_resp(spark, tables_dir)).select("avg_daily")


def peak_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of the largest single operator-day value, earliest on a tie."""
    return reports.kpis(_resp(spark, tables_dir)).select("peak_date")


def demand_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline figures in one row."""
    return reports.kpis(_resp(spark, tables_dir))


def top_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight operators with the largest totals over the window."""
    return reports.top_keys(_resp(spark, tables_dir), "respondent", STANDARD_WINDOW.top_n)


def contribution_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand of the eight largest operators plus Others."""
    return reports.contribution(_resp(spark, tables_dir), "respondent", STANDARD_WINDOW.top_n,
                                STANDARD_WINDOW.others_label)


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the window's total held by the eight largest operators and the rest."""
    return reports.market_share(_resp(spark, tables_dir), "respondent", STANDARD_WINDOW.top_n,
                                STANDARD_WINDOW.others_label)


def pivot_by_respondent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date by operator matrix of daily demand over the window."""
    return reports.pivot_by_key(_resp(spark, tables_dir), "respondent")


def weekly_trend_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trend of a chosen list of operators."""
    filters = ReportFilters(STANDARD_WINDOW.start, STANDARD_WINDOW.end, respondents=EXAMPLE_RESPONDENTS)
    return reports.trend(_resp(spark, tables_dir, filters), "weekly")


def trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend(_resp(spark, tables_dir), "daily")


def trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend(_resp(spark, tables_dir), "weekly")


def trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend(_resp(spark, tables_dir), "monthly")


def trend_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend(_resp(spark, tables_dir), "yearly")


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date the report can offer, before any filter."""
    return reports.bounds(_respondents(spark, tables_dir))


def report_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timezones and operators the filters can offer within the window."""
    tz = reports.distinct_members(ranged(_timezones(spark, tables_dir), STANDARD_WINDOW), "timezone", "timezone")
    resp = reports.distinct_members(ranged(_respondents(spark, tables_dir), STANDARD_WINDOW), "respondent",
                                    "respondent")
    return tz.unionByName(resp)


def report_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both series cut to the window, in long form."""
    resp = ranged(_respondents(spark, tables_dir), STANDARD_WINDOW)
    tz = ranged(_timezones(spark, tables_dir), STANDARD_WINDOW)
    return to_long(tz, resp)


def report_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator series restricted to a chosen list within the window."""
    filters = ReportFilters(STANDARD_WINDOW.start, STANDARD_WINDOW.end, respondents=EXAMPLE_RESPONDENTS)
    return _resp(spark, tables_dir, filters).select("respondent", "period", "value")


def demand_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per timezone label over the window."""
    return reports.totals_by_key(timezone_view(_timezones(spark, tables_dir), STANDARD_WINDOW), "timezone")


def report_timezones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional totals restricted to a chosen list of timezone labels."""
    filters = ReportFilters(STANDARD_WINDOW.start, STANDARD_WINDOW.end, timezones=EXAMPLE_TIMEZONES)
    return reports.totals_by_key(timezone_view(_timezones(spark, tables_dir), filters), "timezone")


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables registered as views under their own names,
# for the standard window.

_IN_WINDOW = """
WITH r AS (SELECT * FROM respondent_series WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31')
"""

_RANKED = _IN_WINDOW + """
, tot AS (SELECT respondent, sum(value) AS total FROM r GROUP BY respondent)
, top AS (SELECT respondent, total FROM tot ORDER BY total DESC, respondent ASC LIMIT 8)
"""

TOTAL_DEMAND_SQL = _IN_WINDOW + "SELECT coalesce(sum(value), 0.0) AS total FROM r"

PEAK_DEMAND_SQL = _IN_WINDOW + "SELECT max(value) AS peak FROM r"

AVG_DAILY_DEMAND_SQL = _IN_WINDOW + """
SELECT avg(day_total) AS avg_daily FROM (SELECT period, sum(value) AS day_total FROM r GROUP BY period)
"""

PEAK_DATE_SQL = _IN_WINDOW + "SELECT min(period) AS peak_date FROM r WHERE value = (SELECT max(value) FROM r)"

DEMAND_KPIS_SQL = _IN_WINDOW + """
SELECT coalesce(sum(value), 0.0) AS total,
       (SELECT avg(day_total) FROM (SELECT period, sum(value) AS day_total FROM r GROUP BY period)) AS avg_daily,
       max(value) AS peak,
       (SELECT min(period) FROM r WHERE value = (SELECT max(value) FROM r)) AS peak_date
FROM r
"""

TOP_RESPONDENTS_SQL = _RANKED + """
SELECT respondent, total, CAST(row_number() OVER (ORDER BY total DESC, respondent ASC) AS INTEGER) AS rank
FROM top
"""

CONTRIBUTION_TOP_N_SQL = _RANKED + """
SELECT period, respondent AS label, sum(value) AS value
FROM r WHERE respondent IN (SELECT respondent FROM top) GROUP BY ALL
UNION ALL
SELECT period, 'Others' AS label,
       coalesce(sum(value) FILTER (WHERE respondent NOT IN (SELECT respondent FROM top)), 0.0) AS value
FROM r GROUP BY period
"""

MARKET_SHARE_SQL = _RANKED + """
, rest AS (
    SELECT 'Others' AS label, sum(total) AS total FROM tot
    WHERE respondent NOT IN (SELECT respondent FROM top) HAVING sum(total) > 0
)
, shown AS (SELECT respondent AS label, total FROM top UNION ALL SELECT label, total FROM rest)
SELECT label, total, 100.0 * total / sum(total) OVER () AS share FROM shown
"""

WEEKLY_TREND_SELECTED_SQL = _IN_WINDOW + """
SELECT CAST(date_trunc('week', period) AS DATE) AS week, sum(value) AS value
FROM r WHERE respondent IN ('JHGSC', 'GWMVS', 'DLTYI') GROUP BY 1
"""

TREND_DAILY_SQL = _IN_WINDOW + "SELECT period, sum(value) AS value FROM r GROUP BY period"

TREND_WEEKLY_SQL = _IN_WINDOW + """
SELECT CAST(date_trunc('week', period) AS DATE) AS week, sum(value) AS value FROM r GROUP BY 1
"""

TREND_MONTHLY_SQL = _IN_WINDOW + """
SELECT CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS value FROM r GROUP BY 1
"""

TREND_YEARLY_SQL = _IN_WINDOW + """
SELECT CAST(date_trunc('year', period) AS DATE) AS year, sum(value) AS value FROM r GROUP BY 1
"""

DATE_BOUNDS_SQL = "SELECT min(period) AS first_date, max(period) AS last_date FROM respondent_series"

REPORT_MEMBERS_SQL = """
SELECT DISTINCT 'timezone' AS kind, timezone AS member FROM timezone_series
WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31'
UNION ALL
SELECT DISTINCT 'respondent' AS kind, respondent AS member FROM respondent_series
WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31'
"""

REPORT_DATE_RANGE_SQL = """
SELECT 'timezone' AS series, timezone AS key, period, value FROM timezone_series
WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31'
UNION ALL
SELECT 'respondent' AS series, respondent AS key, period, value FROM respondent_series
WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31'
"""

REPORT_RESPONDENTS_SQL = _IN_WINDOW + """
SELECT respondent, period, value FROM r WHERE respondent IN ('JHGSC', 'GWMVS', 'DLTYI')
"""

DEMAND_BY_REGION_SQL = """
SELECT timezone, sum(value) AS total FROM timezone_series
WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31' GROUP BY timezone
"""

REPORT_TIMEZONES_SQL = """
SELECT timezone, sum(value) AS total FROM timezone_series
WHERE period BETWEEN DATE '2024-02-01' AND DATE '2025-01-31' AND timezone IN ('Eastern', 'Pacific', 'Hawaii')
GROUP BY timezone
"""
