"""Named queries over the per-key series files and the report schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import new_run_dir
from gridledger.sources.series_files import export_series, harmonise, read_all_series
from gridledger.sources.tables import read_table


def export_series_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export both stored series as one flat CSV file per key and read them back."""
    root = f"{new_run_dir(spark, 'series-files')}/series"
    export_series(read_table(spark, tables_dir, "respondent_series"), root, "respondent")
    export_series(read_table(spark, tables_dir, "timezone_series"), root, "timezone")
    return read_all_series(spark, root)


def harmonised_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored series in the report's one schema."""
    return harmonise(read_table(spark, tables_dir, "timezone_series"),
                     read_table(spark, tables_dir, "respondent_series"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables registered as views under their own names.

EXPORT_SERIES_FILES_SQL = """
SELECT 'respondent' AS series, respondent AS key, period, value FROM respondent_series
UNION ALL
SELECT 'timezone' AS series, timezone AS key, period, value FROM timezone_series
"""

HARMONISED_SERIES_SQL = """
SELECT period AS "Date", value AS "Demand_MW", timezone AS "Region", CAST(NULL AS VARCHAR) AS "Company"
FROM timezone_series
UNION ALL
SELECT period, value, CAST(NULL AS VARCHAR), respondent FROM respondent_series
"""
