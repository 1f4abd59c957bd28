"""Cleaning jobs: clean series plus a log of every change made.

The stored series and the snapshot-derived current totals are cleaned the
same way (calendar completion, 4-sigma masking, linear fill in time).  The
clean series is saved as Parquet and the change log as JSON lines, one
record per missing day or outlier with the action taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridledger.operators.cleaning import (
    clean_series,
    clean_view,
    cleaning_log as log_rows,
    complete_calendar as add_missing_days,
    interpolate_linear as fill_linear,
    mask_outliers as blank_outliers,
    with_zscores,
)
from gridledger.operators.totals import latest_totals
from gridledger.session import new_run_dir
from gridledger.sources.listing import remove_own_folder
from gridledger.sources.tables import read_table


def log_schema(key: str) -> T.StructType:
    return T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("issue", T.StringType()),
        T.StructField("original_value", T.DoubleType()),
        T.StructField("clean_value", T.DoubleType()),
        T.StructField("action", T.StringType()),
    ])


def write_clean_outputs(cleaned: DataFrame, key: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Save the clean series (Parquet) and its change log (JSON); return both as stored."""
    spark = cleaned.sparkSession
    series_path, log_path = f"{folder}/clean_series", f"{folder}/cleaning_log"
    clean_view(cleaned, key).write.parquet(series_path)
    series = spark.read.parquet(series_path)
    log_rows(cleaned, key).write.json(log_path, dateFormat="yyyy-MM-dd", ignoreNullFields=False)
    log = spark.read.schema(log_schema(key)).option("dateFormat", "yyyy-MM-dd").json(log_path)
    return series, log


def clean_and_save(cleaned_input: DataFrame, key: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Clean a ``key, period, value`` series and save both outputs under ``folder``.

    The cleaned rows are staged once so the series and the log do not each
    redo the window chain.
    """
    spark = cleaned_input.sparkSession
    stage = f"{folder}/_cleaned"
    clean_series(cleaned_input, key).write.parquet(stage)
    outputs = write_clean_outputs(spark.read.parquet(stage), key, folder)
    remove_own_folder(spark, stage)
    return outputs


def _respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "respondent_series")


def _current_respondent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_totals(read_table(spark, tables_dir, "raw_snapshots"), "respondent").select(
        "respondent", "period", "value")


# ---------------------------------------------------------------- named queries

def complete_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every operator series with a row per day of its own span, added days marked."""
    return add_missing_days(_respondents(spark, tables_dir), "respondent")


def series_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard score of every stored day within its operator's whole series."""
    return with_zscores(_respondents(spark, tables_dir).select("respondent", "period", "value"), "respondent")


def mask_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days beyond four standard deviations blanked, rows kept."""
    return blank_outliers(_respondents(spark, tables_dir).select("respondent", "period", "value"), "respondent")


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's missing days filled on the line between the nearest known days."""
    completed = add_missing_days(_respondents(spark, tables_dir), "respondent")
    return fill_linear(completed, "respondent").select("respondent", "period", "value")


def clean_respondent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored operator series cleaned."""
    return clean_view(clean_series(_respondents(spark, tables_dir), "respondent"), "respondent")


def clean_timezone_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored timezone series cleaned."""
    return clean_view(clean_series(read_table(spark, tables_dir, "timezone_series"), "timezone"), "timezone")


def cleaning_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the operator-series cleaning, saved as JSON."""
    folder = new_run_dir(spark, "clean-respondent-series")
    return clean_and_save(_respondents(spark, tables_dir), "respondent", folder)[1]


def clean_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean current operator demand built from all stored snapshots; saves series and log."""
    folder = new_run_dir(spark, "clean-demand")
    return clean_and_save(_current_respondent_totals(spark, tables_dir), "respondent", folder)[0]


def clean_demand_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the snapshot-based cleaning job."""
    folder = new_run_dir(spark, "clean-demand")
    return clean_and_save(_current_respondent_totals(spark, tables_dir), "respondent", folder)[1]


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables registered as views under their own names.


def _cleaning_ctes(source: str, key: str) -> str:
    """Calendar, z-scores, masking and fill of ``source`` (key, period, value) per ``key``."""
    return f"""
WITH src AS ({source}),
bounds AS (SELECT {key}, min(period) AS lo, max(period) AS hi FROM src GROUP BY {key}),
days AS (SELECT {key}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period FROM bounds),
cal AS (
    SELECT d.{key}, d.period, s.value, s.period IS NULL AS was_missing
    FROM days d LEFT JOIN src s ON s.{key} = d.{key} AND s.period = d.period
),
scored AS (
    SELECT *, (value - avg(value) OVER (PARTITION BY {key}))
              / nullif(stddev_samp(value) OVER (PARTITION BY {key}), 0) AS z
    FROM cal
),
masked AS (
    SELECT {key}, period, was_missing, value AS original_value, coalesce(abs(z) > 4, false) AS is_outlier,
           CASE WHEN coalesce(abs(z) > 4, false) THEN NULL ELSE value END AS v
    FROM scored
),
neighbours AS (
    SELECT *,
        last_value(CASE WHEN v IS NOT NULL THEN period END IGNORE NULLS) OVER fwd AS d0,
        last_value(v IGNORE NULLS) OVER fwd AS v0,
        first_value(CASE WHEN v IS NOT NULL THEN period END IGNORE NULLS) OVER bwd AS d1,
        first_value(v IGNORE NULLS) OVER bwd AS v1
    FROM masked
    WINDOW fwd AS (PARTITION BY {key} ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bwd AS (PARTITION BY {key} ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
cleaned AS (
    SELECT {key}, period, was_missing, is_outlier, original_value,
        CASE WHEN v IS NOT NULL THEN v
             WHEN d0 IS NULL THEN NULL
             WHEN d1 IS NULL THEN v0
             ELSE v0 + (v1 - v0) * datediff('day', d0, period) / datediff('day', d0, d1) END AS value,
        CASE WHEN v IS NOT NULL THEN NULL
             WHEN d0 IS NULL THEN 'left_missing'
             WHEN d1 IS NULL THEN 'carried_forward'
             ELSE 'interpolated' END AS action
    FROM neighbours
)
"""


def _clean_sql(source: str, key: str) -> str:
    return _cleaning_ctes(source, key) + f"SELECT {key}, period, value, was_missing, is_outlier FROM cleaned"


def _log_sql(source: str, key: str) -> str:
    return _cleaning_ctes(source, key) + f"""
SELECT {key}, period, CASE WHEN was_missing THEN 'missing' ELSE 'outlier' END AS issue,
       original_value, value AS clean_value, action
FROM cleaned WHERE was_missing OR is_outlier
"""


_CURRENT_DEMAND = """
SELECT respondent, period, arg_max(value, snapshot_date) AS value
FROM (SELECT snapshot_date, period, respondent, sum(value) AS value
      FROM raw_snapshots WHERE type = 'D' GROUP BY ALL)
GROUP BY respondent, period
"""

CLEAN_RESPONDENT_SERIES_SQL = _clean_sql("SELECT respondent, period, value FROM respondent_series", "respondent")
CLEAN_TIMEZONE_SERIES_SQL = _clean_sql("SELECT timezone, period, value FROM timezone_series", "timezone")
CLEANING_LOG_SQL = _log_sql("SELECT respondent, period, value FROM respondent_series", "respondent")
CLEAN_DEMAND_SQL = _clean_sql(_CURRENT_DEMAND, "respondent")
CLEAN_DEMAND_LOG_SQL = _log_sql(_CURRENT_DEMAND, "respondent")

COMPLETE_CALENDAR_SQL = _cleaning_ctes("SELECT respondent, period, value FROM respondent_series", "respondent") \
    + "SELECT respondent, period, original_value AS value, was_missing FROM cleaned"

SERIES_ZSCORES_SQL = """
SELECT respondent, period, value,
       (value - avg(value) OVER (PARTITION BY respondent))
       / nullif(stddev_samp(value) OVER (PARTITION BY respondent), 0) AS z
FROM respondent_series
"""

MASK_OUTLIERS_SQL = """
WITH scored AS (
    SELECT respondent, period, value,
           coalesce(abs((value - avg(value) OVER (PARTITION BY respondent))
                    / nullif(stddev_samp(value) OVER (PARTITION BY respondent), 0)) > 4, false) AS is_outlier
    FROM respondent_series
)
SELECT respondent, period, CASE WHEN is_outlier THEN NULL ELSE value END AS value, is_outlier FROM scored
"""

INTERPOLATE_LINEAR_SQL = _cleaning_ctes(
    "SELECT respondent, period, value FROM respondent_series", "respondent"
).replace("coalesce(abs(z) > 4, false)", "false") + "SELECT respondent, period, value FROM cleaned"
