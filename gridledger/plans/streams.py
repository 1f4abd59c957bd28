"""Named queries running the streaming jobs over the stored tables.

Each run gets a fresh warehouse and checkpoint in the shared folder, streams
every file of the table landed in the tables folder (``availableNow``) and
returns the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.plans.history import REVISION_HISTORY_SQL
from gridledger.plans.ingest import PAYLOAD_CTES
from gridledger.session import new_run_dir
from gridledger.sources.listing import glob_names
from gridledger.sources.tables import read_table, table_path
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.payload_stream import current_series, quarantined_pages, stream_daily_runs
from gridledger.streaming.rollups import refresh_rollups, rollups
from gridledger.streaming.snapshot_stream import incremental_ingest as ingest_snapshot_files
from gridledger.streaming.snapshot_stream import revision_log_stream


def landed_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern to stream a stored table from: its own folder, or the one file it is."""
    path = table_path(tables_dir, name)
    return (path, None) if glob_names(spark, path) else (tables_dir, f"{name}.parquet")


def _ingested(spark: SparkSession, tables_dir: str, job: str, **options) -> Warehouse:
    """A fresh warehouse over the stored series after streaming every landed snapshot file into it."""
    root = new_run_dir(spark, job)
    warehouse = Warehouse.open(spark, root,
                               timezone_base=read_table(spark, tables_dir, "timezone_series"),
                               respondent_base=read_table(spark, tables_dir, "respondent_series"))
    source, pattern = landed_files(spark, tables_dir, "raw_snapshots")
    ingest_snapshot_files(warehouse, source, f"{root}/_checkpoint", file_glob=pattern, **options)
    return warehouse


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both series after streaming every landed snapshot file into them."""
    return _ingested(spark, tables_dir, "incremental-ingest").series_long()


def stream_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly and yearly totals of both series, kept current while snapshots stream in."""
    return rollups(_ingested(spark, tables_dir, "rollup-stream", after_update=refresh_rollups))


def streaming_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot's current revision log after streaming all landed snapshot files."""
    root = new_run_dir(spark, "revision-stream")
    source, pattern = landed_files(spark, tables_dir, "raw_snapshots")
    log = revision_log_stream(spark, source, root, f"{root}/_checkpoint", file_glob=pattern)
    return log.current()


def stream_daily_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both series after streaming every landed daily-run page through the daily ingest."""
    root = new_run_dir(spark, "payload-stream")
    warehouse = Warehouse.open(spark, root,
                               snapshot_base=read_table(spark, tables_dir, "raw_snapshots"),
                               timezone_base=read_table(spark, tables_dir, "timezone_series"),
                               respondent_base=read_table(spark, tables_dir, "respondent_series"))
    source, pattern = landed_files(spark, tables_dir, "api_payloads")
    stream_daily_runs(warehouse, source, f"{root}/_checkpoint", file_glob=pattern)
    return current_series(warehouse)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without a valid landing after streaming the landings of a time with many outages."""
    root = new_run_dir(spark, "quarantine-stream")
    warehouse = Warehouse.open(spark, root)
    source, pattern = landed_files(spark, tables_dir, "outage_payloads")
    stream_daily_runs(warehouse, source, f"{root}/_checkpoint", file_glob=pattern, one_day_pages=True)
    return quarantined_pages(warehouse)


# ---------------------------------------------------------------- result SQL
# DuckDB statements stating the final state each stream reaches.

INCREMENTAL_INGEST_SQL = """
WITH per_snapshot AS (
    SELECT 'timezone' AS series, timezone AS key, period, snapshot_date, sum(value) AS value
    FROM raw_snapshots WHERE type = 'D' AND timezone IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'respondent' AS series, respondent AS key, period, snapshot_date, sum(value) AS value
    FROM raw_snapshots WHERE type = 'D' GROUP BY ALL
),
totals AS (
    SELECT series, key, period, arg_max(value, snapshot_date) AS value FROM per_snapshot GROUP BY ALL
),
stored AS (
    SELECT 'timezone' AS series, timezone AS key, period, value FROM timezone_series
    UNION ALL
    SELECT 'respondent' AS series, respondent AS key, period, value FROM respondent_series
)
SELECT series, key, period, value FROM totals
UNION ALL
SELECT series, key, period, value FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.series = s.series AND t.key = s.key AND t.period = s.period)
"""

STREAM_ROLLUPS_SQL = f"""
SELECT series, key, grain, CAST(date_trunc(grain, period) AS DATE) AS start, sum(value) AS value, count(value) AS days
FROM ({INCREMENTAL_INGEST_SQL}), (SELECT unnest(['week', 'month', 'year']) AS grain) GROUP BY ALL
"""

STREAMING_REVISION_LOG_SQL = REVISION_HISTORY_SQL

STREAM_DAILY_PAYLOADS_SQL = PAYLOAD_CTES + """
, accepted_runs AS (
    SELECT run_date FROM (
        SELECT run_date, request_start, request_end, request_offset, bool_or(reason IS NULL) AS has_valid
        FROM checked WHERE request_start < request_end GROUP BY ALL
    ) GROUP BY run_date HAVING bool_and(has_valid)
),
run_rows AS (
    SELECT * FROM typed
    WHERE request_start < request_end AND run_date IN (SELECT run_date FROM accepted_runs)
      AND value IS NOT NULL AND period BETWEEN run_date - INTERVAL 2 DAY AND run_date AND type = 'D'
),
per_run AS (
    SELECT 'timezone' AS series, timezone AS key, period, run_date, sum(value) AS value
    FROM run_rows WHERE timezone IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'respondent' AS series, respondent AS key, period, run_date, sum(value) AS value
    FROM run_rows GROUP BY ALL
),
totals AS (SELECT series, key, period, arg_max(value, run_date) AS value FROM per_run GROUP BY ALL),
stored AS (
    SELECT 'timezone' AS series, timezone AS key, period, value FROM timezone_series
    UNION ALL
    SELECT 'respondent' AS series, respondent AS key, period, value FROM respondent_series
)
SELECT series, key, period, value FROM totals
UNION ALL
SELECT series, key, period, value FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.series = s.series AND t.key = s.key AND t.period = s.period)
"""

STREAM_QUARANTINE_SQL = PAYLOAD_CTES.replace("api_payloads", "outage_payloads") + """
SELECT run_date, request_start, request_end, request_offset, count(*) AS landings,
       max(landed_at) AS last_landed_at, arg_max(reason, (landed_at, payload_id)) AS reason
FROM checked GROUP BY ALL HAVING count(*) = count(reason)
"""
