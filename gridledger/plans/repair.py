"""Repair jobs: which days to fetch again, and both series rebuilt from everything landed or stored.

Both read the landed pages of normal times and of outages together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.totals import snapshot_totals_long, to_long
from gridledger.plans.ingest import PAYLOAD_CTES, parsed_once
from gridledger.session import new_run_dir
from gridledger.sources.payloads import latest_valid_landings, page_status, parse_landings, typed_records
from gridledger.sources.tables import read_table

# Where a value can come from; at equal versions the later one in this list wins.
SOURCES = ("stored", "history", "snapshot", "run")


def days_to_refetch(parsed: DataFrame) -> DataFrame:
    """Days that requests asked for but none of them delivered whole.

    A request is complete when each of its pages has a valid landing.  Requests are counted per day
    from one row each, so the pages' records are never moved.
    """
    failed = F.count_if(~F.col("has_valid_landing"))
    requests = page_status(parsed).groupBy("run_date", "request_start", "request_end").agg(failed.alias("failed"))
    days = requests.where("request_start <= request_end").withColumn("period", F.explode(F.sequence("request_start", "request_end")))
    return (days.groupBy("period")
            .agg(F.count("*").alias("requests"), F.sum("failed").alias("failed_pages"),
                 F.max("run_date").alias("last_run_date"), F.min("failed").alias("_least"))
            .where(F.col("_least") > 0).drop("_least"))


def incomplete_runs(parsed: DataFrame) -> DataFrame:
    """Daily runs (requests of several days) with pages that never landed validly, and how many."""
    pages = page_status(parsed.where("request_start < request_end")).where(~F.col("has_valid_landing"))
    return pages.groupBy("run_date").agg(F.count("*").alias("pages_without_valid_landing"))


def rebuild(parsed: DataFrame, snapshots: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Write both series anew to ``path/series`` and the runs left out to ``path/runs_left_out``.

    ``parsed`` holds parsed landings that were written and read back, ``stored`` both series in long form.
    Every source is summed per version first; then the latest version of each pair wins, and a stored
    value stays only where nothing else has its pair.  ``source`` says where a value comes from.
    """
    spark = parsed.sparkSession
    incomplete_runs(parsed).write.parquet(f"{path}/runs_left_out")
    left_out = spark.read.parquet(f"{path}/runs_left_out").select("run_date")
    typed = typed_records(latest_valid_landings(parsed, materialized=True), keep=["run_date", "request_start", "request_end"])
    lines = {
        "history": typed.where("request_start = request_end").withColumn("snapshot_date", F.col("run_date")),
        "run": typed.where("request_start < request_end").join(left_out, "run_date", "left_anti")
                    .withColumn("snapshot_date", F.col("run_date")),
        "snapshot": snapshots,
    }
    candidates = stored.withColumn("snapshot_date", F.lit(None).cast("date")).withColumn("source", F.lit("stored"))
    for source, rows in lines.items():
        candidates = candidates.unionByName(snapshot_totals_long(rows).withColumn("source", F.lit(source)))
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    # A missing version sorts before every date.
    best = F.max_by(F.struct("value", F.col("snapshot_date").alias("version"), "source"), F.struct("snapshot_date", rank))
    result = candidates.groupBy("series", "key", "period").agg(best.alias("best"))
    result.select("series", "key", "period", "best.*").write.parquet(f"{path}/series")
    return spark.read.parquet(f"{path}/series")


# ---------------------------------------------------------------- named queries

def all_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_payloads").unionByName(read_table(spark, tables_dir, "outage_payloads"))


def refetch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days to fetch again after failed requests."""
    return days_to_refetch(parse_landings(all_landings(spark, tables_dir)))


def rebuild_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both series rebuilt from all landed pages, snapshots and stored values, in a new folder."""
    stored = to_long(read_table(spark, tables_dir, "timezone_series"), read_table(spark, tables_dir, "respondent_series"))
    return rebuild(parsed_once(all_landings(spark, tables_dir)), read_table(spark, tables_dir, "raw_snapshots"), stored,
                   new_run_dir(spark, "rebuilt-series"))


# ---------------------------------------------------------------- result SQL

ALL_PAYLOAD_CTES = PAYLOAD_CTES.replace(
    "FROM api_payloads", "FROM (SELECT * FROM api_payloads UNION ALL BY NAME SELECT * FROM outage_payloads)")

REFETCH_DAYS_SQL = ALL_PAYLOAD_CTES + """
, page AS (
    SELECT run_date, request_start, request_end, request_offset, bool_or(reason IS NULL) AS good
    FROM checked GROUP BY ALL
),
request AS (
    SELECT run_date, request_start, request_end, count(*) FILTER (WHERE NOT good) AS failed FROM page GROUP BY ALL
),
asked AS (
    SELECT run_date, failed, CAST(unnest(generate_series(request_start, request_end, INTERVAL 1 DAY)) AS DATE) AS period
    FROM request
)
SELECT period, count(*) AS requests, CAST(sum(failed) AS BIGINT) AS failed_pages, max(run_date) AS last_run_date
FROM asked GROUP BY period HAVING min(failed) > 0
"""

REBUILD_SERIES_SQL = ALL_PAYLOAD_CTES + """
, left_out AS (
    SELECT run_date FROM checked WHERE request_start < request_end
    GROUP BY run_date, request_start, request_end, request_offset HAVING count(*) = count(reason)
),
line AS (
    SELECT 'history' AS source, 1 AS rank, run_date AS version, period, timezone, respondent, value
    FROM typed WHERE type = 'D' AND value IS NOT NULL AND request_start = request_end
    UNION ALL
    SELECT 'run', 3, run_date, period, timezone, respondent, value
    FROM typed WHERE type = 'D' AND value IS NOT NULL AND request_start < request_end
                 AND run_date NOT IN (SELECT run_date FROM left_out)
    UNION ALL
    SELECT 'snapshot', 2, snapshot_date, period, timezone, respondent, value FROM raw_snapshots WHERE type = 'D'
),
total AS (
    SELECT 'timezone' AS series, timezone AS key, period, source, rank, version, sum(value) AS value
    FROM line WHERE timezone IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'respondent', respondent, period, source, rank, version, sum(value)
    FROM line WHERE respondent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'timezone', timezone, period, 'stored', 0, NULL, value FROM timezone_series
    UNION ALL
    SELECT 'respondent', respondent, period, 'stored', 0, NULL, value FROM respondent_series
)
SELECT series, key, period, value, version, source FROM total
QUALIFY row_number() OVER (PARTITION BY series, key, period ORDER BY version DESC NULLS LAST, rank DESC) = 1
"""
