"""Jobs over the stored snapshots: revisions, current totals and upserts.

The stored snapshots are the audit record.  From them these jobs derive the
revision trail (each snapshot against the one before it), the current daily
totals per operator and per timezone (aggregate each snapshot, the latest
snapshot's total wins) and the upserted series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.calendar import bucket_start
from gridledger.operators.observations import CONFIRMED_DEMAND, confirmed_demand
from gridledger.operators.revisions import (
    changed_pairs,
    revision_counts as count_revisions,
    revision_lags as lag_profile,
    revisions_between,
    snapshot_pairs,
)
from gridledger.operators.totals import latest_totals, latest_totals_long, snapshot_totals
from gridledger.session import new_run_dir
from gridledger.sources.stores import RevisionLog
from gridledger.sources.tables import read_table
from gridledger.sources.warehouse import Warehouse

# Example parameters of the named queries below.
EXAMPLE_COMPARE_AS_OF = dt.date(2025, 11, 3)
EXAMPLE_OLD_SNAPSHOT = dt.date(2025, 11, 1)
EXAMPLE_NEW_SNAPSHOT = dt.date(2025, 11, 2)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_snapshots")


def previous_snapshot_rows(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """All lines of the latest snapshot strictly before ``as_of`` (none if there is none).

    The date is found first as one scalar so the line scan filters on it and
    Parquet skips everything else.
    """
    latest = snapshots.where(F.col("snapshot_date") < F.lit(as_of)).agg(F.max("snapshot_date")).first()[0]
    if latest is None:
        return snapshots.limit(0)
    return snapshots.where(F.col("snapshot_date") == F.lit(latest))


def revisions_of(snapshots: DataFrame, old: dt.date, new: dt.date) -> DataFrame:
    """Revision rows between two given snapshots, dated ``new``."""
    spark = snapshots.sparkSession
    pairs = spark.createDataFrame([(new, old)], "revision_date date, previous_date date")
    both = snapshots.where(F.col("snapshot_date").isin(old, new))
    return revisions_between(both, pairs)


def revision_trail(snapshots: DataFrame) -> DataFrame:
    """Every snapshot against the latest earlier one, all types."""
    return revisions_between(snapshots, snapshot_pairs(snapshots.select("snapshot_date")))


def write_revision_trail(snapshots: DataFrame, log: RevisionLog) -> DataFrame:
    """Rebuild the whole trail partitioned by ``revision_date`` and return it as stored."""
    log.rebuild(revision_trail(snapshots))
    return log.read()


def per_period_counts(snapshots: DataFrame) -> DataFrame:
    """Lines, distinct operators and confirmed lines per (snapshot_date, period)."""
    return snapshots.groupBy("snapshot_date", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("respondent").alias("respondents"),
        F.count_if(F.col("type") == CONFIRMED_DEMAND).alias("confirmed"),
    )


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def landing_lags(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date: first and last landing time, lines, days from its date to its last
    landing (UTC), and whether it first landed after a newer snapshot had already landed.

    The ordered window runs over one row per snapshot date, so it stays small.
    """
    per_date = snapshots.groupBy("snapshot_date").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("lines"),
    )
    newer = Window.orderBy(F.col("snapshot_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earliest_newer = F.min("first_landed_at").over(newer)
    return per_date.select(
        "snapshot_date", "first_landed_at", "last_landed_at", "lines",
        F.datediff(utc_day(F.col("last_landed_at")), F.col("snapshot_date")).alias("lag_days"),
        F.coalesce(F.col("first_landed_at") > earliest_newer, F.lit(False)).alias("landed_after_newer"),
    )


def activity_spans(series: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per operator: the span of its stored series and of its confirmed snapshot lines.

    Two small aggregates (one row per operator each) joined on the operator.
    """
    stored = series.groupBy("respondent").agg(F.min("period").alias("stored_first"),
                                              F.max("period").alias("stored_last"))
    seen = confirmed_demand(snapshots).groupBy("respondent").agg(
        F.min("period").alias("snapshot_first"),
        F.max("period").alias("snapshot_last"),
        F.max("snapshot_date").alias("last_snapshot_date"),
    )
    return stored.join(seen, "respondent", "full_outer")


# ---------------------------------------------------------------- named queries

def previous_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = EXAMPLE_COMPARE_AS_OF) -> DataFrame:
    """The stored snapshot a run on ``as_of`` compares against."""
    return previous_snapshot_rows(_snapshots(spark, tables_dir), as_of)


def confirmed_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed-demand lines of all stored snapshots, unchanged."""
    return confirmed_demand(_snapshots(spark, tables_dir))


def detect_revisions(spark: SparkSession, tables_dir: str, old: dt.date = EXAMPLE_OLD_SNAPSHOT,
                     new: dt.date = EXAMPLE_NEW_SNAPSHOT) -> DataFrame:
    """Values that changed between two given snapshots."""
    return revisions_of(_snapshots(spark, tables_dir), old, new)


def snapshot_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which periods each stored snapshot carries, with line, operator and confirmed counts."""
    return per_period_counts(_snapshots(spark, tables_dir))


def snapshot_totals_by_respondent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmed-demand total of each operator within each snapshot."""
    return snapshot_totals(_snapshots(spark, tables_dir), "respondent")


def snapshot_totals_by_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmed-demand total of each timezone label within each snapshot."""
    return snapshot_totals(_snapshots(spark, tables_dir), "timezone")


def revision_history_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision trail of the stored snapshots, lazily (nothing written)."""
    return revision_trail(_snapshots(spark, tables_dir))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of all revisions, written partitioned by revision date."""
    log = RevisionLog(spark, f"{new_run_dir(spark, 'revision-history')}/revisions")
    return write_revision_trail(_snapshots(spark, tables_dir), log)


def revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator: how often and by how much its values were revised."""
    snapshots = _snapshots(spark, tables_dir)
    return count_revisions(changed_pairs(snapshots, snapshot_pairs(snapshots.select("snapshot_date"))))


def revision_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after a period its published values still get revised."""
    snapshots = _snapshots(spark, tables_dir)
    return lag_profile(changed_pairs(snapshots, snapshot_pairs(snapshots.select("snapshot_date"))))


def snapshot_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each stored snapshot landed relative to its date, and which landed out of order."""
    return landing_lags(_snapshots(spark, tables_dir))


def respondent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each operator starts and stops reporting, in the stored series and in the snapshots."""
    return activity_spans(read_table(spark, tables_dir, "respondent_series"), _snapshots(spark, tables_dir))


def latest_respondent_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily confirmed demand per operator, with the winning snapshot as version."""
    return latest_totals(_snapshots(spark, tables_dir), "respondent").select("respondent", "period", "value",
                                                                            "version")


def latest_timezone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily confirmed demand per timezone label, with the winning snapshot as version."""
    return latest_totals(_snapshots(spark, tables_dir), "timezone").select("timezone", "period", "value", "version")


def weekly_demand_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly confirmed demand of all operators from the current snapshot totals."""
    current = latest_totals(_snapshots(spark, tables_dir), "respondent")
    return (current.select(bucket_start(F.col("period"), "weekly").alias("week"), "value")
            .groupBy("week").agg(F.sum("value").alias("value")))


def _upsert_from_snapshots(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    warehouse = Warehouse.open(
        spark, new_run_dir(spark, f"upsert-{kind}"),
        timezone_base=read_table(spark, tables_dir, "timezone_series"),
        respondent_base=read_table(spark, tables_dir, "respondent_series"),
    )
    totals = latest_totals(_snapshots(spark, tables_dir), kind)
    store = warehouse.series(kind)
    store.upsert(warehouse.stage(totals, f"{kind}-totals"))
    warehouse.clear_staging()
    return store.read().select(kind, "period", "value")


def upsert_respondent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest snapshot totals into the stored operator series."""
    return _upsert_from_snapshots(spark, tables_dir, "respondent")


def upsert_timezone_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest snapshot totals into the stored timezone series."""
    return _upsert_from_snapshots(spark, tables_dir, "timezone")


def refresh_series_from_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert both series with the current totals of ``snapshots`` in one pass."""
    warehouse.upsert_totals(warehouse.stage(latest_totals_long(snapshots), "current-totals"))
    warehouse.clear_staging()



# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables registered as views under their own names.

PREVIOUS_SNAPSHOT_SQL = """
SELECT * FROM raw_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_snapshots WHERE snapshot_date < DATE '2025-11-03')
"""

CONFIRMED_DEMAND_SQL = "SELECT * FROM raw_snapshots WHERE type = 'D'"

DETECT_REVISIONS_SQL = """
SELECT n.snapshot_date AS revision_date, n.period, n.respondent, n.timezone, n.type,
       o.value AS value_old, n.value AS value_new
FROM raw_snapshots o JOIN raw_snapshots n
  ON o.period = n.period AND o.respondent = n.respondent
 AND o.timezone IS NOT DISTINCT FROM n.timezone AND o.type = n.type
WHERE o.snapshot_date = DATE '2025-11-01' AND n.snapshot_date = DATE '2025-11-02' AND o.value <> n.value
"""

SNAPSHOT_PERIODS_SQL = """
SELECT snapshot_date, period, count(*) AS lines, count(DISTINCT respondent) AS respondents,
       count(*) FILTER (WHERE type = 'D') AS confirmed
FROM raw_snapshots GROUP BY snapshot_date, period
"""

SNAPSHOT_TOTALS_BY_RESPONDENT_SQL = """
SELECT snapshot_date, period, respondent, sum(value) AS value
FROM raw_snapshots WHERE type = 'D' GROUP BY ALL
"""

SNAPSHOT_TOTALS_BY_TIMEZONE_SQL = """
SELECT snapshot_date, period, timezone, sum(value) AS value
FROM raw_snapshots WHERE type = 'D' AND timezone IS NOT NULL GROUP BY ALL
"""

# Every snapshot paired with the latest earlier one.
REVISION_TRAIL_CTES = """
WITH dates AS (SELECT DISTINCT snapshot_date FROM raw_snapshots),
pairs AS (
    SELECT snapshot_date AS revision_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM dates
),
trail AS (
    SELECT p.revision_date, n.period, n.respondent, n.timezone, n.type,
           o.value AS value_old, n.value AS value_new
    FROM pairs p
    JOIN raw_snapshots n ON n.snapshot_date = p.revision_date
    JOIN raw_snapshots o ON o.snapshot_date = p.previous_date
     AND o.period = n.period AND o.respondent = n.respondent
     AND o.timezone IS NOT DISTINCT FROM n.timezone AND o.type = n.type
    WHERE o.value <> n.value
)
"""

REVISION_HISTORY_SQL = REVISION_TRAIL_CTES + "SELECT * FROM trail"

REVISION_COUNTS_SQL = REVISION_TRAIL_CTES + """
SELECT respondent, count(*) AS revisions, count(*) FILTER (WHERE type = 'D') AS confirmed_revisions,
       sum(abs(value_new - value_old)) AS abs_change, max(revision_date) AS last_revision_date
FROM trail GROUP BY respondent
"""

REVISION_LAGS_SQL = REVISION_TRAIL_CTES + """
SELECT CAST(datediff('day', period, revision_date) AS INTEGER) AS lag_days, count(*) AS revisions,
       count(*) FILTER (WHERE type = 'D') AS confirmed_revisions, sum(abs(value_new - value_old)) AS abs_change
FROM trail GROUP BY 1
"""

SNAPSHOT_LANDING_LAG_SQL = """
WITH per_date AS (
    SELECT snapshot_date, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS lines
    FROM raw_snapshots GROUP BY snapshot_date
)
SELECT snapshot_date, first_landed_at, last_landed_at, lines,
       CAST(datediff('day', snapshot_date, CAST(last_landed_at AS DATE)) AS INTEGER) AS lag_days,
       coalesce(first_landed_at > min(first_landed_at) OVER (ORDER BY snapshot_date DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS landed_after_newer
FROM per_date
"""

RESPONDENT_ACTIVITY_SQL = """
WITH stored AS (
    SELECT respondent, min(period) AS stored_first, max(period) AS stored_last
    FROM respondent_series GROUP BY respondent
),
seen AS (
    SELECT respondent, min(period) AS snapshot_first, max(period) AS snapshot_last,
           max(snapshot_date) AS last_snapshot_date
    FROM raw_snapshots WHERE type = 'D' GROUP BY respondent
)
SELECT coalesce(stored.respondent, seen.respondent) AS respondent, stored_first, stored_last,
       snapshot_first, snapshot_last, last_snapshot_date
FROM stored FULL OUTER JOIN seen ON stored.respondent = seen.respondent
"""

LATEST_RESPONDENT_DEMAND_SQL = """
WITH per_snapshot AS (
    SELECT snapshot_date, period, respondent, sum(value) AS value
    FROM raw_snapshots WHERE type = 'D' GROUP BY ALL
)
SELECT respondent, period, arg_max(value, snapshot_date) AS value, max(snapshot_date) AS version
FROM per_snapshot GROUP BY respondent, period
"""

LATEST_TIMEZONE_DEMAND_SQL = """
WITH per_snapshot AS (
    SELECT snapshot_date, period, timezone, sum(value) AS value
    FROM raw_snapshots WHERE type = 'D' AND timezone IS NOT NULL GROUP BY ALL
)
SELECT timezone, period, arg_max(value, snapshot_date) AS value, max(snapshot_date) AS version
FROM per_snapshot GROUP BY timezone, period
"""

WEEKLY_DEMAND_FROM_SNAPSHOTS_SQL = """
WITH latest AS (""" + LATEST_RESPONDENT_DEMAND_SQL + """)
SELECT CAST(date_trunc('week', period) AS DATE) AS week, sum(value) AS value FROM latest GROUP BY 1
"""

UPSERT_RESPONDENT_SERIES_SQL = """
WITH latest AS (""" + LATEST_RESPONDENT_DEMAND_SQL + """)
SELECT respondent, period, value FROM latest
UNION ALL
SELECT respondent, period, value FROM respondent_series s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.respondent = s.respondent AND l.period = s.period)
"""

UPSERT_TIMEZONE_SERIES_SQL = """
WITH latest AS (""" + LATEST_TIMEZONE_DEMAND_SQL + """)
SELECT timezone, period, value FROM latest
UNION ALL
SELECT timezone, period, value FROM timezone_series s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.timezone = s.timezone AND l.period = s.period)
"""
