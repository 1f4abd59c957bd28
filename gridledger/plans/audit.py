"""Audits of stored demand: what was known when, where totals come from, what distorts them, how good forecasts were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.operators.observations import CONFIRMED_DEMAND, confirmed_demand
from gridledger.operators.revisions import snapshot_pairs
from gridledger.operators.totals import SERIES_KEYS, snapshot_totals_long
from gridledger.plans.ingest import parsed_once
from gridledger.plans.repair import ALL_PAYLOAD_CTES, all_landings
from gridledger.sources.payloads import latest_valid_landings, typed_records
from gridledger.sources.tables import read_table

FORECAST = "DF"
SAME = 1e-9  # relative difference up to which two totals count as equal
GROUP = ["period", "respondent", "timezone"]


def differs(one: Column, other: Column) -> Column:
    return F.abs(one - other) > F.greatest(F.abs(one), F.abs(other)) * SAME


def total_history(snapshots: DataFrame) -> DataFrame:
    """Every daily total with the dates between which it was current: ``series, key, period, value, known_from, known_to``.

    ``known_to`` is the snapshot that brought another total, null while the total holds.  A snapshot
    without the pair, or with the same total, ends nothing.  A window holds one row per snapshot of a pair.
    """
    by_date = Window.partitionBy("series", "key", "period").orderBy("snapshot_date")
    before = F.lag("value").over(by_date)
    changes = (snapshot_totals_long(snapshots)
               .withColumn("_new", F.coalesce(differs(F.col("value"), before), F.lit(True)))
               .where("_new"))
    return changes.select("series", "key", "period", "value", F.col("snapshot_date").alias("known_from"),
                          F.lead("snapshot_date").over(by_date).alias("known_to"))


def as_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Both series as they stood after the snapshots up to ``day``: ``series, key, period, value``."""
    held = (F.col("known_from") <= F.lit(day)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(day)))
    return history.where(held).select("series", "key", "period", "value")


def traced_totals(parsed: DataFrame) -> DataFrame:
    """Daily totals of every run with the landings they were built from and how many records had no usable value.

    ``parsed`` holds parsed landings that were written and read back; each page counts through its latest
    valid one.  Repeated records count each time, and a null key drops a record from that series only.
    """
    records = typed_records(latest_valid_landings(parsed, materialized=True), keep_missing=True)
    kinds = F.array(*[F.struct(F.lit(kind).alias("series"), F.col(kind).alias("key")) for kind in SERIES_KEYS])
    return (confirmed_demand(records).select("run_date", "period", "value", "payload_id", F.inline(kinds))
            .where(F.col("key").isNotNull())
            .groupBy("run_date", "series", "key", "period")
            .agg(F.sum("value").alias("value"), F.count("value").alias("records"),
                 F.count_if(F.col("value").isNull()).alias("missing"),
                 F.array_sort(F.collect_set("payload_id")).alias("payload_ids")))


def snapshot_faults(snapshots: DataFrame) -> DataFrame:
    """Faults per (snapshot, period, operator, timezone): ``issue``, the ``lines`` concerned and their ``amount``.

    ``repeated``: copies of confirmed lines with an equal value, beyond the first.  ``miscoded``: lines whose
    type is confirmed demand but for case or white space around it.  ``vanished``: confirmed lines that the
    snapshot before has and this one lacks, though it covers the period.
    """
    confirmed = F.col("type") == CONFIRMED_DEMAND
    alike = F.col("type").rlike(rf"(?iU)^\s*{CONFIRMED_DEMAND}\s*\z")
    kind = F.when(confirmed, "confirmed").when(alike, "miscoded")
    counted = (snapshots.select("snapshot_date", *GROUP, kind.alias("kind"), "value").where("kind IS NOT NULL")
               .groupBy("snapshot_date", *GROUP, "kind", "value").agg(F.count("*").alias("lines")))
    copies, coded = F.col("lines") - 1, F.col("kind") == "confirmed"
    groups = counted.groupBy("snapshot_date", *GROUP).agg(
        F.struct(F.sum(F.when(coded, copies)).alias("lines"),
                 F.sum(F.when(coded & (copies > 0), copies * F.col("value"))).alias("amount")).alias("repeated"),
        *[F.struct(F.sum(F.when(F.col("kind") == name, F.col("lines"))).alias("lines"),
                   F.sum(F.when(F.col("kind") == name, F.col("lines") * F.col("value"))).alias("amount")).alias(name)
          for name in ("miscoded", "confirmed")])

    issues = F.array(*[F.struct(F.lit(name).alias("issue"), f"{name}.lines", f"{name}.amount") for name in ("repeated", "miscoded")])
    found = groups.select("snapshot_date", *GROUP, F.inline(issues)).where("lines > 0")

    # A group vanishes where the next snapshot covers its period but the group's next confirmed lines are later or none.
    following = F.lead("snapshot_date").over(Window.partitionBy(*GROUP).orderBy("snapshot_date"))
    next_dates = snapshot_pairs(snapshots.select("snapshot_date"))  # one row per snapshot date
    held = (groups.where("confirmed.lines > 0").withColumn("_following", following)
            .join(F.broadcast(next_dates), F.col("snapshot_date") == F.col("previous_date"))
            .where(~F.col("_following").eqNullSafe(F.col("revision_date"))))
    covered = snapshots.select(F.col("snapshot_date").alias("revision_date"), "period").distinct()
    vanished = held.join(covered, ["revision_date", "period"], "left_semi").select(
        F.col("revision_date").alias("snapshot_date"), *GROUP, F.lit("vanished").alias("issue"), "confirmed.lines", "confirmed.amount")
    return found.unionByName(vanished)


def forecast_errors(snapshots: DataFrame) -> DataFrame:
    """Per operator, how its forecasts as first published compare with confirmed demand as it stands now.

    Several lines of a snapshot count as their mean.  Both sides are summed over timezones, of those that
    have both.  ``error`` is forecast minus demand: ``bias`` its mean, ``mae`` its mean size, ``error_pct``
    its size as a share of demand (null unless demand is above 0), ``worst_day`` the day it is largest.
    """
    def mean(code: str) -> Column:
        return F.avg(F.when(F.col("type") == code, F.col("value")))

    published = (snapshots.where(F.col("type").isin(FORECAST, CONFIRMED_DEMAND))
                 .groupBy("snapshot_date", *GROUP)
                 .agg(mean(FORECAST).alias("forecast"), mean(CONFIRMED_DEMAND).alias("demand")))
    first = F.min_by("forecast", F.when(F.col("forecast").isNotNull(), F.col("snapshot_date")))
    latest = F.max_by("demand", F.when(F.col("demand").isNotNull(), F.col("snapshot_date")))
    days = (published.groupBy(*GROUP).agg(first.alias("forecast"), latest.alias("demand"))
            .where("forecast IS NOT NULL AND demand IS NOT NULL")
            .groupBy("respondent", "period").agg(F.sum("forecast").alias("forecast"), F.sum("demand").alias("demand"))
            .withColumn("error", F.col("forecast") - F.col("demand")))
    size, demand = F.abs("error"), F.sum("demand")
    return days.groupBy("respondent").agg(
        F.count("*").alias("days"), F.avg("error").alias("bias"), F.avg(size).alias("mae"),
        F.when(demand > 0, 100 * F.sum(size) / demand).alias("error_pct"),
        F.max_by("period", F.struct(size, -F.unix_date("period"))).alias("worst_day"))


# ---------------------------------------------------------------- named queries

def demand_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily total that was ever current, with the time it was."""
    return total_history(read_table(spark, tables_dir, "raw_snapshots"))


def trace_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's daily totals with the landed responses behind them."""
    return traced_totals(parsed_once(all_landings(spark, tables_dir)))


def snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of the stored snapshots that distort demand totals."""
    return snapshot_faults(read_table(spark, tables_dir, "raw_snapshots"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each operator's day-ahead forecasts were off."""
    return forecast_errors(read_table(spark, tables_dir, "raw_snapshots"))


# ---------------------------------------------------------------- result SQL

DEMAND_AS_KNOWN_SQL = """
WITH total AS (
    SELECT 'respondent' AS series, respondent AS key, period, snapshot_date, sum(value) AS value
    FROM raw_snapshots WHERE type = 'D' AND respondent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'timezone', timezone, period, snapshot_date, sum(value)
    FROM raw_snapshots WHERE type = 'D' AND timezone IS NOT NULL GROUP BY ALL
),
change AS (
    SELECT *, lag(value) OVER pair AS before FROM total WINDOW pair AS (PARTITION BY series, key, period ORDER BY snapshot_date)
    QUALIFY before IS NULL OR abs(value - before) > 1e-9 * greatest(abs(value), abs(before))
)
SELECT series, key, period, value, snapshot_date AS known_from,
       lead(snapshot_date) OVER (PARTITION BY series, key, period ORDER BY snapshot_date) AS known_to
FROM change
"""

TRACE_TOTALS_SQL = ALL_PAYLOAD_CTES + """
, line AS (
    SELECT run_date, 'respondent' AS series, respondent AS key, period, value, payload_id FROM typed WHERE type = 'D'
    UNION ALL
    SELECT run_date, 'timezone', timezone, period, value, payload_id FROM typed WHERE type = 'D'
)
SELECT run_date, series, key, period, sum(value) AS value, count(value) AS records, count(*) - count(value) AS missing,
       list_sort(list(DISTINCT payload_id)) AS payload_ids
FROM line WHERE key IS NOT NULL GROUP BY run_date, series, key, period
"""

SNAPSHOT_AUDIT_SQL = r"""
WITH repeated AS (
    SELECT snapshot_date, period, respondent, timezone, value, count(*) - 1 AS copies
    FROM raw_snapshots WHERE type = 'D' GROUP BY ALL HAVING count(*) > 1
),
date AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM raw_snapshots)
)
SELECT snapshot_date, period, respondent, timezone, 'repeated' AS issue, CAST(sum(copies) AS BIGINT) AS lines,
       sum(copies * value) AS amount
FROM repeated GROUP BY ALL
UNION ALL
SELECT snapshot_date, period, respondent, timezone, 'miscoded', count(*), sum(value)
FROM raw_snapshots WHERE type <> 'D' AND regexp_full_match(type, '\s*[dD]\s*') GROUP BY ALL
UNION ALL
SELECT d.snapshot_date, o.period, o.respondent, o.timezone, 'vanished', count(*), sum(o.value)
FROM date d JOIN raw_snapshots o ON o.snapshot_date = d.previous_date AND o.type = 'D'
WHERE EXISTS (SELECT 1 FROM raw_snapshots n WHERE n.snapshot_date = d.snapshot_date AND n.period = o.period)
  AND NOT EXISTS (SELECT 1 FROM raw_snapshots n WHERE n.snapshot_date = d.snapshot_date AND n.period = o.period
                  AND n.respondent = o.respondent AND n.timezone IS NOT DISTINCT FROM o.timezone AND n.type = 'D')
GROUP BY ALL
"""

FORECAST_ACCURACY_SQL = """
WITH published AS (
    SELECT snapshot_date, period, respondent, timezone, type, avg(value) AS value
    FROM raw_snapshots WHERE type IN ('D', 'DF') GROUP BY ALL
),
both_sides AS (
    SELECT period, respondent, timezone, arg_min(value, snapshot_date) FILTER (WHERE type = 'DF') AS forecast,
           arg_max(value, snapshot_date) FILTER (WHERE type = 'D') AS demand
    FROM published GROUP BY ALL
),
day AS (
    SELECT respondent, period, sum(demand) AS demand, sum(forecast) - sum(demand) AS error
    FROM both_sides WHERE forecast IS NOT NULL AND demand IS NOT NULL GROUP BY ALL
)
SELECT respondent, count(*) AS days, avg(error) AS bias, avg(abs(error)) AS mae,
       CASE WHEN sum(demand) > 0 THEN 100 * sum(abs(error)) / sum(demand) END AS error_pct,
       first(period ORDER BY abs(error) DESC, period) AS worst_day
FROM day GROUP BY respondent
"""
