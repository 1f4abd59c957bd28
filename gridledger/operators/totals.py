"""Daily totals per timezone label or per operator.

Totals are sums of ``value`` per (period, key).  Null keys form no group:
a line without a timezone still counts for its operator but not for any
timezone.  Repeated lines count each time.

Across snapshots the rule is *aggregate each snapshot, then the latest
snapshot's total wins* for each (key, period) - a later total replaces an
earlier one even when it was built from fewer lines.  Summing the latest
lines instead gives different, wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.observations import confirmed_demand

SERIES_KEYS = ("timezone", "respondent")


def daily_totals(rows: DataFrame, key: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum ``value`` per (``by``..., period, key), skipping null keys.

    The aggregate is planned partial-then-final, so each task combines its
    own lines before anything is shuffled.
    """
    return (rows.where(F.col(key).isNotNull())
            .groupBy(*by, "period", key)
            .agg(F.sum("value").alias("value")))


def snapshot_totals(snapshots: DataFrame, key: str) -> DataFrame:
    """Confirmed-demand total per (snapshot_date, period, key)."""
    return daily_totals(confirmed_demand(snapshots), key, by=("snapshot_date",))


def latest_totals(snapshots: DataFrame, key: str) -> DataFrame:
    """Per (key, period): the total of the latest snapshot holding the pair.

    Returns ``key, period, value, version`` where ``version`` is that
    snapshot's date.  Two partial aggregates: per snapshot, then a
    ``max_by`` per pair; each shuffles only already-combined rows.
    """
    per_snapshot = snapshot_totals(snapshots, key)
    return (per_snapshot.groupBy(key, "period")
            .agg(F.max_by("value", "snapshot_date").alias("value"),
                 F.max("snapshot_date").alias("version")))


def run_totals(observations: DataFrame, version: str | None = None) -> DataFrame:
    """Both kinds of confirmed-demand totals of one batch, in long form.

    Columns ``series, key, period, value``; ``series`` is "timezone" or
    "respondent".  Each line is emitted once per series kind and a single
    aggregate builds both, so the input is scanned once and shuffled once.
    With ``version`` naming a date column, each total also gets
    ``version`` = the newest such date among its lines.
    """
    confirmed = confirmed_demand(observations)
    kinds = F.array(*[F.struct(F.lit(kind).alias("series"), F.col(kind).alias("key")) for kind in SERIES_KEYS])
    carried = [F.col(version).alias("_version")] if version else []
    aggs = [F.sum("value").alias("value")]
    if version:
        aggs.append(F.max("_version").alias("version"))
    return (confirmed.select("period", "value", *carried, F.inline(kinds))
            .where(F.col("key").isNotNull())
            .groupBy("series", "key", "period")
            .agg(*aggs))


def snapshot_totals_long(snapshots: DataFrame) -> DataFrame:
    """Confirmed-demand totals of both kinds per snapshot: ``series, key, period, snapshot_date, value``.

    Sums combine: totals of parts of a snapshot add up to the snapshot's total.
    """
    confirmed = confirmed_demand(snapshots)
    kinds = F.array(*[F.struct(F.lit(kind).alias("series"), F.col(kind).alias("key")) for kind in SERIES_KEYS])
    return (confirmed.select("snapshot_date", "period", "value", F.inline(kinds))
            .where(F.col("key").isNotNull())
            .groupBy("series", "key", "period", "snapshot_date")
            .agg(F.sum("value").alias("value")))


def latest_of(per_snapshot: DataFrame) -> DataFrame:
    """Per (series, key, period): the total of the latest snapshot, with its date as ``version``."""
    return (per_snapshot.groupBy("series", "key", "period")
            .agg(F.max_by("value", "snapshot_date").alias("value"),
                 F.max("snapshot_date").alias("version")))


def latest_totals_long(snapshots: DataFrame) -> DataFrame:
    """:func:`latest_totals` for both kinds at once: ``series, key, period, value, version``."""
    return latest_of(snapshot_totals_long(snapshots))


def to_long(timezone_rows: DataFrame, respondent_rows: DataFrame) -> DataFrame:
    """Stack a timezone table and a respondent table as ``series, key, period, value``."""
    tz = timezone_rows.select(F.lit("timezone").alias("series"), F.col("timezone").alias("key"), "period", "value")
    resp = respondent_rows.select(F.lit("respondent").alias("series"), F.col("respondent").alias("key"), "period", "value")
    return tz.unionByName(resp)
