"""Dashboard computations over the stored daily series.

Inputs are series already cut to the report's filters (``key, period,
value``).  Every view is an aggregate: small results come back, the series
themselves never leave the executors.  Ranking uses
``orderBy(...).limit(n)``, which Spark plans as a per-partition top-n
followed by a merge of n rows per partition, and only the n winners are ever
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.calendar import BUCKET_COLUMNS, bucket_start, normalise_grain

TOP_N = 8
OTHERS = "Others"


def trend(series: DataFrame, grain: str) -> DataFrame:
    """Sum of all selected series per calendar bucket; empty buckets are absent."""
    grain = normalise_grain(grain)
    label = BUCKET_COLUMNS[grain]
    return (series.select(bucket_start(F.col("period"), grain).alias(label), "value")
            .groupBy(label).agg(F.sum("value").alias("value")))


def kpis(series: DataFrame) -> DataFrame:
    """One row: ``total`` (0 when empty), ``avg_daily``, ``peak`` and ``peak_date``.

    ``peak`` is the largest single key-day value, not the largest daily total;
    ``peak_date`` is its day, the earliest on a tie.  ``avg_daily`` averages
    the per-day totals over days that have rows.
    """
    return kpis_of_days(series.groupBy("period").agg(
        F.sum("value").alias("day_total"),
        F.max("value").alias("day_peak"),
    ))


def kpis_of_days(daily: DataFrame) -> DataFrame:
    """:func:`kpis` from one row per day: ``period, day_total, day_peak``."""
    peak_rank = F.struct(F.col("day_peak"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("period")))
    return daily.agg(
        F.coalesce(F.sum("day_total"), F.lit(0.0)).alias("total"),
        F.avg("day_total").alias("avg_daily"),
        F.max("day_peak").alias("peak"),
        F.max_by("period", F.when(F.col("day_peak").isNotNull(), peak_rank)).alias("peak_date"),
    )


def totals_by_key(series: DataFrame, key: str) -> DataFrame:
    """``key, total`` over the selected range."""
    return series.groupBy(key).agg(F.sum("value").alias("total"))


def top_keys(series: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """The n keys with the largest totals; ties ordered by key text ascending.

    Returns ``key, total, rank``.  The window only numbers the n rows left
    after the limit.
    """
    return top_totals(totals_by_key(series, key), key, n)


def top_totals(totals: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """:func:`top_keys` from ``key, total``."""
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(n)
    ranked = Window.orderBy(F.col("total").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(ranked))


def _guard_label(series: DataFrame, key: str, others: str) -> DataFrame:
    """Fail at run time if a real key collides with the Others label."""
    clash = F.raise_error(F.concat(F.lit(f"a {key} is named {others!r}, which is reserved for the remainder")))
    return series.withColumn(key, F.when(F.col(key) == F.lit(others), clash.cast("string")).otherwise(F.col(key)))


def contribution(series: DataFrame, key: str, n: int = TOP_N, others: str = OTHERS) -> DataFrame:
    """Daily value of each top-n key plus an ``others`` row per day, long form.

    A top key without a row on a day has no row there.  Every day that has
    any row gets an ``others`` row, 0 when the top keys cover the whole day;
    to guarantee it, each top-key row also contributes a zero to ``others``.
    One aggregate, one shuffle.
    """
    guarded = _guard_label(series, key, others)
    return label_days(guarded, top_keys(guarded, key, n), key, others).drop("peak")


def label_days(series: DataFrame, top: DataFrame, key: str, others: str = OTHERS) -> DataFrame:
    """:func:`contribution` for given ``top`` keys, with the largest single value behind each sum as ``peak``."""
    top = F.broadcast(top.select(key, F.lit(True).alias("_top")))
    own = F.struct(F.when(F.col("_top"), F.col(key)).otherwise(F.lit(others)).alias("label"), "value",
                   F.col("value").alias("peak"))
    rest = F.struct(F.lit(others).alias("label"), F.lit(0.0).alias("value"), F.lit(None).cast("double").alias("peak"))
    parts = F.when(F.col("_top"), F.array(own, rest)).otherwise(F.array(own))
    return (series.join(top, key, "left").select("period", F.inline(parts))
            .groupBy("period", "label").agg(F.sum("value").alias("value"), F.max("peak").alias("peak")))


def days_by_key(series: DataFrame, key: str, others: str = OTHERS) -> DataFrame:
    """One row per key: its ``total`` and its ``days``, an array of ``period, value`` as long as the range at most.

    All views of a report follow from it, so the series is read once; those that need only totals never
    read the days.  Fails if a key is named like the remainder.
    """
    return _guard_label(series, key, others).groupBy(key).agg(
        F.sum("value").alias("total"), F.collect_list(F.struct("period", "value")).alias("days"))


def contribution_wide(series: DataFrame, key: str, n: int = TOP_N, others: str = OTHERS) -> DataFrame:
    """:func:`contribution` as a date-by-label matrix, labels in rank order then ``others``.

    Only the n top names reach the driver, to fix the pivot's columns.
    """
    names = [row[0] for row in top_keys(series, key, n).orderBy("rank").select(key).collect()]
    long = contribution(series, key, n, others)
    return long.groupBy("period").pivot("label", names + [others]).agg(F.first("value")).orderBy("period")


def market_share(series: DataFrame, key: str, n: int = TOP_N, others: str = OTHERS) -> DataFrame:
    """Top-n totals plus the remainder (only when above 0), as shares of their sum.

    Returns ``label, total, share`` with unrounded percentages; at most n + 1
    rows reach the final window.
    """
    return shares_of_totals(totals_by_key(_guard_label(series, key, others), key), key, n, others)


def shares_of_totals(totals: DataFrame, key: str, n: int = TOP_N, others: str = OTHERS) -> DataFrame:
    """:func:`market_share` from ``key, total``."""
    top = top_totals(totals, key, n).select(key, "total")
    rest = (totals.join(F.broadcast(top.select(key)), key, "left_anti")
            .agg(F.sum("total").alias("total"))
            .where(F.col("total") > 0)
            .select(F.lit(others).alias("label"), "total"))
    shown = top.select(F.col(key).alias("label"), "total").unionByName(rest)
    return shown.withColumn("share", F.lit(100.0) * F.col("total") / F.sum("total").over(Window.partitionBy()))


def pivot_by_key(series: DataFrame, key: str) -> DataFrame:
    """Date by key matrix of daily sums, ordered by date: ``period`` and ``values``, a map from key to sum.

    Keys without a value on a day are absent from its map, and so are null keys.  However many keys
    there are, the table keeps two columns and no key list passes through the driver.
    """
    sums = series.where(F.col(key).isNotNull()).groupBy("period", key).agg(F.sum("value").alias("value"))
    cells = F.array_sort(F.collect_list(F.struct(key, "value")))
    return sums.groupBy("period").agg(F.map_from_entries(cells).alias("values")).orderBy("period")


def bounds(series: DataFrame) -> DataFrame:
    """First and last period, NULL for an empty table."""
    return series.agg(F.min("period").alias("first_date"), F.max("period").alias("last_date"))


def distinct_members(series: DataFrame, key: str, kind: str) -> DataFrame:
    return series.select(F.lit(kind).alias("kind"), F.col(key).alias("member")).distinct()
