"""Cleaning of daily series: calendar completion, 4-sigma masking, linear fill.

All steps work on every series at once, keyed by a column (``respondent`` or
``timezone``).  Every step is a window partitioned by the key, so the input
is hash-partitioned by key once and the calendar completion, scores and
fills all reuse that partitioning: the whole chain costs a single shuffle.  Each key holds at most one row per day
of its own span, which bounds the largest partition by the calendar, not by
the data volume.

Semantics, per key:

* calendar: one row per day from its first to its last period; added days
  have a NULL value and ``was_missing`` true;
* outliers: ``z = (value - mean) / stddev_samp`` over the non-null values,
  outliers included, computed once; ``|z| > 4`` (strictly) is an outlier and
  its value becomes NULL; a zero or undefined deviation flags nothing;
* fill: a NULL between two known days gets
  ``v0 + (v1 - v0) * (d - d0) / (d1 - d0)``; a NULL after the last known day
  takes the last known value; a NULL before the first known day stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTLIER_THRESHOLD = 4.0

MISSING = "missing"
OUTLIER = "outlier"
INTERPOLATED = "interpolated"
CARRIED_FORWARD = "carried_forward"
LEFT_MISSING = "left_missing"


def complete_calendar(series: DataFrame, key: str) -> DataFrame:
    """Add a NULL-valued row for every absent day inside each key's own span.

    No join: each stored day looks at the next stored day of its key
    (``lead`` over the key's window) and emits the missing days in between,
    so the key's span is covered from its first to its last stored day.
    Returns ``key, period, value, was_missing``.
    """
    by_day = Window.partitionBy(key).orderBy("period")
    with_next = series.select(key, "period", "value", F.lead("period").over(by_day).alias("_next"))
    stored = F.array(F.struct(F.col("period").alias("period"), F.col("value").cast("double").alias("value"),
                              F.lit(False).alias("was_missing")))
    gap_days = F.sequence(F.date_add("period", 1), F.date_sub("_next", 1))
    gap = F.transform(gap_days, lambda day: F.struct(day.alias("period"), F.lit(None).cast("double").alias("value"),
                                                     F.lit(True).alias("was_missing")))
    rows = F.when(F.datediff("_next", "period") > 1, F.concat(stored, gap)).otherwise(stored)
    return with_next.select(key, F.inline(rows))


def zscore(value: Column, key: str) -> Column:
    """Standard score of ``value`` within its key, NULL for zero or undefined deviation.

    Aggregates over the whole key partition are evaluated once per key.
    """
    whole = Window.partitionBy(key)
    return F.try_divide(value - F.avg(value).over(whole), F.stddev_samp(value).over(whole))


def with_zscores(series: DataFrame, key: str) -> DataFrame:
    return series.withColumn("z", zscore(F.col("value"), key))


def mask_outliers(series: DataFrame, key: str, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Flag ``|z| > threshold`` as ``is_outlier`` and blank those values; rows stay."""
    z = zscore(F.col("value"), key)
    flagged = series.withColumn("is_outlier", F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)))
    return flagged.withColumn("value", F.when(~F.col("is_outlier"), F.col("value")))


def interpolate_linear(series: DataFrame, key: str, value: str = "value", out: str = "value") -> DataFrame:
    """Fill NULL values on the straight line between the nearest known days.

    The next known day is found with a running frame over descending periods
    (not a frame ending at the partition's end, which Spark would recompute
    per row).  Adds ``_fill`` describing how each NULL was treated.
    """
    forward = Window.partitionBy(key).orderBy(F.col("period").asc()).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy(key).orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    known_day = F.when(v.isNotNull(), F.col("period"))
    staged = (series
              .withColumn("_d0", F.last(known_day, ignorenulls=True).over(forward))
              .withColumn("_v0", F.last(v, ignorenulls=True).over(forward))
              .withColumn("_d1", F.last(known_day, ignorenulls=True).over(backward))
              .withColumn("_v1", F.last(v, ignorenulls=True).over(backward)))
    d0, v0, d1, v1 = F.col("_d0"), F.col("_v0"), F.col("_d1"), F.col("_v1")
    line = v0 + (v1 - v0) * F.datediff(F.col("period"), d0) / F.datediff(d1, d0)
    fill = (F.when(v.isNotNull(), F.lit(None).cast("string"))
            .when(d0.isNull(), F.lit(LEFT_MISSING))
            .when(d1.isNull(), F.lit(CARRIED_FORWARD))
            .otherwise(F.lit(INTERPOLATED)))
    filled = (F.when(v.isNotNull(), v)
              .when(d0.isNull(), F.lit(None).cast("double"))
              .when(d1.isNull(), v0)
              .otherwise(line))
    return (staged.withColumns({"_fill": fill, out: filled})
            .drop("_d0", "_v0", "_d1", "_v1"))


def clean_series(series: DataFrame, key: str, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Calendar, mask, fill.  Returns ``key, period, value, was_missing, is_outlier, original_value, _fill``.

    ``original_value`` is the stored value before masking (NULL for added
    days); ``_fill`` is the fill action for rows whose value was NULL.
    """
    completed = complete_calendar(series.select(key, "period", "value"), key)
    completed = completed.withColumn("original_value", F.col("value"))
    masked = mask_outliers(completed, key, threshold)
    return interpolate_linear(masked, key)


def clean_view(cleaned: DataFrame, key: str) -> DataFrame:
    """The published clean series columns."""
    return cleaned.select(key, "period", "value", "was_missing", "is_outlier")


def cleaning_log(cleaned: DataFrame, key: str) -> DataFrame:
    """One row per missing day or outlier: issue, value before and after, action."""
    changed = cleaned.where(F.col("was_missing") | F.col("is_outlier"))
    return changed.select(
        key, "period",
        F.when(F.col("was_missing"), F.lit(MISSING)).otherwise(F.lit(OUTLIER)).alias("issue"),
        "original_value",
        F.col("value").alias("clean_value"),
        F.col("_fill").alias("action"),
    )
