"""Versioned upsert of daily totals into a stored series.

Each stored row carries the ``version`` (a date) of the batch that wrote it;
rows adopted from an unversioned table have a NULL version and rank oldest.
A batch row replaces the stored row of its (key, period) when its version is
at least as new, so reapplying a batch changes nothing and a replayed older
snapshot can never overwrite a newer total.  Pairs absent from the batch stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank of rows without a version (adopted from an unversioned table).
OLDEST = "0001-01-01"


def merge_versions(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """One row per (key, period) present in either side, newest version winning.

    Both inputs have ``key, period, value, version``.  On equal versions the
    batch wins.  The aggregate combines map-side before its single shuffle on
    (key, period).
    """
    tagged = (stored.select(key, "period", "value", "version", F.lit(0).alias("_from_batch"))
              .unionByName(batch.select(key, "period", "value", "version", F.lit(1).alias("_from_batch"))))
    rank = F.struct(F.coalesce(F.col("version"), F.lit(OLDEST).cast("date")), F.col("_from_batch"))
    best = F.max_by(F.struct("value", "version"), rank)
    return (tagged.groupBy(key, "period")
            .agg(best.alias("_best"))
            .select(key, "period", F.col("_best.value").alias("value"), F.col("_best.version").alias("version")))
