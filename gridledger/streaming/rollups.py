"""Weekly, monthly and yearly totals that follow the stored series.

Each month of a series is kept as partial sums per key and week, which add up to weeks, months and years
alike.  A refresh compares the published folders of the series with those its sums were made from and
redoes the months that changed, whole.  So a correction counts once however often it came, a refresh that
stopped is made good by the next one, and its work grows with what changed, not with the history.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.operators.totals import SERIES_KEYS
from gridledger.sources.listing import date_partitions
from gridledger.sources.warehouse import Warehouse

GRAINS = ("week", "month", "year")
ADOPTED = "adopted"  # stands for the folder of months that only the adopted table has

PARTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("week", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("days", T.LongType()),
    T.StructField("refresh", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("month", T.DateType()),
])


def refresh_rollups(warehouse: Warehouse) -> None:
    """Bring the stored sums up to the current version of both series."""
    versions = warehouse.timezone_series.versions
    number, state = versions.read()
    known, refresh = state.get("rollups", {}), uuid.uuid4().hex[:12]
    path, changed = f"{warehouse.root}/series/rollups", []
    for kind in SERIES_KEYS:
        store, sources = warehouse.series(kind), {month: source for month, (source, _) in known.get(kind, {}).items()}
        stale = [month for month in store.written_months(state) if sources.get(month.isoformat()) != state[kind][month.isoformat()]]
        if kind not in known or stale:  # the first time also what was adopted
            rows = store.read(state, stale if kind in known else None)
            changed.append(rows.select(F.lit(kind).alias("series"), F.col(kind).alias("key"), "period", "value"))
    if not changed:
        return
    parts = (reduce(DataFrame.unionByName, changed)
             .groupBy("series", F.trunc("period", "month").alias("month"), "key", F.trunc("period", "week").alias("week"))
             .agg(F.sum("value").alias("value"), F.count("value").alias("days")))
    parts.hint("rebalance", "series", "month").write.partitionBy("series", "month").parquet(f"{path}/refresh={refresh}")
    rollups = {}
    for kind in SERIES_KEYS:
        months = [month.isoformat() for month in date_partitions(warehouse.spark, path, "month", f"refresh={refresh}/series={kind}")]
        rollups[kind] = known.get(kind, {}) | {month: [state.get(kind, {}).get(month, ADOPTED), refresh] for month in months}
    versions.publish(number, state | {"rollups": rollups})


def rollups(warehouse: Warehouse) -> DataFrame:
    """The totals as last refreshed: ``series, key, grain, start, value, days``; buckets without a day are absent."""
    known = warehouse.timezone_series.versions.read()[1].get("rollups", {})
    path = f"{warehouse.root}/series/rollups"
    folders = [f"{path}/refresh={refresh}/series={kind}/month={month}"
               for kind, months in known.items() for month, (_, refresh) in months.items()]
    parts = (warehouse.spark.read.schema(PARTS).option("basePath", path).parquet(*folders) if folders
             else warehouse.spark.createDataFrame([], PARTS))
    starts = {"week": F.col("week"), "month": F.col("month"), "year": F.trunc("month", "year")}
    buckets = F.array(*[F.struct(F.lit(grain).alias("grain"), starts[grain].alias("start")) for grain in GRAINS])
    return (parts.select("series", "key", "value", "days", F.inline(buckets))
            .groupBy("series", "key", "grain", "start").agg(F.sum("value").alias("value"), F.sum("days").alias("days")))
