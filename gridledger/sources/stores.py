"""Stored tables the jobs maintain: snapshots, revision logs and daily series.

Snapshots and logs are Parquet folders partitioned by a date column, written with
dynamic partition overwrite so a job replaces exactly the partitions it produces and
leaves the rest alone.  Series are published in versions, so an update of many months
shows as a whole.  A store may sit on top of a read-only *base* table
(for instance snapshots or series kept elsewhere before this store existed):
reads see the base except where the store has rewritten a partition, so
adopting an existing table costs nothing until a partition is touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.operators.merge import merge_versions
from gridledger.schemas import RAW_SNAPSHOTS, REVISIONS, SNAPSHOT_COLUMNS
from gridledger.sources.listing import date_partitions
from gridledger.sources.versions import Versions


def _read_or_none(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _overwrite_partitions(frame: DataFrame, path: str, column: str) -> None:
    """Dynamic partition overwrite.  Callers ``rebalance`` by the partition column first, so
    adaptive execution splits a hot partition value across tasks instead of one task per value."""
    (frame.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column)
     .parquet(path))


class SnapshotStore:
    """Dated snapshots of observation lines, partitioned by ``snapshot_date``."""

    schema = RAW_SNAPSHOTS

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base.select(*SNAPSHOT_COLUMNS) if base is not None else None

    def _own(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.schema, self.path)

    def written_dates(self) -> list[dt.date]:
        return date_partitions(self.spark, self.path, "snapshot_date")

    def read(self) -> DataFrame:
        written = self.written_dates()
        own = self._own() if written else None
        parts = []
        if own is not None:
            parts.append(own.select(*SNAPSHOT_COLUMNS))
        if self.base is not None:
            base = self.base if not written else self.base.where(~F.col("snapshot_date").isin(written))
            parts.append(base)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, parts)

    def write(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Replace the snapshots of ``days`` by their ``rows``; a day without rows becomes an empty snapshot."""
        _overwrite_partitions(rows.select(*SNAPSHOT_COLUMNS).hint("rebalance", "snapshot_date"), self.path,
                              "snapshot_date")
        filled = {r[0] for r in rows.select("snapshot_date").distinct().collect()}
        columns = [name for name in SNAPSHOT_COLUMNS if name != "snapshot_date"]
        for day in sorted(set(days) - filled):
            empty = self.spark.createDataFrame([], self.schema).select(*columns)
            empty.write.mode("overwrite").parquet(f"{self.path}/snapshot_date={day.isoformat()}")

    def restore(self, days: list[dt.date]) -> None:
        """Give ``days`` back their adopted snapshots; a day without one is left empty."""
        base = self.base if self.base is not None else self.spark.createDataFrame([], self.schema)
        self.write(base.where(F.col("snapshot_date").isin(days)), days)

    def base_dates(self) -> list[dt.date]:
        """Dates of the adopted snapshots."""
        base = self._base_dates()
        return sorted(r[0] for r in base.distinct().collect()) if base is not None else []

    def _base_dates(self, before: dt.date | None = None) -> DataFrame | None:
        if self.base is None:
            return None
        base = self.base.select("snapshot_date")
        return base if before is None else base.where(F.col("snapshot_date") < F.lit(before))

    def dates(self) -> list[dt.date]:
        """All snapshot dates held: own ones from the folder names, adopted ones by one aggregate."""
        return sorted({*self.written_dates(), *self.base_dates()})

    def latest_before(self, as_of: dt.date) -> dt.date | None:
        """The newest snapshot date strictly before ``as_of`` (one scalar)."""
        candidates = [d for d in self.written_dates() if d < as_of]
        base = self._base_dates(before=as_of)
        if base is not None:
            row = base.agg(F.max("snapshot_date")).first()
            if row and row[0] is not None:
                candidates.append(row[0])
        return max(candidates) if candidates else None

    def snapshot(self, snapshot_date: dt.date) -> DataFrame:
        return self.read().where(F.col("snapshot_date") == F.lit(snapshot_date))


class RevisionLog:
    """Revision rows partitioned by ``revision_date``.

    Writing an empty log touches nothing, so a rerun that finds no revisions
    keeps an earlier log for that day.
    """

    schema = REVISIONS

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, rows: DataFrame) -> None:
        """Replace the days present in ``rows``; other days stay."""
        _overwrite_partitions(rows.select(*REVISIONS.fieldNames()).hint("rebalance", "revision_date"), self.path,
                              "revision_date")

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the whole log with ``rows`` (one job commit, no per-day moves)."""
        (rows.select(*REVISIONS.fieldNames()).hint("rebalance", "revision_date")
         .write.mode("overwrite").partitionBy("revision_date").parquet(self.path))

    def read(self) -> DataFrame:
        own = _read_or_none(self.spark, self.schema, self.path)
        if own is None:
            return self.spark.createDataFrame([], self.schema)
        return own.select(*REVISIONS.fieldNames())


def _month(column: str = "period") -> Column:
    return F.trunc(F.col(column), "month")


def _months_predicate(months: list[dt.date]) -> Column:
    """Rows of the given months: one period range Parquet can prune on, then the exact months."""
    first, last = min(months), max(months)
    after_last = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    in_range = (F.col("period") >= F.lit(first)) & (F.col("period") < F.lit(after_last))
    return in_range & _month().isin(months)


class SeriesStore:
    """A daily series (``key, period, value, version``), stored by month.

    An upsert rewrites the months its batch touches into a new folder.  Which folder holds each month is
    part of the published version, which several series can share to change together.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, versions: Versions, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self.versions = versions
        self.schema = T.StructType([
            T.StructField(key, T.StringType()),
            T.StructField("period", T.DateType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("version", T.DateType()),
            T.StructField("update", T.StringType()),
            T.StructField("month", T.DateType()),
        ])
        self.base = None
        if base is not None:
            self.base = base.select(key, "period", "value",
                                    F.lit(None).cast("date").alias("version"), _month().alias("month"))

    def _held(self, state: dict) -> dict[dt.date, str]:
        return {dt.date.fromisoformat(month): update for month, update in state.get(self.key, {}).items()}

    def written_months(self, state: dict | None = None) -> list[dt.date]:
        return sorted(self._held(self.versions.read()[1] if state is None else state))

    def _rows(self, months: list[dt.date] | None, state: dict) -> DataFrame:
        held = self._held(state)
        wanted = [f"{self.path}/update={update}/month={month}" for month, update in held.items()
                  if months is None or month in months]
        parts = []
        if wanted:
            parts.append(self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*wanted))
        if self.base is not None:
            base = self.base if months is None else self.base.where(_months_predicate(months))
            if held:
                base = base.where(~F.col("month").isin(list(held)))
            parts.append(base)
        if not parts:
            parts.append(self.spark.createDataFrame([], self.schema))
        return reduce(DataFrame.unionByName, [p.select(self.key, "period", "value", "version") for p in parts])

    def read(self, state: dict | None = None, months: list[dt.date] | None = None) -> DataFrame:
        """``key, period, value, version`` of all or the given months, now or in the version ``state`` that was read before."""
        return self._rows(months, self.versions.read()[1] if state is None else state)

    def stage(self, batch: DataFrame, state: dict) -> dict[str, str]:
        """Merge ``batch`` (``key, period, value, version``) into new month folders that no reader sees yet.

        Returns the folders of all months, for the document to publish.
        """
        batch = batch.select(self.key, "period", "value", F.col("version").cast("date"))
        months = sorted(r[0] for r in batch.select(_month().alias("m")).distinct().collect())
        if not months:
            return state.get(self.key, {})
        merged = merge_versions(self._rows(months, state), batch, self.key).withColumn("month", _month())
        update = uuid.uuid4().hex[:12]
        (merged.hint("rebalance", "month").sortWithinPartitions("month", self.key, "period")
         .write.partitionBy("month").parquet(f"{self.path}/update={update}"))
        return state.get(self.key, {}) | {month.isoformat(): update for month in months}

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` and publish the result."""
        number, state = self.versions.read()
        self.versions.publish(number, state | {self.key: self.stage(batch, state)})
