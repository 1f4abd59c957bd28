"""Restartable streams over landed snapshot files.

``incremental_ingest`` keeps both daily series current as snapshot files
land, in any order and in any split: the total of the newest snapshot
holding a pair wins, because every upserted row carries its snapshot date as
version and an older version never replaces a newer one.

Neither stream copies the landed lines.  Each micro-batch stores only what
it needs later, already combined: partial per-snapshot totals, or per-value
line counts.  Both add up across batches, so a snapshot that arrives in
several files is still aggregated whole.

``revision_log_stream`` keeps every snapshot's revision log (against the
latest earlier snapshot) current.  When an older snapshot lands after a
newer one, the newer one's log is recomputed against it.  Each computation
is kept under its batch id and the newest one of a date is its current log,
so superseded logs need no deletion and an empty recomputation correctly
hides an older, non-empty one.

Both use ``trigger(availableNow=True)`` with a checkpoint: a restart resumes
after the last committed batch, reading no file twice and skipping none.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.operators.revisions import changed_pairs_of_counts, expand_pairs, line_counts
from gridledger.operators.totals import latest_of, snapshot_totals_long
from gridledger.schemas import RAW_SNAPSHOTS, REVISIONS
from gridledger.sources.listing import glob_names
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import LandingTable


# What each micro-batch lands: partial confirmed-demand totals per snapshot, and
# per-value line counts.  Both combine across batches by summing.
PARTIAL_TOTALS = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

LINE_COUNTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("period", T.DateType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("lines", T.LongType()),
])


def file_stream(spark: SparkSession, schema, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def snapshot_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, RAW_SNAPSHOTS, source, file_glob, max_files_per_trigger)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# ---------------------------------------------------------------- series

def incremental_ingest(warehouse: Warehouse, source: str, checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       after_update: Callable[[Warehouse], None] | None = None) -> None:
    """Process all snapshot files landed in folder ``source`` since the last run.

    ``after_update`` is called whenever the series changed, and once at the end.
    """
    spark = warehouse.spark
    landed = LandingTable(spark, f"{warehouse.root}/landed_totals", PARTIAL_TOTALS, "snapshot_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = landed.land(snapshot_totals_long(batch), batch_id)
        if not changed:
            return
        parts = landed.read(changed)
        whole = parts
        if landed.split_dates(changed):
            whole = parts.groupBy("series", "key", "period", "snapshot_date").agg(F.sum("value").alias("value"))
        try:
            warehouse.upsert_totals(warehouse.stage(latest_of(whole), f"stream-totals-{batch_id}"))
        finally:
            warehouse.clear_staging()
        if after_update:
            after_update(warehouse)

    run_available(snapshot_stream(spark, source, file_glob, max_files_per_trigger), handle, checkpoint)
    if after_update:  # the last run may have stopped just before it
        after_update(warehouse)


# ---------------------------------------------------------------- revision logs

def neighbour_pairs(spark: SparkSession, dates: list[dt.date], changed: list[dt.date]) -> DataFrame:
    """``(revision_date, previous_date)`` for the changed dates and the date after each.

    A date without an earlier one, or one that no longer has a snapshot, has a null previous date:
    its log is empty.
    """
    ordered = sorted(set(dates))
    affected = set(changed)
    for day in changed:
        affected.update(ordered[bisect_right(ordered, day):][:1])
    pairs = []
    for day in sorted(affected):
        place = bisect_left(ordered, day)
        held = ordered[place:place + 1] == [day]
        pairs.append((day, ordered[place - 1] if held and place else None))
    return spark.createDataFrame(pairs, "revision_date date, previous_date date")


class StreamedRevisionLog:
    """Revision logs recomputed per micro-batch, with the latest computation winning.

    Rows go under ``batch_id=b/revision_date=d``, and every computation -
    including one that finds no revisions - is recorded in a small index of
    ``(revision_date, against, batch_id)``.  Landed dates only grow, so the
    newest computation of a date always used its current previous snapshot;
    reading keeps just that computation.  Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rows_schema = T.StructType([T.StructField("batch_id", T.LongType())] + REVISIONS.fields)
        self.index_schema = T.StructType([
            T.StructField("revision_date", T.DateType()),
            T.StructField("against", T.DateType()),
            T.StructField("batch_id", T.LongType()),
        ])

    def write(self, rows: DataFrame, pairs: DataFrame, batch_id: int) -> None:
        """Store one batch's computations under its own ``batch_id=N`` folders (replay-safe)."""
        (rows.select(*REVISIONS.fieldNames())
         .hint("rebalance", "revision_date")
         .write.mode("overwrite")
         .partitionBy("revision_date")
         .parquet(f"{self.path}/rows/batch_id={batch_id}"))
        (pairs.select("revision_date", F.col("previous_date").alias("against"))
         .coalesce(1)
         .write.mode("overwrite")
         .parquet(f"{self.path}/index/batch_id={batch_id}"))

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        if not glob_names(self.spark, f"{self.path}/{name}/batch_id=*"):
            return None
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def current(self) -> DataFrame:
        """The current log of every revision date."""
        index = self._read("index", self.index_schema)
        rows = self._read("rows", self.rows_schema)
        if index is None or rows is None:
            return self.spark.createDataFrame([], REVISIONS)
        latest = index.groupBy("revision_date").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(F.broadcast(latest), ["revision_date", "batch_id"], "left_semi").select(
            *REVISIONS.fieldNames())


def revision_log_stream(spark: SparkSession, source: str, root: str, checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamedRevisionLog:
    """Keep per-snapshot revision logs current as snapshot files land in folder ``source``."""
    landed = LandingTable(spark, f"{root}/landed_lines", LINE_COUNTS, "snapshot_date")
    log = StreamedRevisionLog(spark, f"{root}/revisions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = landed.land(line_counts(batch), batch_id)
        if not changed:
            return
        pairs = neighbour_pairs(spark, landed.dates(), changed)
        needed = sorted({d for row in pairs.collect() for d in row if d})
        log.write(expand_pairs(changed_pairs_of_counts(landed.read(needed), pairs)), pairs, batch_id)

    run_available(snapshot_stream(spark, source, file_glob, max_files_per_trigger), handle, checkpoint)
    return log
