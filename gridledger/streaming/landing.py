"""Idempotent landing of micro-batches.

A streaming job's ``foreachBatch`` first stores what it derived from its
batch (raw rows or combinable pre-aggregates) in a landing table partitioned
by ``batch_id`` and a date column.  Each batch writes only its own
``batch_id=N`` folder with a plain overwrite: a batch replayed after a
failure replaces exactly its earlier output, so every batch is held once,
and the commit is one job commit rather than one move per date.  Later
steps recompute from the landing table, never from the batch
alone: a snapshot that arrives in pieces is always aggregated whole.

Batches are small, so their files pile up.  Compaction writes what they hold
into few files and publishes that folder in their place: whoever reads gets the
batches or the compacted folder, never both, and batches that land meanwhile
are read beside it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridledger.sources.listing import date_partitions, file_names, glob_names
from gridledger.sources.versions import Versions


class LandingTable:
    """Micro-batch outputs under ``path/batch_id=N/<date_column>=D/``, read back as one table.

    Compacted folders have negative batch ids.  The published version names the current one and the last
    batch in it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_column: str):
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self.schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        self.versions = Versions(spark, f"{path}/_versions")

    def land(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Store the batch; returns the dates it touched, read from the written folders."""
        self._write(batch, batch_id)
        return date_partitions(self.spark, self.path, self.date_column, prefix=f"batch_id={batch_id}")

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select(*[f.name for f in self.schema.fields if f.name != "batch_id"])
         .hint("rebalance", self.date_column)
         .write.mode("overwrite")
         .partitionBy(self.date_column)
         .parquet(f"{self.path}/batch_id={batch_id}"))

    def _folders(self, dates: list[dt.date] | None = None) -> list[str]:
        """The date folders to read, of all or the given dates: those of the compacted folder and of later batches."""
        wanted = "*" if dates is None else "{" + ",".join(day.isoformat() for day in sorted(set(dates))) + "}"
        # The version comes first: what is compacted after this stays readable where it was.
        state = self.versions.read()[1]
        found = glob_names(self.spark, f"{self.path}/batch_id=*/{self.date_column}={wanted}")
        return [name for name in found if self._current(_batch_of(name), state)]

    @staticmethod
    def _current(batch_id: int, state: dict) -> bool:
        return batch_id > state.get("through", -1) or batch_id == state.get("compacted")

    def read(self, dates: list[dt.date] | None = None) -> DataFrame:
        """Landed rows, optionally only of ``dates``.

        With ``dates``, only the folders of those dates are read - found by one
        glob - so a batch's work does not grow with the stream's history.
        """
        folders = self._folders(dates) if dates is None or dates else []
        if not folders:
            return self.spark.createDataFrame([], self.schema).drop("batch_id")
        return (self.spark.read.schema(self.schema).option("basePath", self.path)
                .parquet(*folders).drop("batch_id"))

    def dates(self) -> list[dt.date]:
        """All landed dates."""
        return sorted({_date_of(name) for name in self._folders()})

    def split_dates(self, dates: list[dt.date]) -> bool:
        """Whether any of ``dates`` landed in more than one batch (so its parts need combining)."""
        days = [_date_of(name) for name in self._folders(dates)] if dates else []
        return len(days) != len(set(days))

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Replace all finished batches by ``combine`` of their rows, in few files; False if none landed since.

        ``combine`` must give the same rows again from its own result and later batches together.  Batches
        still being written, and those after them, wait for the next time.  The replaced folders are left
        for readers that began with them.
        """
        number, state = self.versions.read()
        ids = sorted({_batch_of(name) for name in glob_names(self.spark, f"{self.path}/batch_id=*")})
        done = {_batch_of(name) for name in file_names(self.spark, f"{self.path}/batch_id=*/_SUCCESS")}
        through = state.get("through", -1)
        for batch_id in [k for k in ids if k > through]:
            if batch_id not in done:
                break
            through = batch_id
        if through == state.get("through", -1):
            return False
        folders = [name for name in self._folders() if _batch_of(name) <= through]
        compacted = min(ids + [0]) - 1
        if folders:
            rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).drop("batch_id")
            self._write(combine(rows), compacted)
        self.versions.publish(number, {"compacted": compacted, "through": through})
        return True


def _batch_of(folder: str) -> int:
    return int(re.search(r"/batch_id=(-?\d+)", folder).group(1))


def _date_of(folder: str) -> dt.date:
    return dt.date.fromisoformat(folder.rstrip("/").rsplit("=", 1)[1])
