"""The set of tables one deployment keeps under a single root folder."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.totals import SERIES_KEYS, to_long
from gridledger.sources.listing import remove_own_folder
from gridledger.sources.stores import RevisionLog, SeriesStore, SnapshotStore
from gridledger.sources.versions import Versions


@dataclass
class Warehouse:
    """Snapshots, revision logs, rejected landings and both daily series.

    ``root`` is a folder every executor can reach.  Existing tables can be
    adopted as read-only bases: they are read where the warehouse has not
    rewritten a partition, and never copied wholesale.
    """

    spark: SparkSession
    root: str
    snapshots: SnapshotStore
    revisions: RevisionLog
    timezone_series: SeriesStore
    respondent_series: SeriesStore
    staged: list[str] = field(default_factory=list)

    @classmethod
    def open(cls, spark: SparkSession, root: str, snapshot_base: DataFrame | None = None,
             timezone_base: DataFrame | None = None, respondent_base: DataFrame | None = None) -> "Warehouse":
        root = root.rstrip("/")
        versions = Versions(spark, f"{root}/series/_versions")
        return cls(
            spark=spark,
            root=root,
            snapshots=SnapshotStore(spark, f"{root}/snapshots", snapshot_base),
            revisions=RevisionLog(spark, f"{root}/revisions"),
            timezone_series=SeriesStore(spark, f"{root}/series/timezone", "timezone", versions, timezone_base),
            respondent_series=SeriesStore(spark, f"{root}/series/respondent", "respondent", versions,
                                          respondent_base),
        )

    def series(self, kind: str) -> SeriesStore:
        return {"timezone": self.timezone_series, "respondent": self.respondent_series}[kind]

    def staging_path(self, name: str) -> str:
        """A fresh folder for an intermediate table of this run."""
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def stage(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` once and read it back, cutting its lineage.

        Later steps that use the result several times read the written
        table instead of recomputing it, and a lost executor costs a re-read
        rather than a replay of the whole plan.
        """
        path = self.staging_path(name)
        frame.write.parquet(path)
        self.staged.append(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def clear_staging(self) -> None:
        """Remove the intermediate tables this run staged; call once nothing reads them."""
        while self.staged:
            remove_own_folder(self.spark, self.staged.pop())

    def upsert_totals(self, totals: DataFrame) -> None:
        """Upsert long-form totals (``series, key, period, value, version``) into both series at once.

        The merges write different folders, so their jobs are submitted together and share the executors
        instead of running one after the other.  Both series are published in one step: a reader gets all
        months of both as they were or as they are now, and after a failure it is enough to run again.
        """
        number, state = self.timezone_series.versions.read()

        def stage(kind: str) -> dict[str, str]:
            batch = totals.where(F.col("series") == kind).select(F.col("key").alias(kind), "period", "value",
                                                                  "version")
            return self.series(kind).stage(batch, state)

        with ThreadPoolExecutor(max_workers=2) as pool:
            staged = dict(zip(SERIES_KEYS, pool.map(stage, SERIES_KEYS)))
        if state | staged != state:
            self.timezone_series.versions.publish(number, state | staged)

    def series_long(self) -> DataFrame:
        """Both series of one version as ``series, key, period, value``."""
        state = self.timezone_series.versions.read()[1]
        return to_long(self.timezone_series.read(state), self.respondent_series.read(state))
