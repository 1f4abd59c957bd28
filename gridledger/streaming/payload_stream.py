"""The daily ingest as a restartable stream over landed daily-run pages.

Pages of a run can land late, twice, or fail and land again.  Each
micro-batch parses its landings once and lands them parsed (validity reason
and records, without the body text), then re-evaluates every run it touched
from all of that run's landings so far, without parsing anything again:

* a run with a page that has no valid landing yet is quarantined and
  contributes nothing (it is re-evaluated when more of its pages land);
* an accepted run's typed rows become its snapshot (rewritten whole); a run
  that is quarantined gives its day back to the adopted snapshot, if any;
* the revision logs of the run and of the snapshot after it are recomputed
  against their current previous snapshots, stored history included;
* its confirmed-demand totals are kept under the batch that evaluated it.

``current_series`` puts the totals of the runs accepted by their latest
evaluation over the stored series, the latest run holding a pair winning.
Whatever order pages land in, and whatever a run once held, the result is
that of one batch over all landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.operators.merge import OLDEST
from gridledger.operators.revisions import revisions_between
from gridledger.operators.totals import latest_of, snapshot_totals_long
from gridledger.schemas import API_PAYLOADS, SNAPSHOT_COLUMNS
from gridledger.sources.listing import glob_names
from gridledger.sources.payloads import (
    PAGE_KEY,
    RECORD_SCHEMA,
    current_landings,
    latest_valid_landings,
    page_status,
    parse_landings,
    typed_records,
)
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import LandingTable
from gridledger.streaming.snapshot_stream import (
    PARTIAL_TOTALS,
    StreamedRevisionLog,
    file_stream,
    neighbour_pairs,
    run_available,
)

# What each micro-batch lands: every landing parsed once, without its body.
PARSED_LANDINGS = T.StructType(
    [f for f in API_PAYLOADS.fields if f.name != "body"]
    + [T.StructField("records", T.ArrayType(RECORD_SCHEMA)), T.StructField("reason", T.StringType())]
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("pages_without_valid_landing", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

RUN_TOTALS = T.StructType(PARTIAL_TOTALS.fields + [T.StructField("batch_id", T.LongType())])


def daily_page_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, one_day_pages: bool = False) -> DataFrame:
    """Landed pages of daily runs as a stream: requests of several days, and those of one day if asked for."""
    pages = file_stream(spark, API_PAYLOADS, source, file_glob, max_files_per_trigger)
    return pages if one_day_pages else pages.where(F.col("request_start") < F.col("request_end"))


def stream_daily_runs(warehouse: Warehouse, source: str, checkpoint: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, one_day_pages: bool = False) -> StreamedRevisionLog:
    """Run the daily ingest over every page landed in folder ``source`` since the last run.

    One-day requests usually belong to a history load and are left out.  Where a source uses them to
    complete its daily runs, ``one_day_pages`` makes them pages of their run date like any other.
    """
    spark = warehouse.spark
    landed = landed_pages(warehouse)
    log = StreamedRevisionLog(spark, f"{warehouse.root}/stream_revisions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = landed.land(parse_landings(batch).drop("body"), batch_id)
        if not runs:
            return
        parsed = landed.read(runs)
        status = (page_status(parsed).groupBy("run_date")
                  .agg(F.count_if(~F.col("has_valid_landing")).alias("pages_without_valid_landing")))
        missing = dict(status.collect())
        accepted = sorted(day for day, pages in missing.items() if not pages)
        chosen = latest_valid_landings(parsed.where(F.col("run_date").isin(accepted)), materialized=True)
        typed = typed_records(chosen, keep=["run_date", "landed_at"])
        rows = (typed.where(F.col("period").between(F.date_sub("run_date", 2), F.col("run_date")))
                .withColumn("snapshot_date", F.col("run_date"))
                .select(*SNAPSHOT_COLUMNS))
        if accepted:
            warehouse.snapshots.write(rows, accepted)
        withdrawn = sorted((set(missing) - set(accepted)) & set(warehouse.snapshots.written_dates()))
        if withdrawn:
            warehouse.snapshots.restore(withdrawn)

        fresh = warehouse.snapshots.read().where(F.col("snapshot_date").isin(accepted))
        (snapshot_totals_long(fresh).write.mode("overwrite")
         .parquet(f"{warehouse.root}/run_totals/batch_id={batch_id}"))
        (spark.createDataFrame([(day, pages, batch_id) for day, pages in missing.items()], QUARANTINE_SCHEMA)
         .coalesce(1).drop("batch_id")
         .write.mode("overwrite").parquet(f"{warehouse.root}/quarantine/batch_id={batch_id}"))

        if accepted or withdrawn:
            held_back = {r.run_date for r in quarantined_runs(spark, warehouse).collect()}
            days = set(warehouse.snapshots.dates()) - (held_back - set(warehouse.snapshots.base_dates()))
            pairs = neighbour_pairs(spark, sorted(days), accepted + withdrawn)
            needed = sorted({d for row in pairs.collect() for d in row if d})
            both = warehouse.snapshots.read().where(F.col("snapshot_date").isin(needed))
            log.write(revisions_between(both, pairs), pairs, batch_id)

    run_available(daily_page_stream(spark, source, file_glob, max_files_per_trigger, one_day_pages), handle, checkpoint)
    return log


def landed_pages(warehouse: Warehouse) -> LandingTable:
    """Every landing the stream has read, parsed."""
    return LandingTable(warehouse.spark, f"{warehouse.root}/landed_pages", PARSED_LANDINGS, "run_date")


def compact_landed_pages(warehouse: Warehouse) -> bool:
    """Compact the stream's landings: of each page its valid one, or all failed ones while there is none.

    Runs, totals and the quarantine list come out the same afterwards.
    """
    return landed_pages(warehouse).compact(
        lambda rows: rows.join(current_landings(rows, every_failure=True), "payload_id", "left_semi"))


def compact_landings(landings: LandingTable) -> bool:
    """Compact a table of raw landings to one per page; bodies are parsed once to judge them."""
    def combine(rows: DataFrame) -> DataFrame:
        judged = parse_landings(rows).select(*PAGE_KEY, "landed_at", "payload_id", "reason")
        return rows.join(current_landings(judged), "payload_id", "left_semi")

    return landings.compact(combine)


def latest_checks(warehouse: Warehouse) -> DataFrame:
    """The latest evaluation of every run: ``run_date, pages_without_valid_landing, batch_id``."""
    spark, path = warehouse.spark, f"{warehouse.root}/quarantine"
    if not glob_names(spark, f"{path}/batch_id=*"):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    checks = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    return checks.groupBy("run_date").agg(
        F.max_by("pages_without_valid_landing", "batch_id").alias("pages_without_valid_landing"),
        F.max("batch_id").alias("batch_id"))


def quarantined_runs(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Runs whose latest evaluation found a page without a valid landing."""
    return latest_checks(warehouse).where(F.col("pages_without_valid_landing") > 0).drop("batch_id")


def quarantined_pages(warehouse: Warehouse) -> DataFrame:
    """The pages that keep runs in quarantine, with why their latest landing is not valid."""
    return (landed_pages(warehouse).read().groupBy(*PAGE_KEY)
            .agg(F.count("*").alias("landings"), F.max("landed_at").alias("last_landed_at"),
                 F.max_by("reason", F.struct("landed_at", "payload_id")).alias("reason"),
                 F.bool_or(F.col("reason").isNull()).alias("_valid"))
            .where(~F.col("_valid")).drop("_valid"))


def current_series(warehouse: Warehouse) -> DataFrame:
    """Both series as ``series, key, period, value``: the stored ones under the totals of all accepted runs."""
    stored = [warehouse.series(kind).read().select(F.lit(kind).alias("series"), F.col(kind).alias("key"), "period",
                                                   "value", F.coalesce("version", F.lit(OLDEST).cast("date")).alias("snapshot_date"))
              for kind in ("timezone", "respondent")]
    rows = stored[0].unionByName(stored[1])
    path = f"{warehouse.root}/run_totals"
    if glob_names(warehouse.spark, f"{path}/batch_id=*"):
        # One row per run, so the list of accepted evaluations is small.
        accepted = latest_checks(warehouse).where("pages_without_valid_landing = 0").select(
            F.col("run_date").alias("snapshot_date"), "batch_id")
        totals = warehouse.spark.read.schema(RUN_TOTALS).parquet(path)
        rows = rows.unionByName(totals.join(F.broadcast(accepted), ["snapshot_date", "batch_id"], "left_semi").drop("batch_id"))
    return latest_of(rows).drop("version")
