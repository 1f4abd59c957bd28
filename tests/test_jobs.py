"""Job invariants: reruns, failures, backfill equivalence, streams and file round trips."""

import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import compare
from gridledger.operators.totals import latest_totals_long
from gridledger.plans.history import revision_trail
from gridledger.sources.series_files import export_series, read_all_series
from gridledger.sources.tables import read_table, table_path
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.payload_stream import quarantined_runs, stream_daily_runs
from gridledger.streaming.snapshot_stream import incremental_ingest, revision_log_stream

D = dt.date


def _tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _warehouse(spark, root, tables, snapshots=True):
    return Warehouse.open(
        spark, root,
        snapshot_base=read_table(spark, tables, "raw_snapshots") if snapshots else None,
        timezone_base=read_table(spark, tables, "timezone_series"),
        respondent_base=read_table(spark, tables, "respondent_series"),
    )


def _same(a, b):
    problem = compare(a.toPandas(), b.toPandas())
    assert problem is None, problem


def test_upsert_is_idempotent_and_old_versions_never_win(spark, scratch):
    warehouse = Warehouse.open(spark, scratch)
    store = warehouse.respondent_series
    schema = "respondent string, period date, value double, version date"
    newer = spark.createDataFrame([("AAA", D(2026, 1, 1), 10.0, D(2026, 1, 3))], schema)
    older = spark.createDataFrame([("AAA", D(2026, 1, 1), 99.0, D(2026, 1, 2)),
                                   ("BBB", D(2026, 2, 1), 7.0, D(2026, 1, 2))], schema)
    store.upsert(newer)
    store.upsert(older)
    store.upsert(older)
    got = {(r.respondent, r.period): (r.value, r.version) for r in store.read().collect()}
    assert got == {("AAA", D(2026, 1, 1)): (10.0, D(2026, 1, 3)), ("BBB", D(2026, 2, 1)): (7.0, D(2026, 1, 2))}
    assert store.written_months() == [D(2026, 1, 1), D(2026, 2, 1)]


def _land(src, folder, column, values, name):
    """Copy the rows of ``src`` whose ``column`` is in ``values`` into one landed file."""
    table = pq.read_table(src)
    chosen = table.filter(pc.is_in(table[column], value_set=pa.array(values)))
    os.makedirs(folder, exist_ok=True)
    pq.write_table(chosen, os.path.join(folder, f"{name}.parquet"))


SNAPSHOT_DAYS = [D(2025, 10, 30), D(2025, 10, 31), D(2025, 11, 1), D(2025, 11, 2), D(2025, 11, 3)]


def test_incremental_stream_survives_restarts_and_late_files(spark, data_root, scratch):
    tables = _tables(data_root)
    src = table_path(tables, "raw_snapshots")
    landing, root = f"{scratch}/landing", f"{scratch}/wh"
    warehouse = Warehouse.open(spark, root)
    checkpoint = f"{root}/_checkpoint"
    # Newest snapshots land first; an older one lands after a restart.
    _land(src, landing, "snapshot_date", SNAPSHOT_DAYS[3:], "a")
    _land(src, landing, "snapshot_date", SNAPSHOT_DAYS[1:2], "b")
    incremental_ingest(warehouse, landing, checkpoint, max_files_per_trigger=1)
    _land(src, landing, "snapshot_date", SNAPSHOT_DAYS[:1] + SNAPSHOT_DAYS[2:3], "c")
    incremental_ingest(warehouse, landing, checkpoint, max_files_per_trigger=1)
    incremental_ingest(warehouse, landing, checkpoint, max_files_per_trigger=1)

    snaps = read_table(spark, tables, "raw_snapshots").where(F.col("snapshot_date").isin(SNAPSHOT_DAYS))
    expected = latest_totals_long(snaps).select("series", "key", "period", "value")
    _same(warehouse.series_long(), expected)


def test_revision_stream_redoes_logs_when_an_older_snapshot_lands_late(spark, data_root, scratch):
    tables = _tables(data_root)
    src = table_path(tables, "raw_snapshots")
    landing, root = f"{scratch}/landing", f"{scratch}/logs"
    checkpoint = f"{root}/_checkpoint"
    _land(src, landing, "snapshot_date", [SNAPSHOT_DAYS[0], SNAPSHOT_DAYS[2]], "a")
    revision_log_stream(spark, landing, root, checkpoint)
    _land(src, landing, "snapshot_date", [SNAPSHOT_DAYS[1]], "b")
    log = revision_log_stream(spark, landing, root, checkpoint)

    snaps = read_table(spark, tables, "raw_snapshots").where(F.col("snapshot_date").isin(SNAPSHOT_DAYS[:3]))
    _same(log.current(), revision_trail(snaps))


def test_payload_stream_quarantines_until_a_page_lands_validly(spark, data_root, scratch):
    tables = _tables(data_root)
    landing, root = f"{scratch}/landing", f"{scratch}/wh"
    table = pq.read_table(table_path(tables, "api_payloads"))
    daily = table.filter(pc.less(table["request_start"], table["request_end"]))
    run = daily.filter(pc.equal(daily["run_date"], D(2026, 1, 2)))
    os.makedirs(landing)
    # Made-up broken re-landings of every page of the run, landing before the good ones.
    broken = run.set_column(run.schema.get_field_index("body"), "body",
                            pa.array(['{"resp'] * run.num_rows))
    broken = broken.set_column(0, "payload_id", pc.add(run["payload_id"], 10 ** 6))
    pq.write_table(broken, os.path.join(landing, "a.parquet"))
    warehouse = _warehouse(spark, root, tables)
    checkpoint = f"{root}/_checkpoint"
    stream_daily_runs(warehouse, landing, checkpoint)
    assert [r.run_date for r in quarantined_runs(spark, warehouse).collect()] == [D(2026, 1, 2)]
    assert D(2026, 1, 2) not in warehouse.snapshots.written_dates()

    pq.write_table(run, os.path.join(landing, "b.parquet"))
    stream_daily_runs(warehouse, landing, checkpoint)
    assert quarantined_runs(spark, warehouse).count() == 0
    assert D(2026, 1, 2) in warehouse.snapshots.written_dates()


def test_series_files_round_trip_keeps_exact_keys(spark, scratch):
    # Made-up keys with spaces, non-ASCII letters and characters that need escaping.
    stems = {"New York": "New York", "Zürich Süd": "Zürich Süd", "A/B": "A%2FB", "A%2FB": "A%252FB", "x=y": "x=y", "50%": "50%25",
             "a+b": "a+b", "PJM": "PJM", "a:b": "a%3Ab", "_hidden": "%5Fhidden", ".": "%2E", "": "%", "what? [*]": "what? [*]"}
    keys = list(stems)
    rows = [(k, D(2026, 1, 1) + dt.timedelta(days=i), float(i)) for k in keys for i in range(3)]
    series = spark.createDataFrame(rows, "respondent string, period date, value double")
    export_series(series, scratch, "respondent")
    files = {name for name in os.listdir(f"{scratch}/respondent") if not name.startswith(".")}
    assert files == {f"{stem}.csv" for stem in stems.values()}
    with open(f"{scratch}/respondent/New York.csv") as lines:
        assert lines.read() == "period,value\n2026-01-01,0.0\n2026-01-02,1.0\n2026-01-03,2.0\n"
    back = read_all_series(spark, scratch, kinds=("respondent",))
    expected = series.select(F.lit("respondent").alias("series"), F.col("respondent").alias("key"), "period",
                             "value")
    _same(back, expected)


def test_reader_accepts_flat_files_and_plain_folders(spark, scratch):
    # Made-up per-key files in the two layouts other tools write: flat <key>.csv and <key>/<file>.csv.
    os.makedirs(f"{scratch}/timezone")
    with open(f"{scratch}/timezone/New York.csv", "w") as handle:
        handle.write("period,value\n2026-01-01,1.5\n2026-01-02,2\n")
    os.makedirs(f"{scratch}/respondent/Zürich Süd")
    with open(f"{scratch}/respondent/Zürich Süd/part-0.csv", "w") as handle:
        handle.write("period,value\n2026-01-03,7\n")
    rows = sorted(tuple(r) for r in read_all_series(spark, scratch).collect())
    assert rows == [("respondent", "Zürich Süd", D(2026, 1, 3), 7.0),
                    ("timezone", "New York", D(2026, 1, 1), 1.5),
                    ("timezone", "New York", D(2026, 1, 2), 2.0)]


def test_streams_combine_a_snapshot_split_over_batches(spark, data_root, scratch):
    tables = _tables(data_root)
    table = pq.read_table(table_path(tables, "raw_snapshots"))
    days = pa.array(SNAPSHOT_DAYS[:3])
    chosen = table.filter(pc.is_in(table["snapshot_date"], value_set=days))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Every snapshot arrives in two files, split by row position, landing in separate batches.
    half = chosen.num_rows // 2
    pq.write_table(chosen.slice(0, half), os.path.join(landing, "part-a.parquet"))
    warehouse = Warehouse.open(spark, f"{scratch}/wh")
    incremental_ingest(warehouse, landing, f"{scratch}/wh/_checkpoint")
    revision_log_stream(spark, landing, f"{scratch}/logs", f"{scratch}/logs/_checkpoint")
    pq.write_table(chosen.slice(half), os.path.join(landing, "part-b.parquet"))
    incremental_ingest(warehouse, landing, f"{scratch}/wh/_checkpoint")
    log = revision_log_stream(spark, landing, f"{scratch}/logs", f"{scratch}/logs/_checkpoint")

    snaps = read_table(spark, tables, "raw_snapshots").where(F.col("snapshot_date").isin(SNAPSHOT_DAYS[:3]))
    _same(warehouse.series_long(), latest_totals_long(snaps).select("series", "key", "period", "value"))
    _same(log.current(), revision_trail(snaps))


def test_stream_equals_one_batch_refresh(spark, data_root, scratch):
    from gridledger.plans.history import refresh_series_from_snapshots

    tables = _tables(data_root)
    src = table_path(tables, "raw_snapshots")
    landing = f"{scratch}/landing"
    for i, day in enumerate(SNAPSHOT_DAYS):
        _land(src, landing, "snapshot_date", [day], f"s{i}")
    streamed = _warehouse(spark, f"{scratch}/streamed", tables, snapshots=False)
    incremental_ingest(streamed, landing, f"{scratch}/streamed/_checkpoint", max_files_per_trigger=2)
    batch = _warehouse(spark, f"{scratch}/batch", tables, snapshots=False)
    snaps = read_table(spark, tables, "raw_snapshots").where(F.col("snapshot_date").isin(SNAPSHOT_DAYS))
    refresh_series_from_snapshots(batch, snaps)
    _same(streamed.series_long(), batch.series_long())


def test_export_lists_and_removes_the_keys_of_a_task_together(spark, scratch, monkeypatch):
    from gridledger.sources import series_files
    removed = []
    monkeypatch.setattr(series_files, "remove_own_folder", lambda session, folder, remove=series_files.remove_own_folder: (
        removed.append(folder), remove(session, folder)))
    keys = [f"key {number}" for number in range(40)]
    rows = spark.createDataFrame([(key, dt.date(2025, 1, day), float(day)) for key in keys for day in (2, 1)],
                                 "respondent string, period date, value double")
    export_series(rows, scratch, "respondent")
    assert sorted(os.path.basename(path) for path in glob.glob(f"{scratch}/respondent/*")) == sorted(f"{key}.csv" for key in keys)
    with open(f"{scratch}/respondent/key 7.csv") as file:
        assert file.read().split() == ["period,value", "2025-01-01,1.0", "2025-01-02,2.0"]
    *tasks, staging = removed
    assert tasks and all(f"{staging}/task=" in folder for folder in tasks)
    assert len(tasks) < len(keys)
