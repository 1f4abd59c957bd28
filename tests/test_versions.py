"""Updates that show as a whole or not at all, and compaction of landed batches while others land."""

import datetime as dt
import os

import pytest

from frames import compare
from gridledger.schemas import API_PAYLOADS
from gridledger.sources.tables import read_table
from gridledger.sources.versions import Versions
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import LandingTable
from gridledger.streaming.payload_stream import (
    compact_landed_pages,
    compact_landings,
    current_series,
    quarantined_pages,
    stream_daily_runs,
)

LONG = "series string, key string, period date, value double, version date"


def _totals(spark, value, months=3):
    rows = [(series, "A", dt.date(2026, month, 1), value, dt.date(2026, 1, 1)) for series in ("timezone", "respondent")
            for month in range(1, months + 1)]
    return spark.createDataFrame(rows, LONG)


def _values(warehouse):
    return sorted((r.series, r.value) for r in warehouse.series_long().collect())


def test_a_stopped_update_is_never_seen_and_running_again_finishes_it(spark, scratch, monkeypatch):
    warehouse = Warehouse.open(spark, scratch)
    warehouse.upsert_totals(_totals(spark, 1.0))
    old = _values(warehouse)
    begun = warehouse.series_long()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            warehouse.upsert_totals(_totals(spark, 2.0))
    assert _values(warehouse) == old
    for _ in range(2):
        warehouse.upsert_totals(_totals(spark, 2.0))
        assert _values(warehouse) == [(series, 2.0) for series, _ in old]
    assert sorted((r.series, r.value) for r in begun.collect()) == old  # who began with the old version ends with it


def test_versions_skip_unfinished_documents_and_refuse_lost_updates(spark, scratch):
    versions = Versions(spark, scratch)
    assert versions.read() == (0, {})
    versions.publish(0, {"a": 1})
    with open(f"{scratch}/2.json", "w") as unfinished:
        unfinished.write('{"a": ')
    assert versions.read() == (1, {"a": 1})
    versions.publish(1, {"a": 2})
    assert versions.read() == (3, {"a": 2})
    with pytest.raises(RuntimeError):
        versions.publish(1, {"a": 3})


def test_compaction_keeps_batches_that_land_meanwhile(spark, scratch):
    table = LandingTable(spark, scratch, spark.createDataFrame([], "day date, value long").schema, "day")
    day = dt.date(2026, 1, 1)

    def land(batch_id, *values):
        table.land(spark.createDataFrame([(day + dt.timedelta(v % 2), v) for v in values], "day date, value long"), batch_id)

    def held():
        return sorted(r.value for r in table.read().collect())

    land(0, 1, 2, 3)
    land(1, 4)
    land(2, 5)
    os.remove(f"{scratch}/batch_id=2/_SUCCESS")  # as if this batch were still being written

    def combine(rows):
        land(3, 6)
        assert held() == [1, 2, 3, 4, 5, 6]
        return rows

    assert table.compact(combine)
    assert held() == [1, 2, 3, 4, 5, 6]
    assert table.dates() == [day, day + dt.timedelta(1)] and sorted(r.value for r in table.read([day]).collect()) == [2, 4, 6]
    assert not table.compact(lambda rows: rows)
    land(2, 5)
    assert table.compact(lambda rows: rows) and held() == [1, 2, 3, 4, 5, 6] and not table.split_dates([day])


def test_the_page_stream_goes_on_after_compaction(spark, data_root, scratch):
    payloads = read_table(spark, os.path.join(data_root, "sf0.001"), "outage_payloads").orderBy("landed_at").collect()
    plain, compacted = (Warehouse.open(spark, f"{scratch}/{name}") for name in ("plain", "compacted"))
    for part in range(2):
        rows = payloads[part::2]
        spark.createDataFrame(rows, API_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        for warehouse in (plain, compacted):
            stream_daily_runs(warehouse, f"{scratch}/landing", f"{warehouse.root}/checkpoint")
        assert compact_landed_pages(compacted)
        for result in (current_series, quarantined_pages):
            assert compare(result(compacted).toPandas(), result(plain).toPandas()) is None


def test_compacting_raw_landings_again_changes_nothing(spark, data_root, scratch):
    payloads = read_table(spark, os.path.join(data_root, "sf0.001"), "outage_payloads")
    store = LandingTable(spark, scratch, API_PAYLOADS, "run_date")
    store.land(payloads.where("payload_id % 2 = 0"), 0)
    compact_landings(store)
    store.land(payloads.where("payload_id % 2 = 1"), 1)
    compact_landings(store)
    once = store.read().toPandas()
    assert not compact_landings(store)
    store.land(payloads.limit(0), 2)
    assert compact_landings(store) and compare(store.read().toPandas(), once) is None
    assert len(once) == payloads.select("run_date", "request_start", "request_end", "request_offset").distinct().count()
    assert once["payload_id"].is_unique
