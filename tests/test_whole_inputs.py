"""Inputs as they come at scale: tables of part files, broken bodies, reruns without rows, repeated loads."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from frames import compare
from gridledger.functions.parsing import plain_number, strict_date
from gridledger.operators import revisions
from gridledger.plans import streams
from gridledger.schemas import API_PAYLOADS
from gridledger.sources.payloads import decode_records, parse_landings
from gridledger.sources.series_files import export_series, read_series
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.payload_stream import current_series, quarantined_pages, quarantined_runs, stream_daily_runs

DAY = dt.date(2026, 1, 5)


def _body(values, day=DAY):
    # Made-up records of one operator each.
    records = [{"period": str(day), "respondent": name, "type": "D", "timezone": "Eastern", "value": value}
               for name, value in values.items()]
    return json.dumps({"response": {"data": records}})


def _landings(spark, bodies, start=DAY - dt.timedelta(2), end=DAY, run=DAY):
    rows = [(k, run, dt.datetime(2026, 1, 6, k), start, end, 0, 200, body) for k, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, API_PAYLOADS)


@pytest.mark.parametrize("query", ["incremental_ingest", "streaming_revision_log", "stream_daily_payloads"])
def test_streams_read_tables_stored_as_folders(spark, data_root, scratch, query):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("timezone_series", "respondent_series"):
        shutil.copy(f"{tables}/{name}.parquet", scratch)
    for name in ("raw_snapshots", "api_payloads"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    run = getattr(streams, query)
    one, parts = run(spark, tables).toPandas(), run(spark, scratch).toPandas()
    assert len(one) and compare(parts, one) is None


def test_only_one_json_document_is_a_valid_body(spark):
    good = _body({"AAAAA": 1})
    broken = [good + " x", good + good, good + "," + good, good.replace('"', "'"), good.replace("1}", "NaN}"), "", "  ", good[:-4],
              good + "]}", good + "]} x", good + "}", good + '],"more":[1', good + ',"more":1', good + '}, "documents":[1']
    reasons = [r.reason for r in parse_landings(_landings(spark, [good, *broken])).orderBy("payload_id").collect()]
    assert reasons == [None] + ["invalid_json"] * len(broken)
    assert [r.payload_id for r in decode_records(_landings(spark, [good, *broken])).collect()] == [1]


def test_text_with_a_line_break_is_neither_number_nor_day(spark):
    row = spark.range(1).select(plain_number(F.lit("5\n")), strict_date(F.lit("2026-01-05\n")), plain_number(F.lit("5"))).first()
    assert tuple(row) == (None, None, 5.0)


def test_keys_are_read_below_a_folder_named_like_the_series(spark, scratch):
    rows = spark.createDataFrame([("AAAAA", DAY, 1.0), ("respondent", DAY, 2.0)], "respondent string, period date, value double")
    root = f"{scratch}/respondent/files"
    export_series(rows, root, "respondent")
    assert {(r.key, r.value) for r in read_series(spark, root, "respondent").collect()} == {("AAAAA", 1.0), ("respondent", 2.0)}


def test_payload_stream_takes_back_what_later_landings_change(spark, scratch):
    # Made-up landings: a run of one page and the run before it, then changes to the later run, one file each.
    warehouse, landing = Warehouse.open(spark, f"{scratch}/warehouse"), f"{scratch}/landing"
    before = DAY - dt.timedelta(1)

    def land(*landings):
        for rows in landings:
            rows.coalesce(1).write.mode("append").parquet(landing)
        log = stream_daily_runs(warehouse, landing, f"{scratch}/checkpoint")
        values = {(r.key, r.value) for r in current_series(warehouse).where("series = 'respondent'").collect()}
        return values, sorted((r.respondent, r.value_new) for r in log.current().collect())

    def page(number, body, offset=0):
        return (_landings(spark, [body]).withColumn("payload_id", F.lit(number).cast("long"))
                .withColumn("landed_at", F.expr(f"landed_at + INTERVAL {number} HOURS"))
                .withColumn("request_offset", F.lit(offset)))

    earlier = _landings(spark, [_body({"AAAAA": 1}, before)], start=before - dt.timedelta(2), end=before, run=before)
    same_day = _body({"AAAAA": 2, "BBBBB": 3}, before)
    assert land(earlier, page(2, same_day)) == ({("AAAAA", 2), ("BBBBB", 3)}, [("AAAAA", 2)])
    assert land(page(3, _body({"AAAAA": 4}, before))) == ({("AAAAA", 4)}, [("AAAAA", 4)])
    assert land(page(4, "{", offset=5000)) == ({("AAAAA", 1)}, [])
    assert [r.run_date for r in quarantined_runs(spark, warehouse).collect()] == [DAY]
    assert land(page(5, _body({}), offset=5000)) == ({("AAAAA", 4)}, [("AAAAA", 4)])
    assert land(page(6, _body({}))) == ({("AAAAA", 1)}, [])


def test_one_day_pages_keep_a_run_in_quarantine_when_asked_for(spark, scratch):
    # Made-up landings: a broken one-day page beside a good page of the same run.
    pages = _landings(spark, [_body({"AAAAA": 1})]).union(_landings(spark, ["{"], start=DAY))
    pages.write.parquet(f"{scratch}/landing")
    for one_day, expected in ((True, [(DAY, "invalid_json")]), (False, [])):
        warehouse = Warehouse.open(spark, f"{scratch}/warehouse-{one_day}")
        stream_daily_runs(warehouse, f"{scratch}/landing", f"{scratch}/checkpoint-{one_day}", one_day_pages=one_day)
        assert [(r.request_start, r.reason) for r in quarantined_pages(warehouse).collect()] == expected


@pytest.mark.parametrize("count", [1, 3, 4, 7])
def test_repeated_revisions_are_copied_in_blocks(spark, monkeypatch, count):
    monkeypatch.setattr(revisions, "COPIES", 3)
    changed = spark.createDataFrame([(DAY, DAY, "AAAAA", None, "D", 1.0, 2.0, count)],
                                    "revision_date date, period date, respondent string, timezone string, type string, "
                                    "value_old double, value_new double, pairs long")
    assert revisions.expand_pairs(changed).count() == count
