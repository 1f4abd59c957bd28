"""Small hand-made inputs with known answers (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger.functions.parsing import plain_number, strict_date
from gridledger.operators import cleaning, reports
from gridledger.operators.revisions import revisions_between, snapshot_pairs
from gridledger.operators.totals import latest_totals
from gridledger.schemas import API_PAYLOADS
from gridledger.sources.payloads import decode_records

D = dt.date

SNAPSHOT_SCHEMA = "snapshot_date date, period date, respondent string, timezone string, type string, value double"

# Two overlapping made-up snapshots: added, removed, revised and unchanged keys,
# a null timezone and an operator reporting in two timezones.
TWO_SNAPSHOTS = [
    (D(2026, 3, 10), D(2026, 3, 8), "AAA", "Eastern", "D", 100.0),
    (D(2026, 3, 10), D(2026, 3, 8), "AAA", "Central", "D", 102.0),
    (D(2026, 3, 10), D(2026, 3, 8), "BBB", "Eastern", "D", 50.0),
    (D(2026, 3, 10), D(2026, 3, 8), "AAA", "Eastern", "DF", 999.0),
    (D(2026, 3, 10), D(2026, 3, 9), "AAA", "Eastern", "D", 110.0),
    (D(2026, 3, 10), D(2026, 3, 9), "CCC", None, "D", 7.0),
    (D(2026, 3, 10), D(2026, 3, 9), "DDD", "Eastern", "D", 20.0),
    (D(2026, 3, 10), D(2026, 3, 9), "EEE", "Pacific", "D", 30.0),
    (D(2026, 3, 11), D(2026, 3, 9), "AAA", "Eastern", "D", 115.0),
    (D(2026, 3, 11), D(2026, 3, 9), "BBB", "Eastern", "D", 55.0),
    (D(2026, 3, 11), D(2026, 3, 9), "CCC", None, "D", 8.0),
    (D(2026, 3, 11), D(2026, 3, 9), "EEE", "Pacific", "D", 30.0),
    (D(2026, 3, 11), D(2026, 3, 10), "AAA", "Eastern", "D", 120.0),
]


@pytest.fixture()
def snapshots(spark):
    return spark.createDataFrame(TWO_SNAPSHOTS, SNAPSHOT_SCHEMA)


def test_revisions_between_overlapping_snapshots(snapshots):
    got = revisions_between(snapshots, snapshot_pairs(snapshots.select("snapshot_date"))).collect()
    assert sorted((r.respondent, r.timezone, r.value_old, r.value_new) for r in got) == [
        ("AAA", "Eastern", 110.0, 115.0), ("CCC", None, 7.0, 8.0)]
    assert {r.revision_date for r in got} == {D(2026, 3, 11)}


def test_a_snapshot_has_no_revisions_against_itself(spark, snapshots):
    pairs = spark.createDataFrame([(D(2026, 3, 10), D(2026, 3, 10))], "revision_date date, previous_date date")
    assert revisions_between(snapshots, pairs).count() == 0


def test_repeated_lines_multiply(spark):
    rows = [(D(2026, 1, 1), D(2026, 1, 1), "AAA", "Eastern", "D", 1.0)] * 2 + \
           [(D(2026, 1, 2), D(2026, 1, 1), "AAA", "Eastern", "D", 2.0)] * 3
    frame = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    assert revisions_between(frame, snapshot_pairs(frame.select("snapshot_date"))).count() == 6


def test_latest_snapshot_total_wins(snapshots):
    tz = {(r.timezone, r.period): r.value for r in latest_totals(snapshots, "timezone").collect()}
    assert tz == {("Central", D(2026, 3, 8)): 102.0, ("Eastern", D(2026, 3, 8)): 150.0,
                  ("Eastern", D(2026, 3, 9)): 170.0, ("Eastern", D(2026, 3, 10)): 120.0,
                  ("Pacific", D(2026, 3, 9)): 30.0}
    resp = {(r.respondent, r.period): r.value for r in latest_totals(snapshots, "respondent").collect()}
    assert resp[("AAA", D(2026, 3, 8))] == 202.0 and resp[("DDD", D(2026, 3, 9))] == 20.0
    assert resp[("CCC", D(2026, 3, 9))] == 8.0


def test_report_views_on_overlapping_snapshots(snapshots):
    current = latest_totals(snapshots, "respondent").select("respondent", "period", "value")
    weekly = {r.week: r.value for r in reports.trend(current, "weekly").collect()}
    assert weekly == {D(2026, 3, 2): 252.0, D(2026, 3, 9): 348.0}
    k = reports.kpis(current).first()
    assert (k.total, k.peak, k.avg_daily, k.peak_date) == (600.0, 202.0, 200.0, D(2026, 3, 8))
    share = {r.label: round(r.share, 1) for r in reports.market_share(current, "respondent").collect()}
    assert share == {"AAA": 72.8, "BBB": 17.5, "EEE": 5.0, "DDD": 3.3, "CCC": 1.3}
    regions = latest_totals(snapshots, "timezone").select("timezone", "period", "value")
    totals = {r.timezone: r.total for r in reports.totals_by_key(regions, "timezone").collect()}
    assert totals == {"Pacific": 30.0, "Central": 102.0, "Eastern": 440.0}


def test_every_grain_sums_to_the_total(snapshots):
    current = latest_totals(snapshots, "respondent").select("respondent", "period", "value")
    for grain in ("daily", "weekly", "monthly", "yearly"):
        assert reports.trend(current, grain).agg(F.sum("value")).first()[0] == 600.0
    with pytest.raises(ValueError):
        reports.trend(current, "hourly")


def _payloads(spark, bodies):
    rows = [(i + 1, D(2026, 1, 1), dt.datetime(2026, 1, 1, 1, i), D(2025, 12, 30), D(2026, 1, 1), 1000 * i, 200, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, API_PAYLOADS)


def _body(values, period="2025-12-31"):
    import json
    records = [{"period": period, "respondent": "AAA", "type": "D", "timezone": "Eastern", "value": v}
               for v in values]
    return json.dumps({"response": {"data": records}})


def test_text_fields_keep_their_text(spark):
    decoded = decode_records(_payloads(spark, [_body([2306, "D "], period="2025-1-1")])).collect()
    assert [r.value for r in decoded] == ["2306", "D "]
    assert decoded[0].period == "2025-1-1"


def test_decoding_keeps_elements_that_are_not_records(spark):
    bodies = ['{"response": {"data": [1, {"period": "2025-12-31", "respondent-name": "A-1", "value": 7}]}}',
              '{"response": {"data": {}}}', '{"resp']
    rows = decode_records(_payloads(spark, bodies)).orderBy("payload_id").collect()
    assert len(rows) == 2
    assert sorted((r.period, r.respondent_name, r.value) for r in rows if r.period) == [("2025-12-31", "A-1", "7")]


def test_strict_dates(spark):
    frame = spark.createDataFrame([("2025-01-01",), ("2025-02-30",), ("2025-1-1",), ("N/A",), (None,)], "s string")
    assert [r.d for r in frame.select(strict_date(F.col("s")).alias("d")).collect()] == [
        D(2025, 1, 1), None, None, None, None]
    nums = spark.createDataFrame([("1e2",), ("+3.5",), (".5",), ("NaN",), ("123d",)], "s string")
    assert [r.v for r in nums.select(plain_number(F.col("s")).alias("v")).collect()] == [100.0, 3.5, 0.5, None, None]


def _series(spark, values, start=D(2026, 1, 1), key="AAA"):
    rows = [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "respondent string, period date, value double")


def _clean(spark, values):
    cleaned = cleaning.clean_series(_series(spark, values), "respondent")
    return [r.value for r in cleaned.orderBy("period").collect()], cleaned


@pytest.mark.parametrize("values, expected", [
    ([10, None, None, 40], [10, 20, 30, 40]),
    ([10] * 9 + [1000] + [10] * 8, [10] * 18),
    ([10] * 8 + [1000] + [10] * 8, [10] * 8 + [1000] + [10] * 8),
    ([1000] + [10] * 17, [None] + [10] * 17),
    ([10] * 17 + [1000], [10] * 18),
    ([5, 5, 5], [5, 5, 5]),
    ([7], [7]),
])
def test_cleaning_cases(spark, values, expected):
    got, _ = _clean(spark, values)
    assert got == [None if e is None else float(e) for e in expected]


def test_zscore_of_a_spike(spark):
    z = cleaning.with_zscores(_series(spark, [10] * 9 + [1000] + [10] * 8), "respondent")
    assert round(max(r.z for r in z.collect()), 3) == 4.007
    constant = cleaning.with_zscores(_series(spark, [5, 5, 5]), "respondent")
    assert {r.z for r in constant.collect()} == {None}


def test_cleaning_log_accounts_for_every_change(spark):
    _, cleaned = _clean(spark, [1000] + [10] * 16 + [None, 10])
    log = cleaning.cleaning_log(cleaned, "respondent").orderBy("period").collect()
    assert [(r.issue, r.action) for r in log] == [("outlier", "left_missing"), ("missing", "interpolated")]
    assert log[0].original_value == 1000.0 and log[0].clean_value is None


def _contribution_rows(spark, c09=20):
    # Made-up operators C01..C10 with values 100, 90, ... 10 on day one; only C01 reports on day two.
    day1 = [(f"C{i:02d}", D(2026, 1, 1), float(110 - 10 * i)) for i in range(1, 11)]
    day1 = [(k, d, float(c09) if k == "C09" else v) for k, d, v in day1]
    day2 = [("C01", D(2026, 1, 2), 50.0)]
    return spark.createDataFrame(day1 + day2, "respondent string, period date, value double")


def test_contribution_and_share(spark):
    series = _contribution_rows(spark)
    long = {(r.period, r.label): r.value for r in reports.contribution(series, "respondent").collect()}
    assert long[(D(2026, 1, 1), "Others")] == 30.0 and long[(D(2026, 1, 2), "Others")] == 0.0
    assert (D(2026, 1, 2), "C02") not in long
    share = {r.label: r.share for r in reports.market_share(series, "respondent").collect()}
    assert share["C01"] == 25.0 and share["Others"] == 5.0


def test_contribution_matrix(spark):
    wide = reports.contribution_wide(_contribution_rows(spark), "respondent")
    assert wide.columns == ["period"] + [f"C{i:02d}" for i in range(1, 9)] + ["Others"]
    day2 = wide.orderBy("period").collect()[1]
    assert (day2.C01, day2.C02, day2.Others) == (50.0, None, 0.0)


def test_rank_ties_break_by_name(spark):
    top = reports.top_keys(_contribution_rows(spark, c09=30), "respondent").collect()
    assert [r.respondent for r in top][-1] == "C08"
    assert [r.rank for r in top] == list(range(1, 9))


def test_an_operator_named_others_fails(spark):
    series = spark.createDataFrame([("Others", D(2026, 1, 1), 1.0)], "respondent string, period date, value double")
    with pytest.raises(Exception, match="reserved"):
        reports.market_share(series, "respondent").collect()


def test_peak_date_is_the_true_date(spark):
    series = spark.createDataFrame([("AAA", D(2026, 3, 8), 10.0), ("AAA", D(2026, 3, 9), 20.0),
                                    ("BBB", D(2026, 3, 9), 30.0), ("BBB", D(2026, 3, 10), 99.0)],
                                   "respondent string, period date, value double")
    assert reports.kpis(series).first().peak_date == D(2026, 3, 10)
    empty = series.limit(0)
    k = reports.kpis(empty).first()
    assert (k.total, k.avg_daily, k.peak, k.peak_date) == (0.0, None, None, None)


def test_week_labels_cross_the_year(spark):
    series = _series(spark, [1], start=D(2025, 1, 1))
    assert reports.trend(series, "weekly").first().week == D(2024, 12, 30)
