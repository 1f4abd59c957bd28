"""Declared schemas of the stored tables, so no read ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

API_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("request_start", T.DateType()),
    T.StructField("request_end", T.DateType()),
    T.StructField("request_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Observation columns shared by snapshots, typed observations and the API record.
OBSERVATION_FIELDS = [
    T.StructField("period", T.DateType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_description", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_units", T.StringType()),
]

RAW_SNAPSHOTS = T.StructType(
    [T.StructField("snapshot_date", T.DateType())]
    + OBSERVATION_FIELDS
    + [T.StructField("landed_at", T.TimestampType())]
)

RESPONDENT_SERIES = T.StructType([
    T.StructField("respondent", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

TIMEZONE_SERIES = T.StructType([
    T.StructField("timezone", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "api_payloads": API_PAYLOADS,
    "outage_payloads": API_PAYLOADS,
    "raw_snapshots": RAW_SNAPSHOTS,
    "respondent_series": RESPONDENT_SERIES,
    "timezone_series": TIMEZONE_SERIES,
}

SNAPSHOT_COLUMNS = [f.name for f in RAW_SNAPSHOTS.fields]
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_FIELDS]

# Identity of one observation line; `value` is what gets revised.
OBSERVATION_KEY = ["period", "respondent", "timezone", "type"]

# Identity of one requested page of the API; landings of the same page compete.
PAGE_KEY = ["run_date", "request_start", "request_end", "request_offset"]

# Long form shared by both stored series.
LONG_SERIES = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

REVISIONS = T.StructType([
    T.StructField("revision_date", T.DateType()),
    T.StructField("period", T.DateType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value_old", T.DoubleType()),
    T.StructField("value_new", T.DoubleType()),
])
