"""Decoding landed API response pages.

A landing is one row of ``api_payloads``: the request window, the landing
time and the response text.  Each body is parsed once with ``from_json``
against a declared schema whose leaves are all strings, so record fields keep
their text exactly as sent (a JSON integer keeps its digits).

A landing is *valid* when its body is JSON with an array at ``response.data``
and every record's period is a real day written YYYY-MM-DD.  Landings of the
same page (run date, request window, offset) compete: the latest valid one,
by landing time and then payload id, is the page's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.parsing import is_strict_date, plain_number, strict_date
from gridledger.schemas import OBSERVATION_COLUMNS, PAGE_KEY

# JSON field name of each record attribute, and the column it becomes.
RECORD_FIELDS = [
    ("period", "period"),
    ("respondent", "respondent"),
    ("respondent-name", "respondent_name"),
    ("type", "type"),
    ("type-name", "type_name"),
    ("timezone", "timezone"),
    ("timezone-description", "timezone_description"),
    ("value", "value"),
    ("value-units", "value_units"),
]

RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in RECORD_FIELDS])

BODY_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
    ])),
])

# Why a landing cannot be used, in the order the checks apply.
NO_BODY = "no_body"
INVALID_JSON = "invalid_json"
NO_DATA = "no_data"
BAD_PERIOD = "bad_period"


def _parsed(body: Column, layout: T.DataType) -> Column:
    """The one document a body holds, in the given layout; NULL if it does not fit or is no JSON.

    The parser stops at the end of the first document, so text behind it would pass.  As the only
    element of an array, a document can be followed by nothing but a closing bracket; as the value of
    an object, by nothing but a closing brace.  What fits both places has nothing behind it.  The
    second pass builds no values.
    """
    options = {"columnNameOfCorruptRecord": "_unparsed", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    unparsed = T.StructField("_unparsed", T.StringType())
    found = F.from_json(F.concat(F.lit('{"documents":['), body, F.lit("]}")),
                        T.StructType([T.StructField("documents", T.ArrayType(layout)), unparsed]), options)
    alone = F.from_json(F.concat(F.lit('{"document":'), body, F.lit("}")),
                        T.StructType([T.StructField("_nothing", T.BooleanType()), unparsed]), options)
    return F.when(found["_unparsed"].isNull() & (F.size(found["documents"]) == 1) & alone["_unparsed"].isNull(),
                  found["documents"][0])


def _any_data(body: Column) -> Column:
    """The array at ``response.data`` of JSON in any layout, else NULL."""
    data = F.try_variant_get(F.try_parse_json(body), "$.response.data", "array<variant>")
    return F.when(_parsed(body, T.StringType()).isNotNull(), data)


def parse_landings(landings: DataFrame) -> DataFrame:
    """Add ``records`` (the parsed ``response.data`` array) and ``reason``.

    ``reason`` is NULL for a valid landing, otherwise the first failed check:
    no body, not JSON, no array at ``response.data``, or a record whose period
    is missing or not a real YYYY-MM-DD day.  A body that is JSON but does not
    fit the record layout (say ``"data": {}``) is told apart from broken text
    by a second parse that only such rare bodies reach.
    """
    parsed = landings.withColumn("_json", _parsed(F.col("body"), BODY_SCHEMA))
    unparsed = F.col("_json").isNull()
    records = F.col("_json.response.data")
    reason = (
        F.when(F.col("body").isNull(), F.lit(NO_BODY))
        .when(unparsed & _parsed(F.col("body"), T.StringType()).isNull(), F.lit(INVALID_JSON))
        .when(unparsed & _any_data(F.col("body")).isNull(), F.lit(NO_DATA))
        .when(unparsed, F.lit(BAD_PERIOD))
        .when(records.isNull(), F.lit(NO_DATA))
        .when(F.exists(records, lambda r: ~is_strict_date(r["period"])), F.lit(BAD_PERIOD))
    )
    return (parsed
            .withColumn("records", records)
            .withColumn("reason", reason)
            .drop("_json"))


def decode_records(landings: DataFrame) -> DataFrame:
    """One row per record of every landing, fields as text, nothing validated.

    Bodies that are missing, broken or without a data array give no rows; so
    does an empty array.  Every landing counts, including repeated ones.  A
    body that is JSON but whose elements do not fit the record layout (an
    element that is not an object, say) is read through a variant parse,
    which only such bodies reach, so it still gives one row per element.
    """
    parsed = landings.select("payload_id", "body", _parsed(F.col("body"), BODY_SCHEMA).alias("_json"))
    loose = F.transform(_any_data(F.col("body")), lambda v: F.struct(
        *[F.try_variant_get(v, f"$['{src}']", "string").alias(src) for src, _ in RECORD_FIELDS]))
    records = F.when(F.col("_json").isNotNull(), F.col("_json.response.data")).otherwise(loose)
    exploded = parsed.select("payload_id", F.explode(records).alias("r"))
    return exploded.select("payload_id", *[F.col("r")[src].alias(dst) for src, dst in RECORD_FIELDS])


def latest_valid_landings(parsed: DataFrame, materialized: bool = False) -> DataFrame:
    """Keep, for each page, its latest valid landing (landing time, then id).

    Valid landings rank first, so the ``row_number() == 1`` filter is planned
    as a window group limit that Spark also applies before the shuffle:
    repeated landings of a page are trimmed map-side.  Validity is tested
    after the window on purpose - a filter on ``reason`` placed earlier would
    be pushed below the parse and repeat the JSON work inside the predicate.

    With ``materialized`` (the parsed landings were written and read back),
    the winners are chosen from the narrow landing columns alone and the
    records are kept by a semi-join on ``payload_id``: the records never
    shuffle, and adaptive execution broadcasts the winner list, which holds
    one row per page.
    """
    valid = F.col("reason").isNull()
    best_first = Window.partitionBy(*PAGE_KEY).orderBy(valid.desc(), F.col("landed_at").desc(),
                                                       F.col("payload_id").desc())
    if materialized:
        winners = (parsed.select(*PAGE_KEY, "landed_at", "payload_id", "reason")
                   .withColumn("_rank", F.row_number().over(best_first))
                   .where((F.col("_rank") == 1) & valid)
                   .select("payload_id"))
        return parsed.join(winners, "payload_id", "left_semi")
    return (parsed.withColumn("_rank", F.row_number().over(best_first))
            .where((F.col("_rank") == 1) & valid)
            .drop("_rank"))


def current_landings(parsed: DataFrame, every_failure: bool = False) -> DataFrame:
    """``payload_id`` of the landings that still matter: of each page its latest valid one, however late broken ones came.

    A page without a valid landing keeps its latest one, or with ``every_failure`` all of them.  Only the
    narrow landing columns are moved.
    """
    valid = F.col("reason").isNull()
    page = Window.partitionBy(*PAGE_KEY)
    best_first = page.orderBy(valid.desc(), F.col("landed_at").desc(), F.col("payload_id").desc())
    ranked = (parsed.select(*PAGE_KEY, "landed_at", "payload_id", "reason")
              .withColumn("_rank", F.row_number().over(best_first))
              .withColumn("_delivered", F.bool_or(valid).over(page)))
    return ranked.where((F.col("_rank") == 1) | (F.lit(every_failure) & ~F.col("_delivered"))).select("payload_id")


def page_status(parsed: DataFrame) -> DataFrame:
    """One row per page: whether it has a valid landing, and how many landings."""
    return parsed.groupBy(*PAGE_KEY).agg(
        F.bool_or(F.col("reason").isNull()).alias("has_valid_landing"),
        F.count(F.lit(1)).alias("landings"),
    )


def require_valid_pages(parsed: DataFrame, what: str) -> None:
    """Fail when some page lacks a valid landing.

    Only page identities reach the driver, at most a handful of them, so the
    check is cheap even when the landings are large.
    """
    missing = page_status(parsed).where(~F.col("has_valid_landing")).select(*PAGE_KEY).limit(5).collect()
    if missing:
        pages = ", ".join(str(tuple(row)) for row in missing)
        raise ValueError(f"{what}: page(s) without a valid landing: {pages}")


def typed_records(chosen: DataFrame, keep: list[str] | None = None, keep_missing: bool = False) -> DataFrame:
    """Explode chosen landings into typed observations.

    ``period`` becomes a date (the landing is valid, so every period parses);
    ``value`` becomes a double when it is a plain decimal number and the
    record is dropped otherwise, or its value null with ``keep_missing``.
    Zero and negative values stay.  ``keep`` names landing columns to carry
    along (``payload_id`` and ``run_date`` by default).
    """
    keep = keep or ["payload_id", "run_date"]
    exploded = chosen.select(*keep, F.explode("records").alias("r"))
    columns = []
    for src, dst in RECORD_FIELDS:
        field = F.col("r")[src]
        if dst == "period":
            field = strict_date(field)
        elif dst == "value":
            field = plain_number(field)
        columns.append(field.alias(dst))
    typed = exploded.select(*keep, *columns)
    return typed.where(F.col("value").isNotNull() | F.lit(keep_missing)).select(*keep, *OBSERVATION_COLUMNS)
