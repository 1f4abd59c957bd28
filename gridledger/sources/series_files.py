"""Per-key CSV series files: one flat file of ``period,value`` per key.

This is the exchange layout downstream tools read: ``<root>/<series>/<key>.csv`` holds only that key's
rows, ordered by period, below a header line.  The key stands in the file name only, as its exact text;
characters that a file name can't hold are written as %XX, and so is the percent sign itself, so no two
keys share a file.  Import also accepts folders per key, with or without ``<series>=`` before the key.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.sources.listing import glob_names, move_own_files, remove_own_folder

FILE_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

SERIES_KINDS = ("respondent", "timezone")

# What Spark's file systems can't have in a name, besides control characters, and the escape sign itself.
SPECIAL = "%/:"
MOVES = 16  # folders emptied at a time


def file_stem(key: Column) -> Column:
    """The file name of a key without ``.csv``: its text, with special characters as %XX.

    Files whose names begin with a dot or an underscore count as hidden, so these are escaped there.
    The empty key is a single percent sign.
    """
    escaped = key
    for char in [*SPECIAL, *map(chr, range(32)), chr(127)]:
        escaped = F.replace(escaped, F.lit(char), F.lit(f"%{ord(char):02X}"))
    name = F.when(key.rlike(f"[{SPECIAL}\\x00-\\x1F\\x7F]"), escaped).otherwise(key)
    first = F.substring(name, 1, 1)
    hidden = F.concat(F.lit("%"), F.hex(F.ascii(first)), F.substring(name, 2, 1 << 20))
    return F.when(name == "", F.lit("%")).when(first.isin(".", "_"), hidden).otherwise(name)


def export_series(rows: DataFrame, root: str, kind: str) -> None:
    """Write ``kind, period, value`` rows as flat CSV files under ``root/kind``.

    All rows of a key go to one task, sorted by period, so each key gets one ordered file; a key's rows
    are bounded by its calendar span.  Spark names files itself, so they are written to a folder per key
    first and then moved, which touches names only, one for each key.  Each task's keys have a folder of
    their own, so that a whole task is committed, listed and removed at once, beside the others.  A file that
    is already there makes the export fail; nothing is replaced.  Rows without a key belong to no file and are left out.
    """
    spark, target = rows.sparkSession, f"{root.rstrip('/')}/{kind}"
    staging = f"{target}/_staging-{uuid.uuid4().hex[:12]}"
    (rows.where(F.col(kind).isNotNull())
     .select(file_stem(F.col(kind)).alias("stem"), "period", "value")
     .repartition("stem")
     .withColumn("task", F.spark_partition_id())
     .sortWithinPartitions("task", "stem", "period")
     .write.partitionBy("task", "stem")
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(staging))

    def target_of(path: str) -> str:
        return f"{target}/{unquote(path.rsplit('/', 2)[1].removeprefix('stem='))}.csv"

    def empty(folder: str) -> None:
        move_own_files(spark, f"{folder}/stem=*/*.csv", target_of)
        remove_own_folder(spark, folder)

    with ThreadPoolExecutor(MOVES) as pool:
        list(pool.map(empty, glob_names(spark, f"{staging}/task=*")))
    remove_own_folder(spark, staging)


def _percent_decode(text: Column) -> Column:
    """Undo %XX escapes without turning '+' into a space; a percent sign that begins none is dropped."""
    escaped = F.regexp_replace(F.regexp_replace(text, r"\+", "%2B"), "%(?![0-9A-Fa-f]{2})", "")
    return F.url_decode(escaped)


def read_series(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Read every CSV file below ``root/kind`` as ``series, key, period, value``."""
    raw = (spark.read.schema(FILE_SCHEMA)
           .option("header", True)
           .option("dateFormat", "yyyy-MM-dd")
           .option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.csv")
           .csv(f"{root.rstrip('/')}/{kind}"))
    # Folders above the root may be named like the kind, too.
    above = sum(folder.split("/").count(kind) for folder in glob_names(spark, root.rstrip("/"))[:1])
    location = F.regexp_extract(F.col("_metadata.file_path"), rf"^(?:.*?/{kind}(?=/)){{{above + 1}}}/(.+)$", 1)
    first = F.split(location, "/").getItem(0)
    name = F.when(location.contains("/"), first).otherwise(F.regexp_replace(first, r"\.csv$", ""))
    name = F.url_decode(F.regexp_replace(name, r"\+", "%2B"))  # the location is a URI
    prefix = f"{kind}="
    key = F.when(name.startswith(prefix), _percent_decode(F.substring(name, len(prefix) + 1, 1 << 20))) \
        .otherwise(_percent_decode(name))
    return raw.select(F.lit(kind).alias("series"), key.alias("key"), "period", "value")


def read_all_series(spark: SparkSession, root: str, kinds=SERIES_KINDS) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_series(spark, root, kind) for kind in kinds])


def harmonise(timezone_rows: DataFrame, respondent_rows: DataFrame) -> DataFrame:
    """Both series in the report schema ``Date, Demand_MW, Region, Company``."""
    null_text = F.lit(None).cast("string")
    tz = timezone_rows.select(F.col("period").alias("Date"), F.col("value").alias("Demand_MW"),
                              F.col("timezone").alias("Region"), null_text.alias("Company"))
    resp = respondent_rows.select(F.col("period").alias("Date"), F.col("value").alias("Demand_MW"),
                                  null_text.alias("Region"), F.col("respondent").alias("Company"))
    return tz.unionByName(resp)
