"""File-system bookkeeping: partition values from one glob, removal of own staging.

Reading the partition folders (``column=value``) through the Hadoop file
system takes one listing call and runs no Spark job, which matters for the
small bookkeeping questions jobs ask before every write ("which months does
the table hold?").
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a Hadoop glob; empty when nothing matches."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    if found is None:
        return []
    return [status.getPath().toString() for status in found if status.isDirectory()]


def file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files matching a Hadoop glob."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or [] if status.isFile()]


def move_own_files(spark: SparkSession, pattern: str, target_of: Callable[[str], str]) -> None:
    """Move the files matching a Hadoop glob, which the caller wrote earlier in the same run, each to ``target_of`` its path.

    Fails if a target exists.  What all files share is looked up once, since every call to the JVM counts when there are very many.
    """
    jvm = spark.sparkContext._jvm
    make_path = jvm.org.apache.hadoop.fs.Path
    path = make_path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(path) or []:
        old = status.getPath()
        target = target_of(old.toString())
        new = make_path(target)
        if fs.exists(new) or not fs.rename(old, new):
            raise FileExistsError(f"could not move a file to {target}")


def date_partitions(spark: SparkSession, folder: str, column: str, prefix: str = "") -> list[dt.date]:
    """Dates ``d`` of the ``column=d`` folders under ``folder/prefix``."""
    pattern = re.compile(rf"/{column}=(\d{{4}}-\d{{2}}-\d{{2}})$")
    base = f"{folder.rstrip('/')}/{prefix}" if prefix else folder.rstrip("/")
    names = glob_names(spark, f"{base}/{column}=*")
    return sorted({dt.date.fromisoformat(m.group(1)) for m in map(pattern.search, names) if m})


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder the caller created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
