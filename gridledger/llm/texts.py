"""Text tables, and the words of texts as numpy arrays of hashes."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

import gridledger
from gridledger.session import shared_dir
from gridledger.sources.tables import read_table

# A-Z in lower case, every other byte as it is.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need no installed copy."""
    context = spark.sparkContext
    if getattr(context, "_gridledger_shipped", False):
        return
    home = os.path.dirname(os.path.abspath(gridledger.__file__))
    if os.path.isdir(home):  # else it was imported from an archive, which came with the job
        archive = os.path.join(tempfile.mkdtemp(prefix="gridledger-code-"), "gridledger")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(home), os.path.basename(home)))
    context._gridledger_shipped = True


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table, without its other columns."""
    ship_package(spark)
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text of an Arrow column; a null counts as empty."""
    return [value or b"" for value in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def each_text(column: pa.Array) -> Iterator[bytes]:
    """The same as ``as_bytes``, but only some texts are held as Python objects at a time."""
    for start in range(0, len(column), 500):
        yield from as_bytes(column.slice(start, 500))


@arrow_udf(BinaryType())
def packed_text(texts: pa.Array) -> pa.Array:
    """Every text compressed, for a shuffle of whole texts; a null counts as empty."""
    return pa.array([pa.compress(text, "zstd", asbytes=True) for text in each_text(texts)], pa.binary())


def unpacked(data: bytes) -> bytes:
    """A text that ``packed_text`` compressed."""
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return stream.read()


def word_and_stop(chunk: bytes) -> tuple[bytes, ...]:
    """An ASCII word apart from the full stop or comma behind it; any other chunk as it is."""
    return (chunk[:-1], chunk[-1:]) if chunk[-1:] in (b".", b",") and chunk[:-1].isalpha() else (chunk,)


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on, which compresses small numbers well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def fold(key: str | object, folds: int):
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (null ids fall into fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


class WordHashes(dict):
    """64-bit hashes of words; the first ``limit`` words seen are remembered, later ones computed anew."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORDS = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items, by its start; empty where none fits."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for start in range(1, length):
        total *= MULTIPLIER
        total += hashes[start:start + count]
    return mix(total)


def settled(frame: DataFrame) -> DataFrame:
    """The frame's rows, kept in the shared checkpoint folder, so that a lost executor costs no earlier step.

    What was shuffled for them is deleted at once, not when the driver next collects its garbage.
    """
    shared_dir(frame.sparkSession)
    conf = frame.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()  # a new plan, since each keeps the setting it was made with
    finally:
        conf.set(CLEANUP, before)


def with_range(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Number contiguous ranges of ``key`` with about equally many rows, as many as there are shuffle partitions.

    Nulls fall into the first range.  Only the key column is read to find the limits.
    """
    ranges = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    limits = sorted(set(frame.select(F.col(key).cast("double").alias("key")).approxQuantile("key", shares, 0.1 / ranges) if shares else []))
    least = frame.withColumn(name, F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    split = Bucketizer(splits=[float("-inf"), *limits, float("inf")], inputCol=name, outputCol=f"{name}_range")
    return (split.transform(least) if limits else least.withColumn(f"{name}_range", F.lit(0))).withColumn(
        name, F.col(f"{name}_range").cast("int")).drop(f"{name}_range")
