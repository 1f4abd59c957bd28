"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints at most ``radius`` bits apart agree in at least two of ``radius + 2`` blocks of bits, so
candidates meet in buckets of equal block pairs.  Within buckets the fingerprints are stored as bit
planes: one machine word holds the same bit of 64 fingerprints, and 64 distances are counted at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.components import connected, local_components
from gridledger.llm.texts import as_bytes, documents, settled

SHINGLE = 3
RADIUS = 3
# Larger buckets are compared in pairs of parts of about this many fingerprints.
PART = 2048
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, length: int = SHINGLE) -> int:
    """The bits set in over half of the shingles' hashes; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[start:] for start in range(length)))) if len(words) >= length else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start:start + (1 << 14)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(length: int = SHINGLE) -> object:
    """A function from a text column to its SimHash as a (signed) long; null counts as empty."""

    @arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(text, length) for text in as_bytes(texts)], np.uint64).view(np.int64))

    return compute


def close_pairs(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions within one bucket at most ``radius`` bits apart; ``starts`` are the buckets' first positions."""
    size, words = len(prints), -(-len(prints) // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:size] = prints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    ends = np.repeat(np.append(starts[1:], size), np.diff(np.append(starts, size)))
    # Every fingerprint meets the words from its own up to the last one of its bucket.
    own = np.arange(size)
    spans = (ends - 1) // 64 - own // 64 + 1
    query = np.repeat(own, spans)
    word = np.arange(len(query)) - np.repeat(np.cumsum(spans) - spans, spans) + query // 64
    width = max(1, radius.bit_length())
    offset = (1 << width) - 1 - radius  # counters start here, so passing the radius overflows them
    counters = [np.full(len(query), FULL if offset >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(len(query), np.uint64)
    for bit in range(64):
        carry = planes[bit][word] ^ (bits[query, bit].astype(np.uint64) * FULL)
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:  # words whose 64 distances all exceed the radius are abandoned
            alive = over != FULL
            query, word, over = query[alive], word[alive], over[alive]
            counters = [counter[alive] for counter in counters]
    at, place = np.nonzero(np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64))
    left, right = query[at], word[at] * 64 + place
    valid = (right > left) & (right < ends[left])
    return left[valid], right[valid]


def link_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what is close within each bucket; rows arrive sorted by bucket."""
    waiting: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        prints = rows[:, 1].copy()
        roots = local_components(len(rows), *close_pairs(prints.view(np.uint64), starts, radius))
        linked = np.flatnonzero(roots != np.arange(len(rows)))
        return pa.RecordBatch.from_pydict({"a": prints[linked], "b": prints[roots[linked]]})

    for batch in batches:
        rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        if not len(rows):
            continue
        whole = int(np.searchsorted(rows[:, 0], rows[-1, 0]))  # the last bucket may go on
        if whole:
            yield links(np.concatenate([*waiting, rows[:whole]]))
            waiting = []
        waiting.append(rows[whole:])
    if waiting:
        yield links(np.concatenate(waiting))


def near_duplicates(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``print`` and its ``root`` for all linked fingerprints of a column ``print`` (long).

    Equal fingerprints count once.  A bucket with many different ones is split into parts, and every
    pair of parts is compared in a group of its own, so no task meets an unbounded bucket.
    """
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair) for pair in combinations(range(radius + 2), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)])
    rows = prints.select("print").distinct().select("print", F.explode(keys).alias("bucket"))
    sizes = rows.groupBy("bucket").count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / PART))
    met = rows.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket")
    sorted_rows = met.select(group, "print").repartition("bucket").sortWithinPartitions("bucket")
    links = sorted_rows.mapInArrow(lambda batches: link_buckets(batches, radius), "a long, b long")
    return connected(links).select(F.col("node").alias("print"), "root")


def similar_groups(texts: DataFrame, length: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest doc_id reachable over close fingerprints.

    Null and empty texts have fingerprint zero and are linked like any other.  Rows without a doc_id
    take part; the component of a group without any doc_id is null.
    """
    prints = settled(texts.select("doc_id", fingerprint(length)(F.col("text")).alias("print")))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = classes.join(near_duplicates(prints, radius), "print", "left").withColumn("root", F.coalesce("root", "print"))
    roots = settled(roots)
    firsts = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(roots.join(firsts, "root").select("print", "component_id"), "print")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near-duplicates."""
    return similar_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
