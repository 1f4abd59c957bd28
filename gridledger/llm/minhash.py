"""MinHash fingerprints of documents, and near-duplicates found with them.

A fingerprint keeps, for each of many universal hash functions, the smallest hash of the text's
five-word shingles.  The share of equal entries estimates the Jaccard similarity of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from gridledger.llm.components import connected
from gridledger.llm.texts import each_text, documents, packed_text, sequences, settled, unpacked, with_range

SHINGLE = 5
SIMILAR = 0.8
PERMUTATIONS = 128
BANDS = 32  # of four entries each: texts as alike as SIMILAR share one in all but a few of a hundred million cases
# Larger buckets are compared in pairs of parts of about this many documents.
PART = 2048
# Clusters of more text than this are compared by bucket.
CLUSTER_BYTES = 16_000_000
OPENING = 32
BLOCK = 64  # shingles whose smallest hashes are kept together
# How far the likeness of two fingerprints may fall below that of their texts.
SLACK = 0.25
SHIFT = np.uint64(32)
# One odd multiplier and one offset for each permutation.
FACTORS, OFFSETS = np.random.default_rng(7).integers(1, 1 << 63, (2, PERMUTATIONS), np.uint64) | np.uint64(1)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_sequences(words: np.ndarray, length: int = SHINGLE) -> np.ndarray:
    """The word sequences of a text as hashes, in order; a shorter text is one, an empty one none."""
    return sequences(words, min(length, len(words))) if len(words) else words


def shingles(text: bytes, length: int = SHINGLE) -> np.ndarray:
    """The distinct word sequences of a text as hashes."""
    return np.unique(word_sequences(hashed(text.lower().split()), length))


def lowest(found: np.ndarray) -> np.ndarray:
    """A row for each BLOCK of shingles: the smallest hash under every permutation."""
    rows = np.empty((-(-len(found) // BLOCK), PERMUTATIONS), np.uint64)
    space = np.empty((BLOCK, PERMUTATIONS), np.uint64)
    for k, row in enumerate(rows):
        some = found[k * BLOCK:(k + 1) * BLOCK, None] >> SHIFT
        hashes = np.multiply(some, FACTORS, out=space[:len(some)])
        hashes += OFFSETS
        np.minimum.reduce(hashes, axis=0, out=row)
    return (rows >> SHIFT).astype(np.uint32)


def smallest(*rows: np.ndarray) -> np.ndarray:
    """The smallest of all rows under every permutation; all ones where there is none."""
    return np.concatenate(rows).min(axis=0, initial=0xFFFFFFFF)


def signature(text: bytes) -> np.ndarray:
    """The smallest hash under every permutation; all ones for a text without words."""
    return smallest(lowest(word_sequences(hashed(text.lower().split()))))


class Shingled:
    """A text with its words and shingles in order, whose stretches have fingerprints without hashing them again."""

    def __init__(self, text: str):
        self.text = text
        self.words = hashed(text.encode().lower().split())
        self.found = word_sequences(self.words)
        self.blocks = lowest(self.found)
        self.print = smallest(self.blocks)

    def part(self, start: int, end: int) -> np.ndarray:
        """The smallest hashes of the shingles from ``start`` up to ``end``."""
        first, last = -(-start // BLOCK), end // BLOCK
        if first >= last:
            return smallest(lowest(self.found[start:end]))
        return smallest(self.blocks[first:last], lowest(self.found[start:first * BLOCK]), lowest(self.found[last * BLOCK:end]))


def edited_signature(own: Shingled, head: str, following: Shingled, tail: str) -> np.ndarray:
    """The signature of ``head`` and ``tail`` together, which the two texts begin with.

    Only the words at both ends of ``tail`` can differ from those of the two texts.
    """
    words = (head + tail).encode().lower().split()
    kept, added = max(0, len(head.encode().split()) - 1), len(tail.encode().split())
    start = max(kept, len(words) - added + 1)  # from here on the words are those of the following text
    if len(words) - 1 - start < SHINGLE:
        start = len(words)
    stop = max(start, len(words) - 1)
    shift = len(words) - added
    hashes = np.concatenate([own.words[:kept], hashed(words[kept:start]),
                             following.words[start - shift:stop - shift], hashed(words[stop:])])
    found = word_sequences(hashes)
    before = max(0, kept - SHINGLE + 1)
    after = max(start, stop - SHINGLE + 1)
    return smallest(own.part(0, before)[None], following.part(start - shift, after - shift)[None],
                    lowest(found[before:start]), lowest(found[after:]))


@arrow_udf(BinaryType())
def sketch(texts: pa.Array) -> pa.Array:
    """One byte of every entry of a text's fingerprint: equal entries stay equal."""
    return pa.array([signature(text).tobytes()[::4] for text in each_text(texts)], pa.binary())


def grouped(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest position that each of ``size`` ones is linked to, over any number of links.

    ``alike`` picks from later positions those linked to a position. It is never asked about two that
    are in one group already, so a large group of copies doesn't give all of its pairs.
    """
    roots = np.arange(size)
    for k in range(size - 1):
        others = k + 1 + np.flatnonzero(roots[k + 1:] != roots[k])
        like = alike(k, others) if len(others) else others
        if len(like):
            merged = np.append(roots[like], roots[k])
            roots[np.isin(roots, merged)] = merged.min()
    return roots


def likely_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that connect all documents of a bucket with at least that share of equal sketch entries; rows arrive sorted by bucket."""
    waiting: list[pa.RecordBatch] = []

    def links(rows: pa.Table) -> pa.RecordBatch:
        buckets, docs = (rows.column(name).to_numpy() for name in ("bucket", "doc_id"))
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(docs), PERMUTATIONS)
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        roots = np.arange(len(docs))
        for first, last in zip(starts, np.append(starts[1:], len(docs))):
            own = sketches[first:last]
            roots[first:last] = first + grouped(last - first, lambda k, others: others[
                np.count_nonzero(own[others] == own[k], axis=1) >= least * PERMUTATIONS])
        linked = np.flatnonzero(roots != np.arange(len(docs)))
        return pa.RecordBatch.from_pydict({"a": docs[linked], "b": docs[roots[linked]]})

    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column(0).to_numpy()
        whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
        if waiting and (whole or waiting[-1].column(0)[-1].as_py() != buckets[0]):
            yield links(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
            waiting = []
        elif whole:
            yield links(pa.Table.from_batches([batch.slice(0, whole)]))
        waiting.append(batch.slice(whole))
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def exact_links(rows: pa.Table, similar: float, bands: int) -> pa.Table:
    """Links that connect all texts of a group that share a band and at least that share of their shingles.

    Two texts without words count as equal.
    """
    docs, texts = rows.column("doc_id").to_numpy(), [unpacked(data) for data in rows.column("packed").to_pylist()]
    prints = np.array([signature(text) for text in texts]).astype(np.uint8)
    sets = [shingles(text) for text in texts]
    sizes = np.array([len(found) for found in sets])
    ends = np.cumsum(sizes)
    found = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(len(found) + 1, bool)

    def alike(k: int, others: np.ndarray) -> np.ndarray:
        equal = prints[others] == prints[k]
        near = np.count_nonzero(equal, axis=1) >= (similar - SLACK) * PERMUTATIONS
        others = others[near & equal.reshape(len(others), bands, -1).all(axis=2).any(axis=1)]
        if not len(others):
            return others
        own = found[ends[k] - sizes[k]:ends[k]]
        marked[own] = True
        if len(others) < len(docs) // 8:
            common = np.array([np.count_nonzero(marked[found[ends[j] - sizes[j]:ends[j]]]) for j in others])
        else:
            upto = np.append(0, np.cumsum(marked[found]))
            common = upto[ends[others]] - upto[ends[others] - sizes[others]]
        marked[own] = False
        total = sizes[k] + sizes[others] - common
        return others[(total == 0) | (common >= similar * total)]

    roots = grouped(len(docs), alike)
    linked = np.flatnonzero(roots != np.arange(len(docs)))
    return pa.table({"a": docs[linked], "b": docs[roots[linked]]})


def near_duplicates(texts: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document, the smallest id of its group of near-duplicates.

    Equal texts are represented by the smallest of their ids (rows without an id are left out).
    Representatives meet where a band of their sketches is equal; large buckets are split, and every
    pair of parts meets in a group of its own.  Sketches that are alike connect them to clusters.  The texts of
    a cluster are then brought together once and compared exactly; those of a very large cluster meet in their
    buckets instead.  Sketches far less alike than ``similar`` are not compared exactly: two
    texts that similar have such sketches less than once in a million times.
    """
    named = texts.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    prints = named.select("doc_id", digest, F.octet_length("text").alias("size"), sketch(F.col("text")).alias("sketch"))
    signed = settled(prints.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    width = PERMUTATIONS // BANDS
    bands = [F.xxhash64(F.lit(k), F.substring("sketch", k * width + 1, width)) for k in range(BANDS)]
    rows = signed.select("doc_id", F.explode(F.array(*bands)).alias("bucket"))
    met = rows.withColumn("count", F.count("*").over(Window.partitionBy("bucket"))).filter("count > 1")
    met = met.withColumn("parts", F.ceil(F.col("count") / PART)).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = settled(met.select("doc_id", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket")))
    members = met.join(signed.select("doc_id", "sketch"), "doc_id").select("bucket", "doc_id", "sketch")
    members = members.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    clusters = connected(members.mapInArrow(lambda batches: likely_links(batches, similar - SLACK), "a long, b long"))
    clusters = settled(clusters.withColumnRenamed("node", "doc_id"))
    sizes = clusters.join(signed.select("doc_id", "size"), "doc_id").groupBy("root").agg(
        ((F.count("*") > PART) | (F.sum("size") > CLUSTER_BYTES)).alias("large"))
    placed = clusters.join(sizes, "root")
    places = placed.filter("NOT large").select("doc_id", "large", F.col("root").alias("place")).union(
        placed.filter("large").join(met, "doc_id").select("doc_id", "large", "bucket")).distinct()
    # Only the representatives' texts are needed, but an id may have several texts.
    compared = named.select("doc_id", packed_text(F.col("text")).alias("packed")).join(places, "doc_id")
    bands = BANDS
    links = compared.groupBy("large", "place").applyInArrow(lambda rows: exact_links(rows, similar, bands), "a long, b long")
    roots = connected(links).withColumnRenamed("node", "doc_id")
    classes = signed.join(roots, "doc_id", "left").select("digest", F.coalesce("root", "doc_id").alias("component_id"))
    return named.select("doc_id", digest).join(classes, "digest").select("doc_id", "component_id")


def with_next_text(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``doc_id`` and packed ``text`` in contiguous ranges of ids, each range closed by the next one's first row.

    ``part`` numbers the ranges and ``closing`` marks the extra rows; the last range is closed by the
    very first row.  So whoever has one range, in order, knows the successor of each of its rows.
    Each row of ``groups``, the ``component_id`` of an id, is in the range of its document, without a text.
    ``opening``, how the text begins, orders rows that share an id.
    """
    content = packed_text(F.col("text")).alias("packed"), F.substring("text", 1, OPENING).alias("opening")
    none = F.lit(None).cast("long").alias("component_id")
    nothing = F.lit(None).cast("binary"), F.lit(None).cast("string")
    rows = texts.select("doc_id", *content, none).union(groups.select("doc_id", *nothing, "component_id"))
    ranged = with_range(rows, "doc_id", "part")
    # One row per range, so one task can order them.
    firsts = ranged.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
    order = Window.orderBy("part")
    everything = Window.partitionBy(F.lit(0))
    closed = firsts.select(F.coalesce(F.lag("part").over(order), F.max("part").over(everything)).alias("closes"),
                           F.col("first.doc_id").alias("head"))
    extra = texts.join(F.broadcast(closed), F.col("doc_id").eqNullSafe(F.col("head")))
    return ranged.withColumn("closing", F.lit(0)).union(extra.select("doc_id", *content, none, F.col("closes"), F.lit(1)))


def compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, of its edited text and of the next text, for rows in order; groups stand before their texts."""
    def row(number: int | None, own: Shingled, group: int | None, following: Shingled) -> dict:
        half = len(own.text) // 2
        head, tail = own.text[:len(own.text) - half], following.text[:half]
        changed = edited_signature(own, head, following, tail)
        return {"doc_id": number, "n_chars": len(own.text), "edited_sha256": hashlib.sha256((head + tail).encode()).hexdigest(),
                "fingerprint": own.print.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
                "near_edited": float((own.print == changed).mean()), "near_next": float((own.print == following.print).mean()),
                "component_id": group}

    previous, part, group = None, None, (None, None)
    for batch in batches:
        found = []
        for number, text, component, now, closing in zip(*(batch.column(k) for k in range(5))):
            number, component = number.as_py(), component.as_py()
            if component is not None:
                group = number, component
                continue
            if now.as_py() != part:
                previous, part = None, now.as_py()
            elif previous is None:
                continue  # the range is closed already
            own = Shingled(unpacked(text.as_py()).decode())
            if previous is not None:
                found.append(row(*previous, own))
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, COMPARED)
                    found = []
            previous = None if closing.as_py() else (number, own, group[1] if group[0] == number else None)
        yield pa.RecordBatch.from_pylist(found, COMPARED)


COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                      ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                      ("near_edited", pa.float64()), ("near_next", pa.float64()), ("component_id", pa.int64())])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document beside a half-replaced copy of it and the next document, and find its near-duplicates.

    The likeness to the edited text shows how fingerprints follow an edit, that to the next document
    how far apart unrelated texts are.  ``component_id`` is the smallest id of the document's group of
    near-duplicates, null for rows without an id.
    """
    texts = documents(spark, tables_dir)
    groups = settled(near_duplicates(texts).groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_next_text(texts, groups).repartitionById(ranges, F.col("part"))
    ordered = dealt.sortWithinPartitions("part", "closing", "doc_id", F.col("component_id").asc_nulls_last(), "opening", "packed")
    return ordered.select("doc_id", "packed", "component_id", "part", "closing").mapInArrow(compare_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                             "edited_fingerprint string, near_edited double, near_next double, component_id long")
