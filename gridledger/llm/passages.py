"""Removal of passages that an earlier document has already, found by seeds.

Every run of thirteen words has one seed in it, a short word sequence chosen by its hash, so equal runs
have equal seeds wherever they stand.  All runs are dealt to buckets by their seeds and compared there by
hash; equal runs that follow each other make up the longest common passage.  Only words of such passages
are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.texts import WORDS, as_bytes, documents, mix, sequences

WINDOW = 13
SEED = 4
# Texts read at once in a task, texts whose windows are dealt at once, and text whose windows meet in one bucket, in bytes.
CHUNK_BYTES = 12_000_000
DEALT_BYTES = 5_000_000
BUCKET_BYTES = 8_000_000
HIGH = np.uint64(0xFFFFFFFF00000000)


def chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of ``doc_id``, ``text`` batches in ascending order of ids, about ``limit`` bytes at a time."""
    rows, size = [], 0

    def ordered() -> tuple[np.ndarray, list[bytes]]:
        rows.sort(key=lambda row: row[0])
        return np.array([number for number, _ in rows], np.int64), [text for _, text in rows]

    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            rows.append((number, text))
            size += len(text)
            if size > limit:
                yield ordered()
                rows, size = [], 0
    if rows:
        yield ordered()


def seed_places(seeds: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive seeds, the place of the one with the smallest hash, the leftmost of equals."""
    count = len(seeds) - width + 1
    keys = np.full(-(-len(seeds) // width) * width, ~np.uint64(0))
    keys[:len(seeds)] = (seeds & HIGH) | np.arange(len(seeds), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(onward[:count], upto[width - 1:width - 1 + count]) & ~HIGH).astype(np.int64)


def per_document(docs: np.ndarray, places: np.ndarray, length: int) -> pa.RecordBatch:
    """Rows of ``doc_id`` and ``spans``: starts and ends of the words covered by windows at the given places."""
    if not len(docs):
        return pa.RecordBatch.from_pydict({"doc_id": pa.array([], pa.int64()), "spans": pa.array([], pa.list_(pa.int32()))})
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    opens = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + length))
    closes = np.append(opens[1:], True)
    spans = np.column_stack([places[opens], places[closes] + length]).astype(np.int32)
    owners, first = np.unique(docs[opens], return_index=True)
    offsets = np.append(first, len(spans)).astype(np.int32) * 2
    return pa.RecordBatch.from_pydict({"doc_id": owners, "spans": pa.ListArray.from_arrays(offsets, spans.ravel())})


def deal_windows(batches: Iterator[pa.RecordBatch], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """The windows of all texts, packed by the bucket of their seed.

    A window that a smaller doc_id of the same chunk has is settled here (``settled`` rows), so however
    often a passage occurs, a bucket meets it once per chunk.
    """
    seed = min(SEED, window)
    for turn, (ids, texts) in enumerate(chunks(batches, DEALT_BYTES)):
        words = [text.split() for text in texts]
        sizes = np.array([len(found) for found in words])
        hashes = WORDS.of(list(chain.from_iterable(words)))
        del words
        if len(hashes) < window:
            continue
        owner = np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        runs, seeds = sequences(hashes, window), sequences(hashes, seed)
        bucket = (seeds[seed_places(seeds, window - seed + 1)] % np.uint64(buckets)).astype(np.int32)
        inside = np.flatnonzero(owner[:len(runs)] == owner[window - 1:])
        runs, bucket, owner, place = runs[inside], bucket[inside], owner[inside], place[inside]
        _, first, group = np.unique(runs, return_index=True, return_inverse=True)
        known = ids[owner[first[group]]] < ids[owner]
        yield packed(turn % buckets, True, runs[:0], ids[owner[known]], place[known])
        left = np.flatnonzero(~known)
        left = left[np.argsort(bucket[left], kind="stable")]
        edges = np.searchsorted(bucket[left], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(edges)):
            some = left[edges[number]:edges[number + 1]]
            yield packed(int(number), False, runs[some], ids[owner[some]], place[some])


def packed(bucket: int, settled: bool, runs: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row of arrays; ids and places are kept as steps, which compress well, and hashes as seven bytes."""
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.empty(0, np.int64)
    columns = {"hashes": np.ascontiguousarray(runs.view(np.uint8).reshape(-1, 8)[:, :7]), "docs": np.diff(docs[starts], prepend=0),
               "counts": np.diff(np.append(starts, len(docs))).astype(np.int32), "places": np.diff(places, prepend=0).astype(np.int32)}
    return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "settled": [settled]} | {
        name: pa.array([values.tobytes()], pa.binary()) for name, values in columns.items()})


PACKED = "bucket int, settled boolean, hashes binary, docs binary, counts binary, places binary"


def match_windows(table: pa.Table, window: int, parts: int) -> pa.Table:
    """The spans of one bucket's windows that a document with a smaller id has too, in a row for each part of the documents."""
    hashes, docs, places, done = [], [], [], []
    for row in table.to_pylist():
        ids = np.repeat(np.cumsum(np.frombuffer(row["docs"], np.int64)), np.frombuffer(row["counts"], np.int32))
        at = np.cumsum(np.frombuffer(row["places"], np.int32), dtype=np.int64)
        if row["settled"]:
            done.append(per_document(ids, at, window))
            continue
        wide = np.zeros((len(ids), 8), np.uint8)
        wide[:, :7] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, 7)
        hashes.append(wide.view(np.uint64).ravel())
        docs.append(ids)
        places.append(at)
    if hashes:
        ids, at = np.concatenate(docs), np.concatenate(places)
        _, group = np.unique(np.concatenate(hashes), return_inverse=True)
        smallest = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, ids)
        later = smallest[group] < ids
        done.append(per_document(ids[later], at[later], window))
    found = pa.Table.from_batches(done)
    part = (mix(found.column("doc_id").to_numpy().view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    numbers, first = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(first, len(part)), pa.int32())
    docs, spans = (pa.concat_arrays(found.column(name).chunks).take(pa.array(order)) for name in ("doc_id", "spans"))
    return pa.table({"part": numbers, "docs": pa.ListArray.from_arrays(offsets, docs), "spans": pa.ListArray.from_arrays(offsets, spans)})


def gather_spans(table: pa.Table) -> pa.Table:
    """One row per document of a part, with its spans from all buckets."""
    docs, spans = (pa.concat_arrays([chunk.flatten() for chunk in table.column(name).chunks]) for name in ("docs", "spans"))
    order = np.argsort(docs.to_numpy(), kind="stable")
    spans = spans.take(pa.array(order))
    ends = np.append(0, np.cumsum(pc.list_value_length(spans).to_numpy(zero_copy_only=False)))
    owners, first = np.unique(docs.to_numpy()[order], return_index=True)
    offsets = pa.array(ends[np.append(first, len(docs))], pa.int32())
    return pa.table({"doc_id": owners, "spans": pa.ListArray.from_arrays(offsets, spans.flatten())})


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``spans`` (word starts and ends, in no order) of passages that an earlier document has."""
    known = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    dealt = known.mapInArrow(lambda batches: deal_windows(batches, buckets, window), PACKED)
    spans = dealt.groupBy("bucket").applyInArrow(
        lambda table: match_windows(table, window, buckets), "part int, docs array<long>, spans array<array<int>>")
    return spans.groupBy("part").applyInArrow(gather_spans, "doc_id long, spans array<int>")


def keep_words(text: bytes, spans: list[int] | None) -> tuple[int, int, bytes]:
    """The word count, the number of words inside spans, and the other words joined by one space."""
    words = text.split()
    if not spans:
        return len(words), 0, b" ".join(words)
    kept, end = [], 0
    for start, stop in sorted(zip(spans[::2], spans[1::2])):
        kept += words[end:start]
        end = max(end, stop)
    kept += words[end:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def without_repeats(texts: DataFrame, window: int = WINDOW, result: str = "passage_result") -> DataFrame:
    """All rows and columns of ``texts`` with a column ``result``: ``n_words``, ``n_removed`` and the ``kept`` text.

    Words are separated by ASCII white space.  A word goes if it lies in ``window`` consecutive words that
    also stand in a document with a smaller doc_id.  A null text has no words; rows without a doc_id
    keep all of theirs and count for no other row; rows that share a doc_id are taken for the same text.
    A column of ``texts`` that has the name of the result is replaced; other names never clash.
    """

    @arrow_udf("n_words long, n_removed long, kept string")
    def remove(column: pa.Array, spans: pa.Array) -> pa.Array:
        found = [keep_words(text, at.as_py()) for text, at in zip(as_bytes(column), spans)]
        return pa.StructArray.from_arrays(
            [pa.array([row[0] for row in found], pa.int64()), pa.array([row[1] for row in found], pa.int64()),
             pa.array([row[2].decode() for row in found], pa.string())], names=["n_words", "n_removed", "kept"])

    # The row travels as one column, so none of its names meets those of the spans.
    spans = repeated_spans(texts, window).select(F.col("doc_id").alias("passage_doc"), "spans")
    joined = texts.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("passage_doc"), "left")
    changed = remove(F.col("row.text"), F.col("spans")).alias(result)
    return joined.select(*[F.col("row")[name].alias(name) for name in texts.columns if name != result], changed)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier documents, and a digest of the rest."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "passage_result.n_words", "passage_result.n_removed", F.sha2("passage_result.kept", 256).alias("kept_sha256"))
