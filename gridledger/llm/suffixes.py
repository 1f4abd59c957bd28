"""Removal of long strings that occur more than once, by a radix sort of suffixes to a limited depth.

Only the first ``WINDOW`` bytes of a suffix matter, so suffixes are ordered by a few digits that make
up those bytes, the most significant first, and leave as soon as no other shares their digits.  The
groups left after the last digit are exactly the repeated strings.

The first digit is a slice inside the string, chosen by its hash, so consecutive suffixes share it and
travel as one run.  Runs that are equal as a whole are settled at once; only runs that share the
slice but differ around it are sorted suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.passages import per_document, seed_places
from gridledger.llm.texts import MULTIPLIER, documents, each_text, mix, settled

WINDOW = 400
# Text hashed at once, which takes many times its size in memory, text whose runs are dealt at once, and text whose runs
# meet in one bucket, in bytes.
CHUNK_BYTES = 250_000
DEALT_BYTES = 16_000_000
BUCKET_BYTES = 16_000_000
# Suffixes take far more memory than runs, so they are sorted in so many times as many buckets.
SORT_BUCKETS = 8
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


class Slices:
    """Hashes of any slices of a byte string, each found in constant time."""

    def __init__(self, data: bytes):
        letters = LETTERS[np.frombuffer(data, np.uint8)]
        powers = np.full(len(letters) + 1, MULTIPLIER)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        letters *= powers[:-1]
        self.sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters, out=self.sums[1:])
        powers[0], powers[1:] = 1, INVERSE
        self.scale = np.multiply.accumulate(powers, out=powers)

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.scale[starts])


def pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """``doc_id``, offset and bytes of texts, in lists of bounded size; pieces of long texts overlap, so no window is cut."""
    some, size = [], 0
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), each_text(batch.column(1))):
            for start in range(0, max(0, len(text) - window + 1), CHUNK_BYTES):
                piece = text[start:start + CHUNK_BYTES + window - 1]
                if size + len(piece) > 2 * CHUNK_BYTES:
                    yield some
                    some, size = [], 0
                some.append((number, start, piece))
                size += len(piece)
    if some:
        yield some


def runs_of(some: list[tuple[int, int, bytes]], window: int) -> np.ndarray:
    """Runs of suffixes that share their first digit: hashes of the digit and of the run, ``doc_id``, start, length, place of the digit."""
    seed = window // 4
    slices = Slices(b"".join(piece for _, _, piece in some))
    sizes = np.array([len(piece) for _, _, piece in some])
    count = sizes.sum() - window + 1
    owner = np.repeat(np.arange(len(some)), sizes)
    place = seed_places(slices.at(np.arange(sizes.sum() - seed + 1), seed), window - seed + 1)
    inside = owner[:count] == owner[window - 1:]
    change = np.append(True, (place[1:] != place[:-1]) | (owner[1:count] != owner[:count - 1]) | (inside[1:] != inside[:-1]))
    starts = np.flatnonzero(change)
    lengths = np.diff(np.append(starts, count))
    starts, lengths = starts[inside[starts]], lengths[inside[starts]]
    seeds, whole = slices.at(place[starts], seed), slices.at(starts, lengths + window - 1)
    owners = owner[starts]
    ids = np.array([number for number, _, _ in some], np.int64)[owners]
    own_start = starts + (np.array([start for _, start, _ in some]) - np.cumsum(sizes) + sizes)[owners]
    return np.column_stack([seeds.view(np.int64), whole.view(np.int64), ids, own_start, lengths, place[starts] - starts])


def deal_runs(batches: Iterator[pa.RecordBatch], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """The runs of all texts, packed by the bucket of their first digit.

    Runs are much smaller than their text, so those of many chunks are packed together, and a bucket gets few rows.
    """
    found, size = [], 0
    for some in pieces(batches, window):
        found.append(runs_of(some, window))
        size += sum(len(piece) for _, _, piece in some)
        if size > DEALT_BYTES:
            yield from packed_runs(np.concatenate(found), buckets)
            found, size = [], 0
    if found:
        yield from packed_runs(np.concatenate(found), buckets)


def packed_runs(rows: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row of runs for each bucket that has any."""
    bucket = (rows[:, 0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for number in np.flatnonzero(np.diff(edges)):
        # Column by column, so that like values lie together and compress.
        table = np.ascontiguousarray(rows[order[edges[number]:edges[number + 1]]].T)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([number], pa.int32()), "runs": pa.array([table.tobytes()], pa.binary())})


def match_runs(table: pa.Table, window: int) -> pa.Table:
    """Settle runs that occur again as a whole; ask for the others that share a first digit.

    Rows hold spans of bytes to remove, or ``asked`` runs: start, number of suffixes, place of the digit.
    """
    rows = np.concatenate([np.frombuffer(row, np.int64).reshape(6, -1).T for row in table.column("runs").to_pylist()])
    seeds, whole, ids, starts, lengths, places = rows.T
    runs = whole.view(np.uint64) ^ mix(seeds.view(np.uint64))
    _, first, group, many = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
    again = many[group] > 1
    _, kind, classes = np.unique(seeds[first], return_inverse=True, return_counts=True)
    # One run stands for all that are equal to it.
    asked = first[classes[kind] > 1]
    spans = np.column_stack([starts[again], starts[again] + lengths[again] + window - 1])
    wanted = np.column_stack([starts[asked], lengths[asked], places[asked]])
    return pa.concat_tables([lists(ids[again], spans, "spans"), lists(ids[asked], wanted, "asked")])


def lists(ids: np.ndarray, rows: np.ndarray, name: str) -> pa.Table:
    """One row per id, with its numbers in the named column and nothing in the other."""
    order = np.argsort(ids, kind="stable")
    owners, first = np.unique(ids[order], return_index=True)
    offsets = pa.array(np.append(first, len(ids)) * rows.shape[1], pa.int32())
    column = pa.ListArray.from_arrays(offsets, pa.array(rows[order].ravel(), pa.int64()))
    empty = pa.nulls(len(owners), pa.list_(pa.int64()))
    return pa.table({"doc_id": pa.array(owners, pa.int64()), "spans": column if name == "spans" else empty,
                     "asked": column if name == "asked" else empty})


def deal_suffixes(batches: Iterator[pa.RecordBatch], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """The text around each asked run, dealt by its second digit.

    The second digit is the first one with the bytes before it or after it, whichever every suffix of
    the part contains, so a slice that very many documents share is spread over many buckets.
    """
    seed, side = window // 4, 3 * window // 8
    for batch in batches:
        for number, text, asked in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), batch.column(2)):
            found = {}
            for start, length, place in asked.values.to_numpy().reshape(-1, 3).tolist():
                middle, end = start + min(length, max(0, place - side + 1)), start + length
                for low, high, digit in ((start, middle, start + place - side), (middle, end, start + place)):
                    if low < high:
                        bucket = xxhash.xxh3_64_intdigest(text[digit:digit + seed + side]) % buckets
                        found.setdefault(bucket, []).append((low, text[low:high + window - 1]))
            for bucket, parts in found.items():
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "doc_id": pa.array([number], pa.int64()),
                    "starts": pa.array([[low for low, _ in parts]], pa.list_(pa.int64())),
                    "parts": pa.array([[part for _, part in parts]], pa.list_(pa.binary()))})


def sort_suffixes(table: pa.Table, window: int) -> pa.Table:
    """Order the suffixes of one bucket digit by digit and return the spans of those that stay together."""
    parts = [part for row in table.column("parts").to_pylist() for part in row]
    sizes = np.array([len(part) for part in parts])
    ids = np.repeat(table.column("doc_id").to_numpy(), [len(row) for row in table.column("parts")])
    starts = np.array([start for row in table.column("starts").to_pylist() for start in row])
    slices = Slices(b"".join(parts))
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = inner + np.repeat(np.cumsum(sizes) - sizes, counts)
    group = np.zeros(len(suffix), np.uint64)
    done = 0
    for depth in (window // 8, window // 2, window):
        digits = slices.at(suffix + done, depth - done)
        _, group, many = np.unique(mix(group) ^ digits, return_inverse=True, return_counts=True)
        stay = many[group] > 1
        suffix, owner, inner, group = suffix[stay], owner[stay], inner[stay], group[stay].astype(np.uint64)
        done = depth
    return pa.Table.from_batches([per_document(ids[owner], starts[owner] + inner, window)])


def repeated_strings(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``spans`` (byte starts and ends, in no order) covered by strings that occur elsewhere too."""
    known = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    runs = known.mapInArrow(lambda batches: deal_runs(batches, buckets, window), "bucket int, runs binary")
    matched = settled(runs.groupBy("bucket").applyInArrow(
        lambda table: match_runs(table, window), "doc_id long, spans array<long>, asked array<long>"))
    asked = matched.filter("asked IS NOT NULL").groupBy("doc_id").agg(F.flatten(F.collect_list("asked")).alias("asked"))
    dealt = known.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        lambda batches: deal_suffixes(batches, SORT_BUCKETS * buckets, window), "bucket int, doc_id long, starts array<long>, parts array<binary>")
    sorted_spans = dealt.groupBy("bucket").applyInArrow(lambda table: sort_suffixes(table, window), "doc_id long, spans array<int>")
    spans = matched.filter("spans IS NOT NULL").select("doc_id", F.col("spans").cast("array<int>")).union(sorted_spans)
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut(text: bytes, spans: list[int] | None) -> tuple[int, int, int, bytes]:
    """Byte count, bytes removed, number of separate removed stretches, and the bytes left."""
    kept, end, stretches = [], 0, 0
    for start, stop in sorted(zip(spans[::2], spans[1::2])) if spans else []:
        if start > end or not stretches:
            stretches += 1
            kept.append(text[end:start])
        end = max(end, stop)
    left = b"".join([*kept, text[end:]])
    return len(text), len(text) - len(left), stretches, left


def without_repeated_strings(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte goes if it lies in a string of ``window`` bytes that starts anywhere else too, in the same
    document or another.  A null text counts as empty; rows without a doc_id keep all bytes and count
    for no other row; doc_ids are expected to be unique.
    """

    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(column: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [cut(text, at.as_py()) for text, at in zip(each_text(column), spans)]
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))

    joined = texts.select("doc_id", "text").join(repeated_strings(texts, window), "doc_id", "left")
    return joined.select("doc_id", remove(F.col("text"), F.col("spans")).alias("result")).select("doc_id", "result.*")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document lie in long repeated strings, and a digest of the rest."""
    return without_repeated_strings(documents(spark, tables_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
