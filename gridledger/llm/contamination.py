"""Benchmark decontamination: documents that hold passages of benchmark items.

An item's windows of ten consecutive words are looked for exactly.  A document can only hold a window
if it holds the window's rarest word, so only that word is joined; its place then fixes where the
window would start, which must lie inside the document, and the remaining words are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from gridledger.llm.texts import LOWER, as_bytes, documents
from gridledger.sources.tables import read_table

WINDOW = 10
# Items are looked up in slices of about this many bytes of text, so that what is broadcast is bounded.
SLICE_BYTES = 4_000_000
# ASCII signs other than letters and digits separate words; capitals become small.
SEPARATED = bytes(LOWER[byte] if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(SEPARATED).split()


class Passages:
    """The distinct windows of some items, found by their rarest word."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[start:start + window]), set()).add(name)
        self.owners = list(owners.values())
        self.lengths = np.array([len(words) for words in owners], np.int64)
        self.windows = np.full((len(owners), window), -2, np.int64)
        for row, words in enumerate(owners):
            self.windows[row, :len(words)] = words
        self.order_by(np.zeros(len(self.vocabulary), np.int64))

    def order_by(self, counts: np.ndarray) -> None:
        """Choose every window's rarest word by the words' counts in the corpus."""
        known = np.where(self.windows >= 0, np.append(counts, 0)[self.windows], np.iinfo(np.int64).max)
        place = known.argmin(axis=1) if len(known) else np.empty(0, np.int64)
        word = self.windows[np.arange(len(place)), place]
        self.postings = np.argsort(word, kind="stable")
        self.places = place
        self.first = np.searchsorted(word[self.postings], np.arange(len(self.vocabulary) + 1))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; -1 for words that no item has."""
        known = self.vocabulary
        return np.fromiter((known.get(word, -1) for word in words), np.int64, len(words))

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur among a document's words, and where each starts."""
        at = np.flatnonzero(numbers >= 0)
        begin, end = self.first[numbers[at]], self.first[numbers[at] + 1]
        many = end - begin
        rows = self.postings[np.arange(many.sum()) + np.repeat(begin - np.cumsum(many) + many, many)]
        starts = np.repeat(at, many) - self.places[rows]
        inside = (starts >= 0) & (starts + self.lengths[rows] <= len(numbers))
        rows, starts = rows[inside], starts[inside]
        for place in range(self.windows.shape[1]):
            expected = self.windows[rows, place]
            same = (expected == -2) | (numbers[np.minimum(starts + place, len(numbers) - 1)] == expected)
            rows, starts = rows[same], starts[same]
        return rows, starts


def count_words(texts: DataFrame, passages: Passages) -> np.ndarray:
    """How often each word of the passages occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(passages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known.vocabulary) + 1, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts += np.bincount(known.numbers(words_of(text)) + 1, minlength=len(counts))
        seen = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_pydict({"word": seen, "n": counts[1:][seen]})

    total = np.zeros(len(passages.vocabulary), np.int64)
    for row in texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row.word] = row.n
    return total


def passage_search(spark: SparkSession, passages: Passages) -> object:
    """A function from a text column to its word count, the spans of words hit (start, end) and the items they belong to."""
    shared = spark.sparkContext.broadcast(passages)

    @arrow_udf("n_words long, starts array<long>, ends array<long>, items array<string>")
    def search(column: pa.Array) -> pa.Array:
        known, found = shared.value, []
        for text in as_bytes(column):
            words = words_of(text)
            rows, starts = known.find(known.numbers(words))
            spans = np.unique(np.column_stack([starts, starts + known.lengths[rows]]), axis=0)
            items = sorted(set().union(*(known.owners[row] for row in np.unique(rows))))
            found.append({"n_words": len(words), "starts": spans[:, 0].tolist(), "ends": spans[:, 1].tolist(), "items": items})
        return pa.array(found, SEARCHED)

    return search


SEARCHED = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                      ("items", pa.list_(pa.string()))])


def item_slices(items: DataFrame) -> Iterator[Passages]:
    """The items' windows, in slices of bounded size; items with a null text have none."""
    known = items.filter("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // SLICE_BYTES + 1
    for k in range(slices):
        rows = known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).collect()
        yield Passages([(row.item, row.text.encode()) for row in rows])


def benchmark_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` for every document (columns ``doc_id``, ``text``) against items (``item_id``, ``text``).

    A null or empty text has no words and no hits.  Every row is searched for all slices of the items, so
    rows without a doc_id, or with a repeated one, keep their own results.
    """
    parts = []
    for passages in item_slices(items):
        passages.order_by(count_words(texts, passages))
        parts.append(passage_search(texts.sparkSession, passages)(F.col("text")).alias(f"found_{len(parts)}"))
    found = texts.select("doc_id", *parts)
    starts, ends, names = (F.concat(*(f"found_{k}.{name}" for k in range(len(parts)))) for name in ("starts", "ends", "items"))
    return found.select("doc_id", F.struct(
        F.col("found_0.n_words").alias("n_words"), starts.alias("starts"), ends.alias("ends"),
        F.array_sort(F.array_distinct(names)).alias("items")).alias("found"))


def without_passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``texts``, with all their columns, that hold no passage of any item."""
    clean = texts
    for passages in item_slices(items):
        passages.order_by(count_words(texts, passages))
        clean = clean.filter(F.size(passage_search(texts.sparkSession, passages)(F.col("text"))["starts"]) == 0)
    return clean


@arrow_udf(LongType())
def covered(starts: pa.Array, ends: pa.Array) -> pa.Array:
    """The number of words inside any span."""
    sizes = []
    for first, last in zip(starts.to_pylist(), ends.to_pylist()):
        seen, size = 0, 0
        for start, end in sorted(zip(first, last)):
            size += max(0, end - max(start, seen))
            seen = max(seen, end)
        sizes.append(size)
    return pa.array(sizes, pa.int64())


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    found = benchmark_hits(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    hits = found.withColumn("n_hit", covered(F.col("found.starts"), F.col("found.ends")))
    return hits.select(
        "doc_id", F.col("found.n_words").alias("n_words"), "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
