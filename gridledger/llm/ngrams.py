"""A Katz backoff language model over word pairs, trained on and applied to a whole corpus.

Every word has its own counts.  Pairs of neighbours have Good-Turing discounted probabilities, and the
mass taken from them goes to unseen pairs by the words' own probabilities, so every distribution sums
to one over all known words and one unseen word.

Every token is an event: it and the word before it.  Frequent words are written as small numbers, whose
totals fit into an array; all others are 64-bit codes made of their hashes.  Events are dealt by their pair, or
by the rarer word in it, so all that follows a rare word meets in one place, and so does its total.
Only sums per document leave it.  What is missing there, the totals of rare words after other rare
ones, is joined for the few events that need it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.passages import chunks
from gridledger.llm.texts import WORDS, documents, fold, from_planes, mix, planes, settled
from gridledger.session import new_run_dir

FREQUENT = 65_000
DISCOUNTED = 5
BUCKET_BYTES = 16_000_000
CHUNK_BYTES = 5_000_000
RARE = np.uint64(1 << 63)  # set in the codes of all words that are not frequent
SHIFT = np.uint64(20)
UNIT = 2.0 ** -28  # log probabilities are added up in whole units, which pack better than floating point
SUMS = {"n_tokens": 1.0, "n_known": 1.0, "base_score": -UNIT, "score": -UNIT}  # what is added up per document, and its unit
EVENTS = "bucket int, docs binary, codes binary, histories binary, words binary, times binary, owners binary"
PAIRS = ("histories", "words", "counts")
UNSEEN = ("unseen_histories", "unseen_words", "unseen_docs")
TABLE = ", ".join(["bucket int", *(f"{name} array<long>" for name in PAIRS + UNSEEN)])


def frequent_words(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of about ``size`` very frequent words, from the most frequent ones of every chunk.

    They only get short codes; which words are among them changes no count and no score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in chunks(batches):
            words, counts = np.unique(WORDS.of(list(chain.from_iterable(text.lower().split() for text in found))), return_counts=True)
            top = np.argsort(-counts, kind="stable")[:size]
            yield pa.RecordBatch.from_pydict({"word": words[top].view(np.int64), "n": counts[top]})

    counted = texts.select("doc_id", "text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(size).select("word").toPandas()
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def squeezed(values: np.ndarray) -> bytes:
    """The numbers in few bytes, since they are both shuffled and kept."""
    return pa.compress(planes(values), "zstd", asbytes=True)


def from_squeezed(data: bytes, kind: type) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return from_planes(stream.read(), kind)


def new_pairs(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where another pair begins among sorted ones."""
    return np.append(True, (histories[1:] != histories[:-1]) | (words[1:] != words[:-1]))


def deal_events(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The events of all texts (ids are doubled, odd for training texts), packed by bucket in the order of their pairs.

    A row lists its words' codes once, and its pairs by their places in that list: a rare word is in at least two pairs.
    """
    size = len(frequent)
    for ids, texts in chunks(batches, CHUNK_BYTES):
        found = [text.lower().split() for text in texts]
        sizes = np.array([len(words) + 1 for words in found])
        words = np.zeros(sizes.sum(), np.uint64)
        ends = np.cumsum(sizes) - 1
        inner = np.ones(len(words), bool)
        inner[ends] = False
        words[inner] = WORDS.of(list(chain.from_iterable(found)))
        del found
        if size:
            place = np.searchsorted(frequent, words)
            words = np.where(frequent[np.minimum(place, size - 1)] == words, place.astype(np.uint64), words | RARE)
        else:
            words |= RARE
        words[ends] = size  # the end of a text, which is also what stands before the next one
        before = np.concatenate([np.array([size], np.uint64), words[:-1]])
        owners = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        met = np.where(before >= RARE, before, np.where(words >= RARE, words, before << SHIFT | words))
        bucket = (mix(met) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((words, before, bucket))
        edges = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
        for number in np.flatnonzero(np.diff(edges)):
            some = order[edges[number]:edges[number + 1]]
            first = np.flatnonzero(new_pairs(before[some], words[some]))
            present, owned = np.unique(owners[some], return_inverse=True)
            codes, places = np.unique(np.concatenate([before[some[first]], words[some[first]]]), return_inverse=True)
            histories, followers = np.split(places.astype(np.int32), 2)
            columns = {"docs": np.diff(ids[present], prepend=0), "codes": np.diff(codes, prepend=np.uint64(0)),
                       "histories": np.diff(histories, prepend=np.int32(0)), "words": followers,
                       "times": np.diff(np.append(first, len(some))).astype(np.int32), "owners": owned.astype(np.int32)}
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([number], pa.int32())} | {
                name: pa.array([squeezed(values)], pa.binary()) for name, values in columns.items()})


@dataclass
class Events:
    """One bucket's distinct pairs in order, and the pair and document of each event."""

    bucket: int
    histories: np.ndarray
    words: np.ndarray
    counts: np.ndarray  # in training texts
    pair: np.ndarray
    docs: np.ndarray


def events(batches: Iterator[pa.RecordBatch]) -> Events | None:
    histories, words, times, docs, number = [], [], [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            number = row["bucket"]
            codes = np.cumsum(from_squeezed(row["codes"], np.uint64), dtype=np.uint64)
            histories.append(codes[np.cumsum(from_squeezed(row["histories"], np.int32))])
            words.append(codes[from_squeezed(row["words"], np.int32)])
            times.append(from_squeezed(row["times"], np.int32))
            docs.append(np.cumsum(from_squeezed(row["docs"], np.int64))[from_squeezed(row["owners"], np.int32)])
    if not docs:
        return None
    histories, words, docs = np.concatenate(histories), np.concatenate(words), np.concatenate(docs)
    order = np.lexsort((words, histories))
    histories, words = histories[order], words[order]
    new = new_pairs(histories, words)
    pair = np.empty(len(order), np.int32)
    pair[order] = np.cumsum(new) - 1
    pair = np.repeat(pair, np.concatenate(times))
    return Events(number, histories[new], words[new], np.bincount(pair, weights=docs & 1).astype(np.int64), pair, docs)


def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket: its pairs seen in training, and its events where an unseen word follows a rare one."""
    found = events(batches)
    if found:
        seen = found.counts > 0
        unseen = np.flatnonzero((~seen & (found.histories >= RARE))[found.pair])
        pair = found.pair[unseen]
        columns = [found.histories[seen], found.words[seen], found.counts[seen],
                   found.histories[pair], found.words[pair], found.docs[unseen] >> 1]
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([found.bucket], pa.int32())} | {
            name: pa.array([values.view(np.int64)], pa.list_(pa.int64())) for name, values in zip(PAIRS + UNSEEN, columns)})


class RareTotals:
    """How often each rare word of a bucket occurs in training, which is how often something follows it."""

    def __init__(self, histories: np.ndarray, counts: np.ndarray):
        self.rare = histories >= RARE
        self.words, self.place = np.unique(histories[self.rare], return_inverse=True)
        self.totals = self.summed(counts).astype(np.int64)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """The sum over all pairs of each rare history."""
        return np.bincount(self.place, values[self.rare], minlength=len(self.words))

    def of(self, words: np.ndarray) -> np.ndarray:
        """Totals of some words; zero for those without any here."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.totals[place], 0)


@dataclass
class Backoff:
    """What all buckets share; the arrays are as long as the list of frequent words, and one for the end."""

    totals: np.ndarray  # counts of the words
    types: int
    tokens: int
    discounts: np.ndarray  # factor for a pair's count, by count; the last one holds for all larger ones
    weights: np.ndarray  # factor for the word's own probability after each history
    spare: np.ndarray  # one where no pair of a history is discounted: a count kept for unseen words

    def own(self, counts: object) -> object:
        """The own probability of words with these counts (an array or a column)."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """What is left of the counts of pairs."""
        return self.discounts[np.minimum(counts, len(self.discounts) - 1)] * counts

    def total(self, words: np.ndarray, rare: RareTotals) -> np.ndarray:
        """The counts of words, where the rare ones belong to this bucket."""
        known = words < RARE
        return np.where(known, self.totals[np.where(known, words, 0).astype(np.int64)], rare.of(words))


def left_over(totals: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of each history that goes to unseen words, and the count added to the history for it."""
    left = 1 - kept / np.maximum(1, totals)
    spare = (left < 1e-9).astype(np.int64)
    return np.where(spare > 0, 1 / (totals + 1), left), spare


def good_turing(of_counts: np.ndarray) -> np.ndarray:
    """Katz's factors for counts up to DISCOUNTED from the numbers of pairs seen once, twice, ...

    Where the numbers are too few or too uneven for a factor between 0 and 1, half a count is taken off.
    """
    factors = np.ones(DISCOUNTED + 2)
    excess = (DISCOUNTED + 1) * of_counts[DISCOUNTED + 1] / max(1, of_counts[1])
    for count in range(1, DISCOUNTED + 1):
        ratio = (count + 1) * of_counts[count + 1] / (count * max(1, of_counts[count]))
        factor = (ratio - excess) / (1 - excess) if excess < 1 else 0
        factors[count] = factor if 0 < factor < 1 else (count - 0.5) / count
    return factors


def fit_backoff(table: DataFrame, size: int) -> Backoff:
    """Discounts and backoff weights from the stored counts; what reaches the driver is as long as the list of frequent words."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histories, _, counts in arrays(batches, PAIRS):
            known, rare = histories < RARE, RareTotals(histories, counts)
            small = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
            yield sums({0: np.bincount(histories[known].astype(np.int64), counts[known]), 1: small,
                        2: np.array([len(rare.words), rare.totals.sum()])})

    def summed(run: object) -> dict[int, np.ndarray]:
        found = {kind: np.zeros(max(size, DISCOUNTED + 3)) for kind in range(3)}
        rows = table.mapInArrow(run, "kind int, place int, total double").groupBy("kind", "place").agg(F.sum("total").alias("total"))
        for row in rows.toPandas().itertuples():
            found[row.kind][row.place] = row.total
        return found

    first = summed(totals)
    known = first[0][:size].astype(np.int64)
    types, tokens = int((known > 0).sum() + first[2][0]), int(known.sum() + first[2][1])
    model = Backoff(known, types, tokens, good_turing(first[1]), np.ones(size), np.zeros(size, np.int64))

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histories, words, counts in arrays(batches, PAIRS):
            known, rare = histories < RARE, RareTotals(histories, counts)
            places = histories[known].astype(np.int64)
            yield sums({0: np.bincount(places, model.kept(counts[known])),
                        1: np.bincount(places, model.own(model.total(words[known], rare)))})

    second = summed(masses)
    left, model.spare = left_over(known, second[0][:size])
    model.weights = np.where(known > 0, left / (1 - np.where(known > 0, second[1][:size], 0)), 1.0)
    return model


def arrays(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[list[np.ndarray]]:
    """The named columns of each stored row; words are codes, the others numbers."""
    for batch in batches:
        for k in range(batch.num_rows):
            found = [batch.column(name)[k].values.to_numpy() for name in names]
            yield [values.view(np.uint64) if name.endswith(("histories", "words")) else values for name, values in zip(names, found)]


def sums(found: dict[int, np.ndarray]) -> pa.RecordBatch:
    places = {kind: np.flatnonzero(values) for kind, values in found.items()}
    return pa.RecordBatch.from_pydict({
        "kind": pa.array(np.repeat(list(places), [len(at) for at in places.values()]), pa.int32()),
        "place": pa.array(np.concatenate(list(places.values())), pa.int32()),
        "total": pa.array(np.concatenate([found[kind][at] for kind, at in places.items()]), pa.float64())})


def pack(rows: np.ndarray) -> bytes:
    """The columns of a table of integers one after another, the first one as steps."""
    return squeezed(np.concatenate([np.diff(rows[:, 0], prepend=0), rows[:, 1:].T.ravel()]))


def unpack(data: bytes, columns: int) -> np.ndarray:
    """What ``pack`` packed, with a row for each column."""
    found = from_squeezed(data, np.int64).reshape(columns, -1)
    found[0] = np.cumsum(found[0])
    return found


def score_events(batches: Iterator[pa.RecordBatch], model: Backoff, parts: int) -> Iterator[pa.RecordBatch]:
    """Sums per document of one bucket's events: tokens, known tokens, and both log probabilities.

    Each token's own probability is counted where it is the history, since its total is known there.
    Unseen words after rare ones are left to ``unseen_scores``.  The sums are packed into a row for each
    part of the documents, for ``add_up`` to gather.
    """
    found = events(batches)
    if not found:
        return
    histories, counts = found.histories, found.counts
    rare = RareTotals(histories, counts)
    totals, known = model.total(histories, rare), histories < RARE
    places = np.where(known, histories, 0).astype(np.int64)
    spare = model.spare[places]
    spare[~known] = left_over(rare.totals, rare.summed(model.kept(counts)))[1][rare.place]
    seen = model.kept(counts) / np.maximum(1, totals + spare)
    backed_off = np.where(known, model.weights[places] * model.own(model.total(found.words, rare)), 1)
    score = np.log10(np.where(counts > 0, seen, backed_off))
    ids, owner = np.unique(found.docs >> 1, return_inverse=True)
    columns = [np.ones(len(counts)), totals > 0, np.log10(model.own(totals)) / -UNIT, score / -UNIT]  # as in SUMS
    rows = np.column_stack([ids, *(np.rint(np.bincount(owner, weights=values[found.pair])).astype(np.int64) for values in columns)])
    part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    numbers, first = np.unique(part[order], return_index=True)
    packed = [pack(some) for some in np.split(rows[order], first[1:])]
    yield pa.RecordBatch.from_pydict({"part": numbers, "sums": pa.array(packed, pa.binary())})


def unseen_scores(table: DataFrame, model: Backoff) -> DataFrame:
    """``doc_id`` and ``unseen``, the log probabilities of words that never followed the rare word before them.

    Rare words are joined by their codes, and no code is frequent; where nothing is to be looked up, a
    row carries the code of its history instead.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histories, _, counts in arrays(batches, PAIRS):
            rare = RareTotals(histories, counts)
            yield pa.RecordBatch.from_pydict({"word": rare.words.view(np.int64), "n": rare.totals})

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histories, words, counts, wanted in arrays(batches, (*PAIRS, UNSEEN[0])):
            some = np.isin(histories, wanted)
            histories, words, counts = histories[some], words[some], counts[some]
            rare, known = RareTotals(histories, counts), words < RARE
            own = np.where(known, model.own(model.totals[np.where(known, words, 0).astype(np.int64)]), 0)
            left, _ = left_over(rare.totals, rare.summed(model.kept(counts)))
            yield pa.RecordBatch.from_pydict({
                "history": np.concatenate([rare.words, histories[~known]]).view(np.int64),
                "word": np.concatenate([rare.words, words[~known]]).view(np.int64),
                "left": np.concatenate([left, np.zeros((~known).sum())]),
                "mass": pa.array(np.concatenate([rare.summed(own), np.full((~known).sum(), np.nan)]), from_pandas=True)})

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histories, words, docs in arrays(batches, UNSEEN):
            known = words < RARE
            own = np.log10(model.own(model.totals[np.where(known, words, 0).astype(np.int64)]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs, "history": histories.view(np.int64), "word": np.where(known, histories, words).view(np.int64),
                "own": pa.array(np.where(known, own, np.nan), from_pandas=True)})

    counts = table.mapInArrow(count, "word long, n long")
    own = model.own(F.coalesce("n", F.lit(0)))
    masses = table.mapInArrow(follow, "history long, word long, left double, mass double").join(counts, "word", "left")
    weights = masses.groupBy("history").agg((F.sum("left") / (1 - F.sum(F.coalesce("mass", own)))).alias("weight"))
    events = table.mapInArrow(wanted, "doc_id long, history long, word long, own double").join(counts, "word", "left")
    score = F.coalesce("own", F.log10(own)) + F.log10(F.coalesce("weight", F.lit(1.0)))
    return events.join(weights, "history", "left").groupBy("doc_id").agg(F.sum(score).alias("unseen"))


def add_up(table: pa.Table) -> pa.Table:
    """One row per document of a part, with its sums over all buckets."""
    found = np.concatenate([unpack(row, 1 + len(SUMS)) for row in table.column("sums").to_pylist()], axis=1)
    ids, owner = np.unique(found[0], return_inverse=True)
    return pa.table({"doc_id": ids} | {
        name: np.bincount(owner, weights=values) * unit for (name, unit), values in zip(SUMS.items(), found[1:])})


def corpus_scores(texts: DataFrame, training: object, path: str, frequent: int = FREQUENT) -> tuple[DataFrame, Backoff]:
    """Log probabilities (base 10) of all texts under a model learned from the rows where ``training`` holds.

    The counts of pairs are written to ``path``, one row per bucket.  The scores have a row for each
    doc_id: ``n_tokens`` with the end, ``n_known``, ``base_score`` of the words by themselves with half a
    count added, and ``score``.  Null texts count as empty; rows without a doc_id are left out, and rows
    that share one are scored as one.  ``frequent`` words have short codes, which changes no result.
    """
    named = texts.filter("doc_id IS NOT NULL")
    short = frequent_words(named.filter(training), frequent)
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    marked = named.select((F.col("doc_id") * 2 + training.cast("long")).alias("doc_id"), "text")
    dealt = marked.mapInArrow(lambda batches: deal_events(batches, short, buckets), EVENTS)
    dealt = settled(dealt.repartitionById(buckets, F.col("bucket")))
    dealt.mapInArrow(count_events, TABLE).write.option("compression", "zstd").parquet(path)
    table = texts.sparkSession.read.schema(TABLE).parquet(path)
    model = fit_backoff(table, len(short) + 1)
    sums = dealt.mapInArrow(lambda batches: score_events(batches, model, 4 * buckets), "part int, sums binary")
    scores = sums.groupBy("part").applyInArrow(add_up, "doc_id long, n_tokens double, n_known double, base_score double, score double")
    return scores.join(unseen_scores(table, model), "doc_id", "left").select(
        "doc_id", "n_tokens", "n_known", "base_score", (F.col("score") + F.coalesce("unseen", F.lit(0.0))).alias("score")), model


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of the training."""
    texts = documents(spark, tables_dir)
    held_out = fold("doc_id", 5) == 1
    scores, model = corpus_scores(texts, ~held_out, new_run_dir(spark, "ngrams"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
