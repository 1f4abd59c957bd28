"""Exact search for the vectors with the largest inner products.

Queries and candidates are dealt into tiles: one block of queries and one shard of candidates each.
A tile is a matrix product, of which every query keeps its best few; the short lists of a query's
tiles are then merged like a tree, some at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.vectors import embeddings

SCALE = 256
MATCHES = 5
EVERY = 50  # the named query asks for the neighbours of every vector whose id this number divides
QUERIES = 16_384  # in a block
SHARD = (4_096, 262_144)  # least and most candidates of a tile, as far as the partitions allow
SIDE = 1_024  # rows and columns of one matrix product
FAN = 16  # lists merged at a time
NONE = np.iinfo(np.int64).min  # score of an empty place in a list


def grid(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers, floor(scale * x); shorter ones are filled up with zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; beyond the range of a long, its nearest end."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    largest = width * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
    if largest < 1 << 53:  # every partial sum is exact
        return (left @ right.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(left) @ exact(right).T, NONE + 1, -(NONE + 1)).astype(np.int64)


def best_of(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest scores of every row, the earlier ones of equal scores, in any order."""
    width = scores.shape[1]
    if width <= count:
        return np.broadcast_to(np.arange(width), scores.shape)
    if np.abs(scores[scores != NONE]).max(initial=0) < (1 << 62) // width:
        # With its place below it, every score is different, so one partial selection settles ties too.
        ranked = np.where(scores == NONE, NONE, scores * width - np.arange(width))
        return np.argpartition(ranked, width - count, axis=1)[:, width - count:]
    return np.lexsort((np.broadcast_to(np.arange(width), scores.shape), -(scores + 1)), axis=1)[:, :count]


class Tile:
    """The queries of one tile and the best candidates they have met so far."""

    def __init__(self, tile: int, count: int):
        self.tile, self.count = tile, count
        self.ids, self.rows = [], []
        self.scores = self.found = None

    def ask(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids.append(ids)
        self.rows.append(rows)

    def meet(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Compare candidates, which come by ascending id, with all queries."""
        if self.scores is None:
            self.open()
        for first in range(0, len(self.ids), SIDE):
            asking = slice(first, first + SIDE)
            for start in range(0, len(ids), SIDE):
                met = ids[start:start + SIDE]
                scores = products(self.rows[asking], rows[start:start + SIDE])
                scores[self.ids[asking, None] == met] = NONE
                best = best_of(scores, self.count)
                scores = np.concatenate([self.scores[asking], np.take_along_axis(scores, best, 1)], axis=1)
                found = np.concatenate([self.found[asking], met[best]], axis=1)
                order = np.lexsort((found, -(scores + 1)), axis=1)[:, :self.count]
                self.scores[asking] = np.take_along_axis(scores, order, 1)
                self.found[asking] = np.take_along_axis(found, order, 1)

    def open(self) -> None:
        width = max((rows.shape[1] for rows in self.rows), default=0)
        self.rows = np.concatenate([np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for rows in self.rows] or [np.zeros((0, 0))])
        self.ids = np.concatenate(self.ids or [np.zeros(0, np.int64)])
        self.scores = np.full((len(self.ids), self.count), NONE)
        self.found = np.zeros((len(self.ids), self.count), np.int64)

    def result(self) -> pa.RecordBatch:
        """Per query its best candidates, each with its negated score, so that lists sort by it."""
        if self.scores is None:
            self.open()
        kept = self.scores != NONE
        ends = np.append(0, np.cumsum(kept.sum(axis=1))).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(-self.scores[kept]), pa.array(self.found[kept])], ["loss", "vec_id"])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids), pa.array(np.full(len(self.ids), self.tile)), pa.ListArray.from_arrays(pa.array(ends), entries)],
            ["query_id", "tile", "best"])


def search_tiles(batches: Iterator[pa.RecordBatch], count: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Search tile by tile; rows come sorted by tile, queries before candidates, candidates by id."""
    tile = None
    for batch in batches:
        tiles, sides, ids = (batch.column(k).to_numpy() for k in range(3))
        cuts = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(sides) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(tiles)]):
            if start == end:
                continue
            if tile is None or tile.tile != tiles[start]:
                if tile is not None:
                    yield tile.result()
                tile = Tile(int(tiles[start]), count)
            # Taking rows copies them, so that a list's offsets start at its own values.
            vectors = batch.column(3).take(pa.array(np.arange(start, end)))
            (tile.meet if sides[start] else tile.ask)(ids[start:end], grid(vectors, scale))
    if tile is not None:
        yield tile.result()


def nearest(queries: DataFrame, candidates: DataFrame, count: int = MATCHES, scale: int = SCALE) -> DataFrame:
    """The ``count`` candidates with the largest inner products for every query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, finite ones only; components count as floor(scale * x),
    so scores are whole numbers and exact.  A query never finds rows of its own id; ties go to the
    smaller id, and fewer candidates give fewer ranks.  Rows without an id take no part.  Where queries
    repeat an id, the least of their vectors asks; every candidate row counts, also one that repeats an
    id.  Vectors of different lengths are compared over the components that both have.

    Whatever the sizes, a task holds one block of queries and streams the candidates of its tile.
    """
    spark = queries.sparkSession
    queries = queries.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.filter("vec_id IS NOT NULL").select("vec_id", "vector")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asking, met = queries.count(), candidates.count()
    blocks = -(-asking // QUERIES) or 1
    shards = -(-met // min(max(met * blocks // tasks, SHARD[0]), SHARD[1])) or 1

    def dealt(rows: DataFrame, side: int, own: int, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        tile = F.col("every") * shards + F.col("place") if side else F.col("place") * shards + F.col("every")
        return rows.select("*", place.alias("place"), every.alias("every")).select(
            tile.alias("tile"), F.lit(side).alias("side"), "vec_id", "vector")

    rows = dealt(queries, 0, blocks, shards).union(dealt(candidates, 1, shards, blocks))
    ordered = rows.repartitionById(tasks, (F.col("tile") % tasks).cast("int")).sortWithinPartitions("tile", "side", "vec_id")
    lists = ordered.mapInArrow(lambda batches: search_tiles(batches, count, scale),
                               "query_id long, tile long, best array<struct<loss: long, vec_id: long>>")
    lists = lists.withColumn("tile", F.col("tile") % shards)
    while shards > 1:
        shards = -(-shards // FAN)
        best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, count)
        lists = lists.groupBy("query_id", F.floor(F.col("tile") / FAN).alias("tile")).agg(best.alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.loss")).alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth vector of the embeddings table."""
    vectors = embeddings(spark, tables_dir)
    return nearest(vectors.filter(F.col("vec_id") % EVERY == 0), vectors)
