"""Token ids of a corpus as compressed binary shards that allow reading one document alone.

Each document's ids are one Zstandard frame, compressed with a dictionary that was trained on a sample
of the same ids, so short documents compress well by themselves.  Shards hold consecutive documents
in ascending doc_id order, with the places of their frames and the hash of the dictionary they need.
They are rows of a Parquet table, which any store that Spark can write to can hold.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.bpe import KnownChunks, cut, tokenizer_path
from gridledger.llm.texts import as_bytes, documents, with_range, word_and_stop
from gridledger.llm.training import fit_in_task, labelled_sample
from gridledger.session import new_run_dir

# Id 1 closes every document.
END = (1).to_bytes(4, "little")
WORDS_TOGETHER = 1_000
DICTIONARY_ROWS = 3_000
DICTIONARY_BYTES = 112_640
SAMPLE_BYTES = 1 << 17
PIECE_BYTES = 1 << 12
SHARD_BYTES = 4_000_000
SHARDS = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("dictionary", pa.string()), ("n_tokens", pa.int64()),
                    ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("token_ends", pa.list_(pa.int64())), ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary())])


class LibraryIds(KnownChunks):
    """Ids by the tokenizers library; white space separates tokens, so each chunk is encoded by itself."""

    def __init__(self, definition: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
        from tokenizers import Tokenizer

        super().__init__(remembered)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def apart(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def together(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text of all of them where the tokens that end a word tell them apart."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(self.closes[ids]) + 1
        return list(cut(ids, np.diff(ends, prepend=0))) if len(ends) == len(words) and ends[-1] == len(ids) else self.apart(words)

    def learn(self, chunks: list[bytes]) -> None:
        parts = [word_and_stop(chunk) for chunk in chunks]
        new = [word for word in dict.fromkeys(chain.from_iterable(parts)) if word not in self.known]
        spelled = [word.decode() for word in new]
        plain = [k for k, word in enumerate(spelled) if word.isalpha()]
        for first in range(0, len(plain), WORDS_TOGETHER):
            some = plain[first:first + WORDS_TOGETHER]
            self.known.update(zip([new[k] for k in some], self.together([spelled[k] for k in some])))
        others = [k for k, word in enumerate(spelled) if not word.isalpha()]
        self.known.update(zip([new[k] for k in others], self.apart([spelled[k] for k in others])))
        self.known.update((chunk, b"".join(map(self.known.__getitem__, words))) for chunk, words in zip(chunks, parts) if len(words) > 1)


@lru_cache(maxsize=2)
def loaded(definition: str) -> LibraryIds:
    """The tokenizer, built once per Python worker."""
    return LibraryIds(definition)


def spread(ids: bytes) -> bytes:
    """Pieces of an id array from its whole length, SAMPLE_BYTES together; a shorter one as it is."""
    if len(ids) <= SAMPLE_BYTES:
        return ids
    starts = np.linspace(0, (len(ids) - PIECE_BYTES) // 4, SAMPLE_BYTES // PIECE_BYTES).astype(np.int64) * 4
    return b"".join(ids[start:start + PIECE_BYTES] for start in starts.tolist())


def train_dictionary(encoded: list[bytes]) -> bytes:
    """A Zstandard dictionary for id arrays; empty where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, encoded).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(texts: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Encode ``doc_id``, ``text`` rows and write shards and their dictionary below ``path``.

    The dictionary is trained on about DICTIONARY_ROWS documents, of which long ones give pieces from their
    whole length, SAMPLE_BYTES of ids at most.  Null and empty texts become the end id alone.  Rows without a doc_id come first, and rows that
    repeat one stand side by side.
    """
    spark = texts.sparkSession
    with open(tokenizer_file or tokenizer_path(), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    sample = labelled_sample(texts, texts.select("doc_id", F.lit(1).alias("label")), DICTIONARY_ROWS)
    content = fit_in_task(sample, lambda pairs: train_dictionary(
        [spread(ids + END) for text, _ in pairs for ids in loaded(definition.value).encode([(text or "").encode()])]))
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content)], "dictionary string, content binary").write.parquet(f"{path}/dictionaries")
    dictionary = spark.sparkContext.broadcast(content)

    @arrow_udf("n_tokens long, frame binary")
    def pack(column: pa.Array) -> pa.Array:
        tokenizer = loaded(definition.value)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary.value))
        counts, frames = [], []
        for ids in tokenizer.encode(as_bytes(column)):
            counts.append(len(ids) // 4 + 1)
            frames.append(compressor.compress(ids + END))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], names=["n_tokens", "frame"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, rows = 0, 0, []

        def closed() -> pa.RecordBatch:
            ids, counts, frames = zip(*((row["doc_id"], row["n_tokens"], row["frame"]) for row in rows))
            return pa.RecordBatch.from_pylist([{
                "part": rows[0]["part"], "shard": number, "dictionary": name, "n_tokens": sum(counts),
                "first_doc": ids[0], "last_doc": ids[-1], "doc_ids": ids, "token_ends": np.cumsum(counts),
                "frame_ends": np.cumsum([len(frame) for frame in frames]), "frames": b"".join(frames)}], SHARDS)

        for batch in batches:
            for row in batch.to_pylist():
                if rows and (size > SHARD_BYTES or row["part"] != rows[0]["part"]):
                    yield closed()
                    number, size, rows = number + 1, 0, []
                rows.append(row)
                size += len(row["frame"])
        if rows:
            yield closed()

    packed = with_range(texts, "doc_id", "part").select("part", "doc_id", pack(F.col("text")).alias("packed"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = packed.select("part", "doc_id", "packed.*").repartitionById(ranges, F.col("part")).sortWithinPartitions("part", "doc_id", "frame")
    ordered.mapInArrow(shards, "part int, shard int, dictionary string, n_tokens long, first_doc long, last_doc long, "
                               "doc_ids array<long>, token_ends array<long>, frame_ends array<long>, frames binary"
                       ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (32-bit little-endian) from written shards.

    With a ``doc_id``, only the shards that can hold it are read and only its frame is decompressed.
    """
    shards = spark.read.parquet(f"{path}/shards")
    # One row per range of ids; within a range the shards are few.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", inside.alias("within")).join(before, "part")
    starts = starts.select("part", "shard", (F.col("within") + F.col("base")).alias("base"))
    if doc_id is not None:
        shards = shards.filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    content = {row.dictionary: row.content for row in spark.read.parquet(f"{path}/dictionaries").collect()}
    dictionaries = spark.sparkContext.broadcast(content)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = zstandard.ZstdCompressionDict(dictionaries.value[row["dictionary"]])
                decompressor = zstandard.ZstdDecompressor(dict_data=known)
                frames, tokens = [0, *row["frame_ends"]], [0, *row["token_ends"]]
                chosen = [k for k, number in enumerate(row["doc_ids"]) if doc_id is None or number == doc_id]
                for first in range(0, len(chosen), 256):
                    some = chosen[first:first + 256]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["doc_ids"][k] for k in some], pa.int64()),
                        pa.array([row["base"] + tokens[k] for k in some], pa.int64()),
                        pa.array([decompressor.decompress(row["frames"][frames[k]:frames[k + 1]]) for k in some], pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    return shards.join(F.broadcast(starts), ["part", "shard"]).mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back and list where each document lies."""
    path = new_run_dir(spark, "tokens")
    write_tokens(documents(spark, tables_dir), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
