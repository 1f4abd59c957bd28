"""Encoding and decoding with byte-pair merges: propose tokens greedily, then verify them.

The longest vocabulary entries are proposed from left to right.  A proposal is what merging would
give exactly when every two neighbouring tokens, taken by themselves, merge into just these two, so
one lookup per pair verifies most words.  Only words with a failing pair are merged step by step, all of a
batch together.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from gridledger.llm.texts import as_bytes, documents, word_and_stop

TOKENIZER_FILE = "word_bpe_49k.json"
TOGETHER = 4_000_000
# Words are merged in groups of at most these lengths, in bytes; longer ones than LONG by themselves.
WIDTHS = (6, 9, 12, 16, 24, 40)
LONG = 80
# Bytes are the symbols 0 to 255.
WORD_END = 256
SYMBOLS = 257
NEVER = np.int32(2**31 - 1)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(others)}


def cut(ids: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """The ids of each word as the bytes of 32-bit integers."""
    data, ends = ids.astype(np.int32).tobytes(), (np.cumsum(sizes) * 4).tolist()
    return (data[start:end] for start, end in zip([0, *ends], ends))


class KnownChunks:
    """Token ids of texts, put together from those of their chunks, the parts between ASCII white space.

    Chunks are remembered, and those that come again stay so when the others are forgotten.
    """

    def __init__(self, remembered: int):
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.forget()

    def forget(self) -> None:
        """Start a new store; chunks of the last one that come again move to it."""
        self.known, self.earlier = {}, self.known

    def learn(self, chunks: list[bytes]) -> None:
        """Add the ids of new chunks to the known ones, as little-endian 32-bit integers."""
        raise NotImplementedError

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text; the new chunks of about TOGETHER bytes of text are encoded at once."""
        ends = np.cumsum([len(text) for text in texts])
        for _, some in groupby(range(len(texts)), lambda k: ends[k] // TOGETHER):
            # Words are spelled in small letters anyway; only special tokens tell capitals apart.
            chunks = [(texts[k] if b"<|" in texts[k] else texts[k].lower()).split() for k in some]
            if len(self.known) > self.remembered:
                self.forget()
            new = [chunk for chunk in dict.fromkeys(chain.from_iterable(chunks)) if chunk not in self.known]
            self.known.update((chunk, self.earlier[chunk]) for chunk in new if chunk in self.earlier)
            self.learn([chunk for chunk in new if chunk not in self.known])
            for found in chunks:
                yield b"".join(map(self.known.__getitem__, found))


class WordBpe(KnownChunks):
    """A tokenizer file of the byte-level BPE kind whose words end with a suffix.

    Words are handled many at a time, as arrays of bytes or token ids that stand one behind the other.
    """

    def __init__(self, definition: bytes, remembered: int = 250_000):
        spec = json.loads(definition)
        model = spec["model"]
        suffix, ids, letters = model["end_of_word_suffix"], model["vocab"], byte_letters()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {number: token for token, number in (ids | self.special).items()}
        self.size = max(tokens) + 1
        self.tokens = pa.array(map(tokens.get, range(self.size)), pa.string())
        # The token of every byte inside a word, and at its end.
        self.inner = np.array([ids[letters[byte]] for byte in range(256)], np.int32)
        self.last = np.array([ids[letters[byte] + suffix] for byte in range(256)], np.int32)
        merges = [(ids[left] * self.size + ids[right], ids[left + right]) for left, right in model["merges"]]
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(merges)}
        self.merged = np.array([token for _, token in merges], np.int32)
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()], np.int32)
        self.spell_tokens({number: (byte,) for byte, number in enumerate(self.inner.tolist())}
                          | {number: (byte, WORD_END) for byte, number in enumerate(self.last.tolist())}, merges)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        super().__init__(remembered)

    def spell_tokens(self, spelling: dict[int, tuple[int, ...]], merges: list[tuple[int, int]]) -> None:
        """Find the bytes of every token, and build the tree in which the longest one at a place is looked up."""
        for pair, token in merges:
            left, right = divmod(pair, self.size)
            spelling[token] = spelling[left] + spelling[right]
        branches: dict[int, int] = {}
        token_at = [-1]
        for token, symbols in spelling.items():
            node = 0
            for symbol in symbols:
                node = branches.setdefault(node * SYMBOLS + symbol, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = token
        self.branches = np.array(sorted(branches), np.int64)
        self.nodes = np.array([branches[branch] for branch in self.branches.tolist()], np.int32)
        self.token_at = np.array(token_at, np.int32)
        # The letters of every token as tokens, one behind the other.
        lettered = [[*self.inner[[*symbols[:-2]]], self.last[symbols[-2]]] if symbols[-1] == WORD_END else self.inner[[*symbols]]
                    for symbols in (spelling.get(token, (0,)) for token in range(self.size))]
        self.letter_counts = np.array([len(found) for found in lettered])
        self.letter_starts = np.cumsum(self.letter_counts) - self.letter_counts
        self.letters = np.concatenate(lettered).astype(np.int32)
        merged, counts = self.merge(self.letters, self.letter_counts)
        self.whole = (counts == 1) & (merged[np.cumsum(counts) - counts] == np.arange(self.size))

    def forget(self) -> None:
        """Start new stores of chunks, words and pairs."""
        super().forget()
        self.words = {token: np.array([number], np.int32).tobytes() for token, number in self.special.items()}
        self.verdicts: dict[int, bool] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of token pairs; NEVER where a pair does not merge."""
        pairs = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best-ranked pair of every word, the leftmost first, until none can be merged.

        ``sizes`` counts the tokens of each word.  All words of about one length take each step together.
        """
        tokens, left, starts = tokens.copy(), sizes.copy(), np.cumsum(sizes) - sizes
        lowest = 1
        for width in (*WIDTHS, LONG):
            rows = np.flatnonzero((sizes > lowest) & (sizes <= width))
            lowest = width
            if not len(rows):
                continue
            inside = np.arange(width) < sizes[rows, None]
            grid = np.where(inside, tokens[np.minimum(starts[rows, None] + np.arange(width), len(tokens) - 1)], 0)
            ranks = np.full(grid.shape, NEVER, np.int32)
            ranks[:, :-1][inside[:, 1:]] = self.rank(grid[:, :-1][inside[:, 1:]], grid[:, 1:][inside[:, 1:]])
            while len(rows):
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                done = best == NEVER
                if done.any():
                    ended = np.arange(grid.shape[1]) < left[rows[done], None]
                    tokens[(starts[rows[done], None] + np.arange(grid.shape[1]))[ended]] = grid[done][ended]
                    rows, grid, ranks, at, best = rows[~done], grid[~done], ranks[~done], at[~done], best[~done]
                    if not len(rows):
                        break
                # The right token of the pair leaves its row, and so does the rank of the pair.
                every, keep = np.arange(len(rows)), np.ones(grid.shape, bool)
                grid[every, at] = self.merged[best]
                keep[every, at + 1] = False
                grid = grid[keep].reshape(len(rows), -1)
                keep[every, at + 1], keep[every, at] = True, False
                ranks = ranks[keep].reshape(len(rows), -1)
                left[rows] -= 1
                before, after = np.flatnonzero(at > 0), np.flatnonzero(at + 1 < left[rows])
                ranks[before, at[before] - 1] = self.rank(grid[before, at[before] - 1], grid[before, at[before]])
                ranks[after, at[after]] = self.rank(grid[after, at[after]], grid[after, at[after] + 1])
                ended = np.flatnonzero(at + 1 >= left[rows])
                ranks[ended, np.minimum(at[ended], ranks.shape[1] - 1)] = NEVER
        for row in np.flatnonzero(sizes > LONG).tolist():
            found = self.merge_long(tokens[starts[row]:starts[row] + sizes[row]].tolist())
            tokens[starts[row]:starts[row] + len(found)] = found
            left[row] = len(found)
        return tokens[np.arange(len(tokens)) - np.repeat(starts, sizes) < np.repeat(left, sizes)], left

    def merge_long(self, tokens: list[int]) -> list[int]:
        """The same for one long word with a queue of pairs, whose time does not grow with the square of the length."""
        parts: list[int | None] = list(tokens)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pairs = [left * self.size + right for left, right in zip(parts, parts[1:])]
        queue = [(self.ranks[pair], at, pair) for at, pair in enumerate(pairs) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, at, pair = heapq.heappop(queue)
            second = after[at]
            if parts[at] is None or second >= len(parts) or parts[at] * self.size + parts[second] != pair:
                continue
            parts[at], parts[second] = int(self.merged[rank]), None
            after[at] = after[second]
            if after[at] < len(parts):
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(parts):
                    pair = parts[first] * self.size + parts[after[first]]
                    if pair in self.ranks:
                        heapq.heappush(queue, (self.ranks[pair], first, pair))
        return [part for part in parts if part is not None]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words by greedy longest match, and the number of each word's tokens."""
        sizes = np.array([len(word) + 1 for word in words])
        ends = np.cumsum(sizes) - 1
        symbols = np.full(sizes.sum() + 1, WORD_END, np.int64)
        inner = np.ones(len(symbols), bool)
        inner[ends], inner[-1] = False, False
        symbols[inner] = np.frombuffer(b"".join(words), np.uint8)
        found = np.full(len(symbols), -1, np.int32)
        # Per word: where its present token starts, how far the tree was followed, and the longest token met.
        start = ends + 1 - sizes
        place, node, token, stop = start.copy(), np.zeros(len(words), np.int64), np.full(len(words), -1, np.int32), start.copy()
        while len(start):
            branch = node * SYMBOLS + symbols[place]
            at = np.minimum(np.searchsorted(self.branches, branch), len(self.branches) - 1)
            goes = self.branches[at] == branch
            node = np.where(goes, self.nodes[at], 0)
            place += goes
            # A token that leaves only the word's end behind does not count: the end belongs to the last letter.
            better = goes & (self.token_at[node] >= 0) & ((symbols[place] != WORD_END) | (symbols[place - 1] == WORD_END))
            token, stop = np.where(better, self.token_at[node], token), np.where(better, place, stop)
            stuck = np.flatnonzero(~goes | (symbols[place - 1] == WORD_END) & (place > start))
            found[start[stuck]] = token[stuck]
            start[stuck] = place[stuck] = stop[stuck]
            node[stuck] = 0
            going = np.ones(len(start), bool)
            going[stuck] = symbols[stop[stuck] - 1] != WORD_END
            if not going.all():
                start, place, node, token, stop = start[going], place[going], node[going], token[going], stop[going]
        taken = found[:-1] >= 0
        return found[:-1][taken], np.add.reduceat(taken, ends + 1 - sizes, dtype=np.int64)

    def stay(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the two tokens of each pair are what merging their joined text gives; found once per pair."""
        new = np.array([pair for pair in pairs.tolist() if pair not in self.verdicts], np.int64)
        if len(new):
            both = np.column_stack(np.divmod(new, self.size))
            counts = self.letter_counts[both].ravel()
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            letters = self.letters[np.repeat(self.letter_starts[both].ravel(), counts) + inner]
            merged, sizes = self.merge(letters, self.letter_counts[both].sum(axis=1))
            first = np.cumsum(sizes) - sizes
            same = (sizes == 2) & (merged[first] == both[:, 0]) & (merged[np.minimum(first + 1, len(merged) - 1)] == both[:, 1])
            self.verdicts.update(zip(new.tolist(), same.tolist()))
        return np.array([self.verdicts[pair] for pair in pairs.tolist()], bool)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words (none empty) as 32-bit integers; words over LONG bytes are merged without a proposal."""
        encoded = [b""] * len(words)
        short = [k for k, word in enumerate(words) if len(word) <= LONG]
        failed = [k for k, word in enumerate(words) if len(word) > LONG]
        if short:
            ids, sizes = self.propose([words[k] for k in short])
            owner = np.repeat(np.arange(len(short)), sizes)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            pairs, place = np.unique(ids[inside].astype(np.int64) * self.size + ids[inside + 1], return_inverse=True)
            wrong = np.zeros(len(short), bool)
            wrong[owner[inside[~self.stay(pairs)[place]]]] = True
            wrong |= (sizes == 1) & ~self.whole[ids[np.cumsum(sizes) - sizes]]
            for k, found in zip(short, cut(ids, sizes)):
                encoded[k] = found
            failed += [short[k] for k in np.flatnonzero(wrong).tolist()]
        if failed:
            sizes = np.array([len(words[k]) for k in failed])
            data = np.frombuffer(b"".join([words[k] for k in failed]), np.uint8)
            letters, ends = self.inner[data], np.cumsum(sizes) - 1
            letters[ends] = self.last[data[ends]]
            for k, found in zip(failed, cut(*self.merge(letters, sizes))):
                encoded[k] = found
        return encoded

    def split(self, chunk: bytes) -> list[str]:
        """Words (in lower case) and special tokens of a chunk free of ASCII white space."""
        parts = word_and_stop(chunk)
        if parts[0].isalpha():
            return [part.decode().lower() for part in parts]
        found = []
        for part in self.specials.split(chunk.decode()) if b"<|" in chunk else [chunk.decode()]:
            if part in self.special:
                found.append(part)
            else:
                found += self.pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def learn(self, chunks: list[bytes]) -> None:
        parts = [self.split(chunk) for chunk in chunks]
        new = [word for word in dict.fromkeys(chain.from_iterable(parts)) if word not in self.words]
        self.words.update(zip(new, self.encode_words([word.encode() for word in new])))
        for chunk, words in zip(chunks, parts):
            self.known[chunk] = b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, joined by spaces; a null list gives the empty text."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ").fill_null("")


@lru_cache(maxsize=2)
def loaded(definition: bytes) -> WordBpe:
    """The tokenizer, built once per Python worker."""
    return WordBpe(definition)


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BpeCodec:
    """Columns that encode texts to token ids and decode ids to text.

    The driver reads the tokenizer file (one or two MB) and ships it to the executors.  A null text
    and one without any word give an empty list; a null list decodes to the empty text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or tokenizer_path(), "rb") as file:
            definition = spark.sparkContext.broadcast(file.read())

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            tokenizer = loaded(definition.value)
            encoded = list(tokenizer.encode(as_bytes(texts)))
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32))

        @arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return loaded(definition.value).decode(ids)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both results."""
    codec = BpeCodec(spark)
    encoded = documents(spark, tables_dir).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", codec.decode(F.col("ids")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
