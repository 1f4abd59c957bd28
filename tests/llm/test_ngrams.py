"""The backoff model: exact counts, distributions that sum to one, and held-out texts."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridledger.llm import ngrams


def test_base_scores_match_plain_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text.encode().lower().split() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {number for number in texts if zlib.crc32(str(number).encode()) % 5 == 1}
    counts = Counter(word for number, words in texts.items() if number not in held for word in [*words, None])
    total = sum(counts.values())
    found = ngrams.document_scores(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        tokens = [*texts[row.doc_id], None]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(tokens), total)
        assert row.n_known == sum(token in counts for token in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def plain_model(texts):
    """Katz backoff over word pairs by plain counting: a function from history and word to a probability."""
    tokens = [[None, *(text or "").lower().split(), None] for text in texts]
    words = Counter(word for found in tokens for word in found[1:])
    pairs = Counter(pair for found in tokens for pair in zip(found, found[1:]))
    discounts = ngrams.good_turing(np.bincount(np.minimum(list(pairs.values()), 7), minlength=8))
    after = {history: {w: n for (h, w), n in pairs.items() if h == history} for history in words}

    def own(word):
        return (words[word] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))

    def chance(history, word):
        seen = after.get(history, {})
        if not seen:
            return own(word)
        kept = {w: n * discounts[min(n, 6)] for w, n in seen.items()}
        total = words[history] + (sum(kept.values()) > words[history] - 1e-9)
        if word in kept:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(map(own, seen))) * own(word)

    return words, chance


@pytest.mark.parametrize("frequent", [0, 8, 1000])
def test_every_word_has_its_own_pairs(spark, tmp_path, monkeypatch, frequent):
    # Made-up texts: a few common words, and many that occur once or twice.
    monkeypatch.setattr(ngrams, "BUCKET_BYTES", 2000)
    rows = [(k, " ".join(f"w{(k * n * n + n) % 13}" if n % 3 else f"r{k * n % 97} r{n * n % 89}" for n in range(40))) for k in range(60)]
    rows += [(90, None), (91, ""), (None, "w1"), (95, "new r1 new r2 other w1 w2 r5")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores, _ = ngrams.corpus_scores(table, F.col("doc_id") % 5 != 0, f"{tmp_path}/pairs", frequent)
    found = {row.doc_id: row for row in scores.collect()}
    words, chance = plain_model([text for k, text in rows if k is not None and k % 5])
    for history in [*words, "new"]:
        assert math.isclose(sum(chance(history, word) for word in [*words, "new"]), 1, rel_tol=1e-9)
    assert found.keys() == {k for k, _ in rows if k is not None}
    for k, text in rows:
        if k is not None:
            tokens = [None, *(text or "").split(), None]
            assert found[k].n_tokens == len(tokens) - 1
            assert math.isclose(found[k].score, sum(math.log10(chance(*pair)) for pair in zip(tokens, tokens[1:])), rel_tol=1e-6)


def test_events_keep_their_bucket_among_very_many():
    text = " ".join(f"w{k}" for k in range(3000))
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([3], pa.int64()), "text": [text]})
    dealt = list(ngrams.deal_events(iter([batch]), np.empty(0, np.uint64), 40_000))
    numbers = [row.column("bucket")[0].as_py() for row in dealt]
    assert numbers == sorted(set(numbers)) and 32_768 < max(numbers) < 40_000
    assert sum(len(ngrams.events(iter([row])).pair) for row in dealt) == 3001


def test_events_take_little_space():
    # Made-up texts: every word is rare, so all codes are long and random.
    texts = [" ".join(f"w{k}x{n}" for n in range(200)) for k in range(100)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(100), pa.int64()), "text": texts})
    rows = [row.to_pylist()[0] for row in ngrams.deal_events(iter([batch]), np.empty(0, np.uint64), 4)]
    size = sum(len(data) for row in rows for name, data in row.items() if name != "bucket")
    assert size < 16 * 100 * 201  # less than the two codes of each pair would take


def test_no_texts(spark, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert ngrams.corpus_scores(table, F.lit(True), f"{tmp_path}/none")[0].collect() == []
