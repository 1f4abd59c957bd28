"""Passages that earlier documents have, against a plain search over all windows."""

import hashlib
import os
import random

import pytest

from gridledger.llm import passages


def plain(rows, window=13):
    first = {}
    split = {number: (text or "").encode().split() for number, text in rows}
    for number in sorted(split):
        for start in range(len(split[number]) - window + 1):
            first.setdefault(tuple(split[number][start:start + window]), number)
    result = {}
    for number, words in split.items():
        gone = set()
        for start in range(len(words) - window + 1):
            if first[tuple(words[start:start + window])] < number:
                gone.update(range(start, start + window))
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone)
        result[number] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return result


def test_all_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in passages.document_passages(spark, folder).collect()}
    assert found == plain(rows)
    assert any(removed for _, removed, _ in found.values())


@pytest.mark.parametrize("size", [200, 8_000_000])
def test_overlapping_passages(spark, monkeypatch, size):
    # Made-up documents cut from a few common passages, over one and many buckets.
    monkeypatch.setattr(passages, "BUCKET_BYTES", size)
    rng = random.Random(5)
    common = [[f"c{k}_{n}" for n in range(40)] for k in range(3)]
    rows = [(0, None), (1, ""), (2, "a " * 30), (3, "a " * 14), (4, "a " * 12)]
    for number in range(5, 60):
        words = []
        for _ in range(3):
            part = rng.choice(common)
            start = rng.randrange(20)
            words += part[start:start + rng.randrange(8, 20)] + [f"own{rng.randrange(9)}"] * rng.randrange(3)
        rows.append((number, "\t".join(words)))
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, rows[-1][1])], "doc_id long, text string").repartition(3)
    result = passages.without_repeats(table).select("doc_id", "passage_result.*").collect()
    found = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in result}
    assert found.pop(None)[1] == 0
    assert found == plain(rows)
    assert passages.without_repeats(table.limit(0)).collect() == []


def test_names_of_other_columns_never_clash(spark):
    # Made-up texts of repeated words.
    words = " ".join(f"w{k}" for k in range(20))
    table = spark.createDataFrame([(1, words, 7, "a", "b"), (2, words, 8, "c", "d")],
                                  "doc_id long, text string, spans long, row string, passage_doc string")
    found = {r.doc_id: (r.spans, r.row, r.passage_doc, r.passage_result.n_removed) for r in passages.without_repeats(table).collect()}
    assert found == {1: (7, "a", "b", 0), 2: (8, "c", "d", 20)}
