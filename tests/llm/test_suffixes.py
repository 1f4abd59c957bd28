"""Long repeated strings against a plain count of all windows."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from gridledger.llm import suffixes


def plain(rows, window):
    texts = {number: (text or "").encode() for number, text in rows}
    seen = Counter(hash(text[k:k + window]) for text in texts.values() for k in range(len(text) - window + 1))
    result = {}
    for number, text in texts.items():
        end, kept, spans, last = 0, bytearray(), 0, -1
        for k in range(len(text)):
            if k + window <= len(text) and seen[hash(text[k:k + window])] > 1:
                end = k + window
            if k >= end:
                kept.append(text[k])
            elif last < k - 1 or spans == 0:
                spans += 1
            if k < end:
                last = k
        result[number] = (len(text), len(text) - len(kept), spans, hashlib.sha256(bytes(kept)).hexdigest())
    return result


def test_all_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in suffixes.document_strings(spark, folder).collect()}
    expected = plain(rows, suffixes.WINDOW)
    assert {k: found[k] for k in found if found[k] != expected[k]} == {}
    assert len(found) == len(rows) and any(row[1] for row in found.values())


@pytest.mark.parametrize("bucket_bytes", [300, 16_000_000])
def test_overlapping_strings(spark, monkeypatch, bucket_bytes):
    # Made-up texts cut from common strings, repeated letters, and non-ASCII letters.
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(9)
    common = ["".join(rng.choice("abcdé") for _ in range(150)) for _ in range(3)]
    rows = [(0, None), (1, ""), (2, "a" * 41), (3, "b" * 40), (4, "c" * 300)]
    for number in range(5, 70):
        text = ""
        for _ in range(3):
            start = rng.randrange(100)
            text += rng.choice(common)[start:start + rng.randrange(20, 90)] + rng.choice(["", "x", "yz"])
        rows.append((number, text))
    table = spark.createDataFrame([*rows, (None, rows[-1][1])], "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
             for r in suffixes.without_repeated_strings(table, 40).collect()}
    assert found.pop(None)[1] == 0
    expected = plain(rows, 40)
    assert {k: (found[k], expected[k]) for k in found if found[k] != expected[k]} == {}
    assert len(found) == len(rows)
    assert suffixes.without_repeated_strings(table.limit(0), 40).collect() == []


def test_long_texts(spark):
    # Made-up texts longer than what is hashed at once, with copies across the cuts.
    text = random.Random(5).randbytes(300_000).hex()
    rows = [(1, text), (2, text[249_000:251_000] + "-" + text[499_900:500_299]), (3, "x" + text[249_700:250_100] + "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
             for r in suffixes.without_repeated_strings(table).collect()}
    assert found == plain(rows, suffixes.WINDOW)


def test_memory_does_not_follow_the_text():
    # Made-up texts, 8 MB in all.
    rng = random.Random(3)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2000)), "text": [rng.randbytes(2000).hex() for _ in range(2000)]})
    tracemalloc.start()
    try:
        assert sum(1 for _ in suffixes.deal_runs(iter([batch]), 3, suffixes.WINDOW)) >= 3
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
