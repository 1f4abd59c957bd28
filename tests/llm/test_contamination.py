"""Benchmark passages in documents against a plain search."""

import os
import re

import pytest

from gridledger.llm import contamination


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def search(text, items):
    words, hit, names = plain(text), set(), set()
    for name, item in items:
        wanted = plain(item)
        for first in range(max(1, len(wanted) - 9) if wanted else 0):
            window = wanted[first:first + 10]
            for start in range(len(words) - len(window) + 1):
                if words[start:start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("slice_bytes", [4_000_000, 60])
def test_hits_match_a_plain_search(spark, monkeypatch, slice_bytes):
    # Made-up items: a long one, one that repeats a word, a short one, a single word, null and empty ones.
    long_item = " ".join(f"k{n}" for n in range(14))
    items = [(1, long_item), (2, "a a a a a a a a a a a"), (3, "Short-Item"), (4, "único"), (5, None), (6, "..."), (10, long_item)]
    texts = [None, "", f"x {long_item.upper()} y", "a " * 25, "short item, SHORT item", "k3 k4 k5 k6 k7 k8 k9 k10 k11 k12 k13 k1",
             "k3 k4 k5 k6 k7 k8 k9 k10 k11", "Único único", f"{long_item} short item {long_item}"]
    monkeypatch.setattr(contamination, "SLICE_BYTES", slice_bytes)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.benchmark_hits(table, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.withColumn("n_hit", contamination.covered("found.starts", "found.ends")).collect()
    assert {r.doc_id: (r.found.n_words, r.n_hit, r.found["items"]) for r in rows} == {k: search(t, items) for k, t in enumerate(texts)}


def test_all_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = contamination.contaminated_documents(spark, folder).collect()
    assert len(found) == len(texts)
    hits = {r.doc_id for r in found if r.contaminated}
    assert hits
    for row in found:
        if row.doc_id in hits or row.doc_id % 10 == 0:
            assert (row.n_words, row.n_hit, row.n_items) == (lambda n, h, i: (n, h, len(i)))(*search(texts[row.doc_id], items))


def test_no_items(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_hits(table, none).first().found["items"] == []


@pytest.mark.parametrize("slice_bytes", [4_000_000, 5])
def test_rows_keep_their_own_hits(spark, monkeypatch, slice_bytes):
    # Made-up rows without an id and with a repeated one.
    monkeypatch.setattr(contamination, "SLICE_BYTES", slice_bytes)
    table = spark.createDataFrame([(None, "one"), (None, "x two"), (7, "one two y"), (7, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "item_id long, text string")
    rows = [(r.doc_id, r.found.n_words, r.found["items"]) for r in contamination.benchmark_hits(table, items).collect()]
    assert sorted(rows, key=str) == sorted([(None, 1, ["1"]), (None, 2, ["2"]), (7, 3, ["1", "2"]), (7, 1, [])], key=str)
