"""Fingerprints and their near-duplicates against exact shingle sets."""

import hashlib
import os
import random

import pytest

from gridledger.llm import minhash


def test_every_document_meets_its_successor(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found = {row.doc_id: row for row in minhash.document_fingerprints(spark, folder).collect()}
    assert len(found) == len(rows)
    groups = minhash.near_duplicates(spark.createDataFrame(rows)).collect()
    assert {row.doc_id: row.component_id for row in groups} == {number: row.component_id for number, row in found.items()}
    assert any(row.component_id != row.doc_id for row in groups)
    for k, row in enumerate(rows):
        after = rows[(k + 1) % len(rows)].text
        half = len(row.text) // 2
        edited = row.text[:len(row.text) - half] + after[:half]
        got = found[row.doc_id]
        assert got.n_chars == len(row.text)
        assert got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got.fingerprint == minhash.signature(row.text.encode()).tobytes().hex()
        assert got.edited_fingerprint == minhash.signature(edited.encode()).tobytes().hex()
        one, other = (set(minhash.shingles(text.encode()).tolist()) for text in (row.text, edited))
        assert abs(got.near_edited - len(one & other) / max(1, len(one | other))) < 0.2
        assert got.near_next == 1.0 if after == row.text else got.near_next <= 1


def test_groups_of_near_duplicates(spark):
    # Made-up words: a long text, copies of it, one with a changed word, and unrelated ones.
    rng = random.Random(3)
    words = [f"w{rng.randrange(500)}" for _ in range(400)]
    changed = " ".join([*words[:200], "new", *words[201:]])
    other = " ".join(f"v{rng.randrange(500)}" for _ in range(300))
    rows = [(4, " ".join(words)), (7, " ".join(words)), (2, changed), (3, other), (5, ""), (6, None), (None, other), (8, "one")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in minhash.near_duplicates(table).collect()}
    assert found == {4: 2, 7: 2, 2: 2, 3: 3, 5: 5, 6: 5, 8: 8}
    assert minhash.near_duplicates(table.limit(0)).collect() == []


@pytest.mark.parametrize("part", [2048, 2])
def test_every_pair_that_shares_a_band_is_compared(spark, monkeypatch, part):
    # Made-up words: every text changes some more words of the one before, so only neighbours are near-duplicates.
    monkeypatch.setattr(minhash, "PART", part)
    monkeypatch.setattr(minhash, "BANDS", 16)
    rows, expected = [], {}
    for chain in range(150):
        words = [f"c{chain}w{k}" for k in range(400)]
        texts = []
        for step in range(3):
            words[step * 60:step * 60 + 36] = [f"c{chain}s{step}n{k}" for k in range(36)]
            texts.append(" ".join(words))
        prints = [minhash.signature(text.encode()).reshape(16, -1) for text in texts]
        sets = [set(minhash.shingles(text.encode()).tolist()) for text in texts]
        roots = [0, 1, 2]
        for a, b in [(0, 1), (1, 2), (0, 2)]:
            if (prints[a] == prints[b]).all(axis=1).any() and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                roots = [min(roots[a], roots[b]) if root in (roots[a], roots[b]) else root for root in roots]
        rows += [(chain * 10 + k, text) for k, text in enumerate(texts)]
        expected |= {chain * 10 + k: chain * 10 + root for k, root in enumerate(roots)}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in minhash.near_duplicates(table).collect()} == expected


def test_barely_similar_texts_meet(spark):
    # Made-up words: pairs of texts that have 82% of their shingles in common.
    rows = []
    for pair in range(200):
        words = [f"p{pair}w{k}" for k in range(400)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:361] + [f"n{k}" for k in range(39)]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in minhash.near_duplicates(table).collect()} == {k: k // 2 * 2 for k, _ in rows}


def test_copies_are_not_compared_with_each_other():
    asked = []

    def alike(k, others):
        asked.extend(others)
        return others

    assert not minhash.grouped(2000, alike).any()
    assert asked == list(range(1, 2000))


def test_edited_signatures_equal_those_of_the_whole_text():
    # Made-up texts with odd spaces, so that words at the cut merge or stay apart.
    rng = random.Random(5)
    texts = ["".join(rng.choice("abxÉ  \n") for _ in range(rng.choice([0, 1, 4, 30, 900]))) for _ in range(400)]
    for text, after in zip(texts, texts[1:]):
        half = len(text) // 2
        head, tail = text[:len(text) - half], after[:half]
        found = minhash.edited_signature(minhash.Shingled(text), head, minhash.Shingled(after), tail)
        assert (found == minhash.signature((head + tail).encode())).all()
