"""Token ids and decoded texts against the tokenizers library."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.llm.bpe import BpeCodec, WordBpe, tokenizer_path
from gridledger.llm.texts import documents

# Made-up texts with unusual characters.
ODD = ["", " \n ", None, "Hello World's  they'LL 12345 café café", "a<|endoftext|>B <|startoftext|>", "ΣΣ İx ß",
       "x y z\u0085w\x1cv", "日本語 \U0001f600\U0001f600 !!!???...", "</w> <w> a</w>b", "aaaaaaaaaaaaaaaaaaaaaaa", "ab" * 30000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def test_odd_texts_and_all_documents_match_the_library(spark, data_root, library):
    codec = BpeCodec(spark)
    rows = [(k, text) for k, text in enumerate(ODD)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").union(documents(spark, os.path.join(data_root, "sf0.01")))
    ids = texts.select("text", codec.encode(F.col("text")).alias("ids"))
    found = ids.select("text", "ids", codec.decode(F.col("ids")).alias("back")).collect()
    assert len(found) > len(ODD)
    for row in found:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected, (row.text or "")[:80]
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_proposals_failing_a_pair_are_merged_exactly(library):
    with open(tokenizer_path(), "rb") as file:
        own = WordBpe(file.read())
    starts = [token for token in sorted(library.get_vocab()) if token.isascii() and token.isalpha()]
    words = [first + second for first in starts[::29] for second in ("ing", "est", "th", "th" * 50)]
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    ids, sizes = own.propose([word.encode() for word in words])
    proposed = [found.tolist() for found in np.split(ids, np.cumsum(sizes)[:-1])]
    assert any(found != right for found, right in zip(proposed, expected))
    assert [np.frombuffer(found, np.int32).tolist() for found in own.encode([word.encode() for word in words])] == expected


def test_null_and_empty_lists_decode_to_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [320, 320])], "k int, ids array<int>")
    found = {row.k: row.back for row in rows.repartition(1).select("k", BpeCodec(spark).decode(F.col("ids")).alias("back")).collect()}
    assert found[1] == found[2] == "" and len(found[3].split()) == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(BpeCodec(spark).encode(F.col("text"))).collect() == []
