"""Token shards: what is read back is what the tokenizers library gives."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from gridledger.llm import token_files
from gridledger.llm.bpe import tokenizer_path


def test_written_tokens_come_back_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_file(tokenizer_path())
    start = 0
    found = {row.doc_id: row for row in token_files.token_index(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 40)
    rows = [(k, f"word {k} here") for k in range(50)] + [(None, "no id"), (60, None), (61, ""), (61, "twice")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_tokens(table, f"{tmp_path}/some")
    everything = token_files.read_tokens(spark, f"{tmp_path}/some").collect()
    assert len(everything) == len(rows)
    one = token_files.read_tokens(spark, f"{tmp_path}/some", doc_id=33).collect()
    assert one == [row for row in everything if row.doc_id == 33] and len(one) == 1
    token_files.write_tokens(table.limit(0), f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").collect() == []


def test_dictionary_samples_reach_the_end_of_long_documents():
    ids = np.arange(100_003, dtype="<u4")
    sample = np.frombuffer(token_files.spread(ids.tobytes()), "<u4")
    assert len(sample) == token_files.SAMPLE_BYTES // 4 and (sample[0], sample[-1]) == (0, 100_002)
    assert np.diff(sample.astype(np.int64)).max() < 4_000
    assert token_files.spread(ids[:9].tobytes()) == ids[:9].tobytes()
