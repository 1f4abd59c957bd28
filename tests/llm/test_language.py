"""Language identification: held-out accuracy, odd texts, and languages that must not be seen."""

import os
import zlib

from pyspark.sql import functions as F

from gridledger.llm import language


def test_held_out_documents_get_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = language.document_language(spark, folder).collect()
    assert len(found) == len(known)
    learned = {known[row.doc_id].lang for row in found if not row.held_out}
    right = []
    for row in found:
        document = known[row.doc_id]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1
        lettered = any(letter.isalpha() for letter in document.text or "")
        assert row.lang_pred in learned if lettered else row.lang_pred == "und"
        if row.held_out and lettered and document.lang is not None:
            right.append(row.lang_pred == document.lang)
    assert len(right) > 100 and sum(right) / len(right) > 0.95


SENTENCES = {"en": "the ship sailed with the morning wind", "de": "das schiff fuhr mit dem morgenwind und der flut",
             "nl": "het schip voer met de ochtendwind mee", "fr": "le navire partit avec le vent du matin",
             "xx": "zuq qaz zuq wex qaz"}


def identified(spark, folder, changed):
    """Results for made-up texts; ``changed`` replaces the language of held-out rows."""
    rows = [(k, f"{text} {k}", name) for k, (name, text) in enumerate([*SENTENCES.items()] * 12)]
    rows = [(k, text, changed if zlib.crc32(str(k).encode()) % 3 == 1 and changed else name) for k, text, name in rows]
    rows += [(200, None, "en"), (201, "", "en"), (202, "123 !?", None), (203, SENTENCES["de"] * 5000, None), (None, SENTENCES["fr"], None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("label", F.lit(3)).write.parquet(f"{folder}/documents.parquet")
    return {row.doc_id: row for row in language.document_language(spark, str(folder)).collect()}, rows


def test_odd_texts_and_languages_of_held_out_rows(spark, tmp_path):
    found, rows = identified(spark, tmp_path / "one", None)
    assert len(found) == len(rows)
    assert all(found[k].lang_pred == name for k, text, name in rows[:60])
    assert [(found[k].lang_pred, found[k].score) for k in (200, 201, 202)] == [("und", 0.0)] * 3
    assert found[203].lang_pred == "de" and found[None].lang_pred == "fr"
    assert identified(spark, tmp_path / "two", "yy")[0] == found


def test_nothing_to_learn_from(spark):
    model = language.fit_languages(iter([(None, "en"), ("12", "de")]))
    assert language.predict(model, "some words") == ("und", 0.0)
    one = language.fit_languages(iter([("some words", "en")]))
    assert language.predict(one, "other words")[0] == "en"
