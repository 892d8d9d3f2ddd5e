"""Language identification by accuracy on documents that it didn't learn from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skytiles.llm.language import document_languages, fit, held_out, keep_known_languages, languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, total, kept = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.sum(F.col("accepted").cast("int"))).first()
    assert total > 100 and right / total >= 0.95 and kept / total >= 0.98


def test_odd_texts(spark):
    rows = [(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "en"), (4, "", None), (5, "12 !?", "fr"), (6, "Привет", None), (7, "é", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = fit(docs, F.lit(True))
    found = {r.doc_id: r for r in languages(docs, model).collect()}
    assert [found[i].lang_pred == "und" for i in range(1, 8)] == [False, False, True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert keep_known_languages(docs, model).columns == docs.columns


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert fit(docs, ~held_out()) is None
    assert [r.lang_pred for r in languages(docs, None).collect()] == ["und"]
