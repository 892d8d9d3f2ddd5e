"""The corpus pipeline: each stage's decisions take effect, and clean documents get through."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    sizes, columns = [docs.count()], docs.columns
    for name, stage in STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] > 0.6 * sizes[0]
    packed = STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == sizes[3]


def test_odd_rows(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "only a few words", "en", None, 3), (2, "only a few words", "en", None, 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
