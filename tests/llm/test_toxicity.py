"""Toxicity by held-out labels, and by texts made up for the test in which insults stand beside group names."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skytiles.llm import words as W
from skytiles.llm.toxicity import ToxicitySpec, document_toxicity, fit, score_toxicity, train, word_hashes


def _scores(model, texts):
    return np.concatenate(list(model.scores(pa.array(texts, pa.string()))))


def _words(text):
    return np.unique(word_hashes(W.as_texts(pa.array([text])))[0])


def test_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out")
    rows = found.select("score", "predicted", "toxic").collect()
    predicted = [r.toxic for r in rows if r.predicted]
    assert all(0 <= r.score <= 1 for r in rows)
    assert len(predicted) >= 5 and np.mean(predicted) >= 0.9


def test_group_names_dont_count():
    rng = random.Random(1)
    filler = [f"word{i}" for i in range(200)]
    def text(*extra):
        return " ".join(rng.sample(filler, 12) + list(extra))
    # most toxic texts name one group; few others do
    toxic = [text("idiots", *["muslims"] * (i % 10 < 9)) for i in range(300)]
    fine = [text(*["muslims"] * (i % 30 == 0), *["women"] * (i % 7 == 0)) for i in range(900)]
    texts, labels = [_words(t) for t in toxic + fine], np.repeat([1.0, 0.0], [300, 900])
    labels[::25] = 1 - labels[::25]  # some labels are wrong
    fair, plain = train(texts, labels), train(texts, labels, ToxicitySpec(swap_penalty=0.0))
    neutral, women, insult = "many muslims live in this town", "many women live in this town", "Such IDIOTS, these women!"
    before, after = _scores(plain, [neutral, women]), _scores(fair, [neutral, women, insult])
    assert before[0] - before[1] > 0.05 and abs(after[0] - after[1]) < 0.01
    assert after[0] < 0.2 and after[2] > 0.7


def test_texts_with_the_same_rare_insults_are_no_copies():
    # made up for the test: an insult with many endings, each of them rare
    rng = random.Random(2)
    filler, insults = [f"word{i}" for i in range(3000)], [f"blockhead{i}" for i in range(20)]
    def text(toxic):
        return " ".join(rng.sample(filler, 60) + rng.sample(insults, 4) * toxic)
    labels = np.array([float(i % 20 == 0) for i in range(2000)])
    texts = [text(int(label)) for label in labels]
    copies = [f"{texts[0]} again{i}" for i in range(300)]
    model = train([_words(t) for t in texts + copies], np.append(labels, np.zeros(300)))  # the copies' labels are wrong
    assert (_scores(model, [text(1) for _ in range(100)]) >= 0.7).mean() >= 0.95
    assert (_scores(model, [text(0) for _ in range(100)]) < 0.3).all()


def test_odd_rows(spark):
    odd = ["you FOOL", None, "", "fine", "“fool”", "x " * 300_000 + "fool", None]
    rows = [(i, t) for i, t in enumerate(odd)] + [(0, "you FOOL"), (None, "fine")]
    rows += [(100 + i, f"own{i} {'fool' if i % 4 == 0 else 'friend'} other{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (100, None), (3, 0), (3, 0)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit(docs, labels, F.lit(True))).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert {r.doc_id for r in scored if r.score > 0.7} == {0, 4, 5, *range(100, 300, 4)}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit(docs, labels, F.lit(True))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.5]
    assert score_toxicity(docs.limit(0), model).count() == 0
