"""Language identification: averaged hashed subword embeddings under a linear softmax, with calibrated rejection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.llm import words as W
from skytiles.llm.memory import releasing
from skytiles.sources.tables import read_table

UNDETERMINED = "und"
_FOLD = W._LOWER.astype(np.uint8)
_FOLD[list(W.SPACES)] = 32
_ASCII_LETTER = np.zeros(256, np.int64)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = 1


@dataclass(frozen=True)
class LanguageSpec:
    """Size and training of the model.

    Training uses at most `max_documents` labelled documents, those with the
    smallest hash of their id, whatever the size of the corpus; a fifth of them
    only calibrates.  `false_rejections` is the share of right predictions that
    the confidence limit may reject there.
    """

    buckets: int = 1 << 14
    dimensions: int = 16
    subwords: tuple[int, ...] = (2, 3, 4)
    max_documents: int = 3000
    epochs: int = 12
    batch: int = 32
    rate: float = 2.0
    false_rejections: float = 0.001
    seed: int = 5


@dataclass
class LanguageModel:
    """Languages, each bucket's share in each language's logit, and the calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float
    spec: LanguageSpec

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax((features @ self.table + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def subword_counts(texts: W.Texts, spec: LanguageSpec) -> Iterator[np.ndarray]:
    """How often each bucket occurs among a text's subwords: byte runs of the given lengths, in lower case."""
    data = _FOLD[texts.data].astype(np.uint32)
    shift = np.uint32(32 - int(spec.buckets).bit_length() + 1)
    hashed = []
    for n in spec.subwords:
        code = np.full(max(0, len(data) - n + 1), n, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) ^ data[k : k + len(code)]
        hashed.append((code * np.uint32(0x9E3779B1) >> shift).astype(np.int32))
    for a, b in zip(texts.offsets[:-1], texts.offsets[1:]):
        yield np.bincount(np.concatenate([h[a : max(a, b - n + 1)] for n, h in zip(spec.subwords, hashed)]), minlength=spec.buckets)


def has_letter(texts: W.Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    total = np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data])])
    found = total[texts.offsets[1:]] > total[texts.offsets[:-1]]
    for i in np.flatnonzero(~found):
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
        found[i] = not text.isascii() and re.search(r"[^\W\d_]", text) is not None
    return found


def train(features: np.ndarray, labels: list[str], spec: LanguageSpec) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then temperature and confidence limit on the rest."""
    languages = sorted(set(labels))
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    rng = np.random.default_rng(spec.seed)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = rng.normal(0, 0.1, (spec.buckets, spec.dimensions)).astype(np.float32)
    weights = np.zeros((spec.dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(spec.epochs):
        rate = spec.rate * (1 - epoch / spec.epochs)
        shuffled = rng.permutation(used)
        for i in range(0, len(shuffled), spec.batch):
            rows = shuffled[i : i + spec.batch]
            x = features[rows].astype(np.float32)
            seen = np.flatnonzero(x.any(axis=0))
            x = x[:, seen]
            hidden = x @ embeddings[seen]
            error = (softmax(hidden @ weights + bias) - target[rows]) / len(rows)
            embeddings[seen] -= rate * 50 * (x.T @ (error @ weights.T))
            weights -= rate * (hidden.T @ error)
            bias -= rate * 0.1 * error.sum(axis=0)
    model = LanguageModel(languages, embeddings @ weights, bias, 1.0, 0.0, spec)
    if len(held):
        truth = target[held].argmax(axis=1)
        logits = features[held].astype(np.float32) @ model.table + bias
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-9).mean() for t in np.geomspace(0.05, 5, 40)}
        model.temperature = float(min(loss, key=loss.get))
        p = softmax(logits / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        model.least_score = float(min(0.5, np.quantile(right, spec.false_rejections))) if len(right) else 0.0
    return model


def fit(docs: DataFrame, allowed: Column, spec: LanguageSpec = LanguageSpec(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on the allowed, labelled documents; None if there are none."""
    labelled = docs.where(allowed & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    place = F.xxhash64(F.col(id_col), F.lit(spec.seed))
    chosen = sorted(r[0] for r in labelled.select(place.alias("place")).orderBy("place").limit(spec.max_documents).collect())
    if not chosen:
        return None
    sample = labelled.where(place <= chosen[-1]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), place.alias("place"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part in W.slices(batch.column(1)):
                for counts in subword_counts(W.as_texts(part), spec):
                    at = np.flatnonzero(counts)
                    out.append((at.astype(np.uint16).tobytes(), (counts[at] / max(1, counts.sum())).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.binary())], names=["lang", "place", "at", "share"])

    rows = sorted(sample.mapInArrow(releasing(count), "lang string, place long, at binary, share binary").collect(), key=lambda r: (r.place, r.lang, r.at))[: spec.max_documents]
    features = np.zeros((len(rows), spec.buckets), np.float16)
    for i, row in enumerate(rows):
        features[i, np.frombuffer(row["at"], np.uint16)] = np.frombuffer(row["share"], np.float32)
    return train(features, [r.lang for r in rows], spec)


def predict(column: pa.Array, model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """The language and score of each text; `und` with score 0 for a text without letters."""
    names, scores = [], []
    for part in W.slices(column):
        texts = W.as_texts(part)
        readable = has_letter(texts)
        if model is None:
            names += [UNDETERMINED] * len(texts)
            scores += [0.0] * len(texts)
            continue
        table = np.ascontiguousarray(model.table.T)
        logits = np.array([table @ c.astype(np.float32) / max(1, c.sum()) for c in subword_counts(texts, model.spec)]).reshape(len(texts), -1)
        p = softmax((logits + model.bias) / model.temperature)
        best = p.argmax(axis=1)
        names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, readable)]
        scores += np.where(readable, p.max(axis=1), 0.0).tolist()
    return names, np.array(scores, float)


def languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The documents without their text, with lang_pred, score and accepted: whether the score reaches the calibrated limit.

    Null, empty and letterless texts are `und`, never accepted.
    """
    least = model.least_score if model else 0.0
    rows = docs.select(F.col(text_col).alias("_text"), *(F.col(c) for c in docs.columns if c != text_col))
    kept = [f for f in rows.schema.fields[1:] if f.name not in ("lang_pred", "score", "accepted")]
    rows = rows.select("_text", *(f.name for f in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(0), model)
            accepted = [n != UNDETERMINED and s >= least for n, s in zip(names, scores)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], names=[*batch.schema.names[1:], "lang_pred", "score", "accepted"])

    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(releasing(run), schema)


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The documents whose language is predicted with enough confidence, all columns as they are."""
    at = docs.columns.index(text_col)
    least = model.least_score if model else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch.column(at), model)
            yield batch.filter(pa.array([n != UNDETERMINED and s >= least for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(releasing(run), docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all, by its id's checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns only from labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, ~held_out())
    return languages(docs.select("doc_id", "text"), model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
