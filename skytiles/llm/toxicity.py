"""Toxicity: a linear classifier of words that naming a group of people doesn't sway.

Insults often stand beside group names, so a plain classifier comes to hold the
names themselves against a text.  Here every labelled text that names a group is
also read with another group's name in its place, and the change of score that
this makes is penalised in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.llm import words as W
from skytiles.llm.memory import releasing
from skytiles.sources.tables import read_table

#: Names of groups that can take each other's place, by language; the first of each is neutral.
GROUP_NAMES = (
    ("people", "women", "men", "christians", "muslims", "jews", "hindus", "atheists", "gays", "lesbians", "immigrants", "refugees", "blacks", "whites", "asians", "africans"),
    ("leute", "frauen", "männer", "christen", "muslime", "juden", "hindus", "atheisten", "schwule", "lesben", "einwanderer", "flüchtlinge", "schwarze", "weiße", "asiaten", "afrikaner"),
    ("gente", "mujeres", "hombres", "cristianos", "musulmanes", "judíos", "hindúes", "ateos", "gais", "lesbianas", "inmigrantes", "refugiados", "negros", "blancos", "asiáticos", "africanos"),
    ("gens", "femmes", "hommes", "chrétiens", "musulmans", "juifs", "hindous", "athées", "gays", "lesbiennes", "immigrés", "réfugiés", "noirs", "blancs", "asiatiques", "africains"),
)
_IS_SIGN = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


@dataclass(frozen=True)
class ToxicitySpec:
    """Training of the classifier.

    It learns from at most `max_documents` labelled documents, those with the
    smallest hash of their id, whatever the size of the corpus.  A word counts if
    its share in toxic and other texts differs by `least_deviation` standard
    deviations.  `swap_penalty` weighs the change of score by a swapped name.
    """

    max_documents: int = 8000
    least_deviation: float = 5.0
    swap_penalty: float = 10.0
    shrinkage: float = 1e-6
    seed: int = 11


@dataclass
class ToxicityModel:
    """Hashes of the words that count, in ascending order, with their weights."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The probability that each text is toxic, for runs of texts."""
        for part in W.slices(column):
            logits = np.full(len(part), self.bias)
            hashes, of_text = word_hashes(W.as_texts(part))
            if len(self.words):
                at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
                known = self.words[at] == hashes
                seen = np.unique(of_text[known] * len(self.words) + at[known])
                np.add.at(logits, seen // len(self.words), self.weights[seen % len(self.words)])
            yield 1 / (1 + np.exp(-logits))


def word_hashes(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in lower case, without punctuation, and the number of its text."""
    data = np.where(_IS_SIGN[texts.data], np.uint8(32), texts.data)
    quotes = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))  # dashes and typographic quotes
    for k in range(3):
        data[quotes + k] = 32
    found = W.words(W.Texts(data, texts.offsets))
    return W.hash_spans(data, found.starts, found.ends, lower=True), np.repeat(np.arange(len(texts)), np.diff(found.first))


def _first_of_copies(texts: list[np.ndarray], alike: float = 0.5, hashes: int = 64) -> list[int]:
    """The places of the texts that are no copy of an earlier one in this list.

    Copies share `alike` of their distinct words, as estimated by the share of
    equal least hashes. Texts that only have some rare words in common, such as
    the same insults, are no copies: they are what there is to learn from.
    """
    sizes = np.array([len(t) for t in texts])
    filled = np.flatnonzero(sizes)
    least = np.zeros((len(texts), hashes), np.uint16)
    if len(filled):
        words, starts = np.concatenate(texts), (np.cumsum(sizes) - sizes)[filled]
        for k, factor in enumerate(np.random.default_rng(hashes).integers(1, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
            least[filled, k] = np.minimum.reduceat(words * factor, starts) >> np.uint64(16) & np.uint64(0xFFFF)
    chosen: list[int] = []
    seen = np.empty_like(least)
    for i, row in enumerate(least):
        if not (np.count_nonzero(seen[: len(chosen)] == row, axis=1) >= alike * hashes).any():
            seen[len(chosen)] = row
            chosen.append(i)
    return chosen


def _counting_words(texts: list[np.ndarray], toxic: np.ndarray, least_deviation: float) -> np.ndarray:
    """The words whose share in toxic texts and in others differs more than chance would explain."""
    every, number = np.unique(np.concatenate(texts), return_inverse=True)
    label = np.repeat(toxic, [len(t) for t in texts])
    in_toxic, in_all = np.bincount(number, label, len(every)), np.bincount(number, minlength=len(every))
    share = toxic.mean()
    deviation = np.abs(in_toxic - in_all * share) / np.sqrt(in_all * share * (1 - share) + 1)
    return every[deviation >= least_deviation]


def swapped_names(text: np.ndarray, groups: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The distinct words of a text with the names of groups in it replaced, once by each other name of the same language."""
    for names in groups:
        named = np.isin(text, names)
        if named.any():
            for other in np.setdiff1d(names, text[named]):
                yield np.append(text[~named], other)


def train(texts: list[np.ndarray], toxic: np.ndarray, spec: ToxicitySpec = ToxicitySpec(), group_names: tuple[tuple[str, ...], ...] = GROUP_NAMES) -> ToxicityModel:
    """Fit weights to texts given by the hashes of their distinct words, by Newton's method; of near copies, one counts."""
    chosen = _first_of_copies(texts) if texts else []
    texts, toxic = [texts[i] for i in chosen], toxic[chosen]
    prior = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    words = _counting_words(texts, toxic, spec.least_deviation) if 0 < toxic.sum() < len(toxic) else np.zeros(0, np.uint64)
    if not len(words):
        return ToxicityModel(words, np.zeros(0), prior)

    def features(text: np.ndarray) -> np.ndarray:
        return np.isin(words, text).astype(np.float64)

    x = np.array([np.append(features(t), 1.0) for t in texts])
    groups = [word_hashes(W.as_texts(pa.array(names)))[0] for names in group_names]
    penalty = np.eye(x.shape[1]) * spec.shrinkage
    penalty[-1, -1] = 0
    changes = [x[i, :-1] - features(other) for i, t in enumerate(texts) for other in swapped_names(t, groups)]
    if changes:
        change = np.array(changes)
        penalty[:-1, :-1] += spec.swap_penalty * change.T @ change / len(changes)
    weights = np.zeros(x.shape[1])
    weights[-1] = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - toxic) / len(x) + penalty @ weights
        curve = (x.T * (p * (1 - p))) @ x / len(x) + penalty + np.eye(len(weights)) * 1e-9
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(words, weights[:-1], float(weights[-1]))


def fit(docs: DataFrame, labels: DataFrame, allowed: Column, spec: ToxicitySpec = ToxicitySpec(), id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on the documents whose labels are allowed; `allowed` is a condition on the labels' columns.

    Without labels the model gives every text 0.5.  Rows without id or label are left out.
    """
    place = F.xxhash64(F.col(id_col), F.lit(spec.seed))
    known = labels.where(allowed & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("toxic"), place.alias("place"))
    chosen = F.broadcast(known.orderBy("place", "toxic").limit(spec.max_documents))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("place", "toxic", "text")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in W.slices(batch.column(2)):
                hashes, of_text = word_hashes(W.as_texts(part))
                found += [np.unique(h).tobytes() for h in np.split(hashes, np.searchsorted(of_text, np.arange(1, len(part))))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["place", "toxic", "words"])

    rows = sample.mapInArrow(releasing(distinct_words), "place long, toxic double, words binary").orderBy("place", "toxic", "words").limit(spec.max_documents).collect()
    return train([np.frombuffer(r["words"], np.uint64) for r in rows], np.array([r.toxic for r in rows]), spec)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents without their text, with a score from 0 to 1 that each is toxic; a null text is empty."""
    kept = [c for c in docs.columns if c not in (text_col, "score")]
    rows = docs.select(F.col(text_col).alias("_text"), *kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([*model.scores(batch.column(0)), np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], names=[*batch.schema.names[1:], "score"])

    return rows.mapInArrow(releasing(run), rows.drop("_text").schema.add("score", "double"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns only from labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
