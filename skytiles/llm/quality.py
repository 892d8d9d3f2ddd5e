"""Quality rules: repetition within a document, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytiles.llm import words as W
from skytiles.llm.memory import releasing
from skytiles.llm.near_duplicates import NearDuplicateSpec, band_keys, hash_factors, least_hashes, likely_copies, pack_bits, shingle_sets
from skytiles.session import written
from skytiles.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: How near copies are told when the documents of a line are counted: by signatures alone.
COPIES = NearDuplicateSpec(shingle=2, bands=12, rows=4)
#: Most boilerplate lines sent to every task, 8 bytes each.
MOST_SENT = 1 << 20
_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[list(SYMBOLS)] = 1


@dataclass(frozen=True)
class QualitySpec:
    """Limits of the rules.

    A line is boilerplate if at least `line_documents` documents of its host
    hold it, however many the host has; a group of near copies counts once, so
    copies don't turn an article into boilerplate.  A document needs `min_words`
    words, also after such lines are taken out, and at most `repeat_percent`
    percent of its words may lie in repeated runs of five words.
    """

    min_words: int = 10
    repeat_percent: int = 20
    line_documents: int = 10


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _line_hashes(texts: W.Texts, words: W.Spans, lines: W.Spans) -> tuple[np.ndarray, np.ndarray]:
    """For each line a hash of its lower-cased words, whatever the white space, and its number of words."""
    hashes = W.hash_spans(texts.data, words.starts, words.ends, lower=True)
    first = np.searchsorted(words.starts, lines.starts)
    last = np.searchsorted(words.starts, lines.ends)
    return W.hash_runs(hashes, first, last), last - first


def _line_keys(texts: W.Texts, words: W.Spans, lines: W.Spans, hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line a hash of its host and words, and its number of words."""
    hashes, counts = _line_hashes(texts, words, lines)
    return W.mix(hashes ^ np.repeat(hosts, np.diff(lines.first))), counts


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each text, and a signature by which near copies are told."""
    factors = hash_factors(COPIES.hashes)
    for batch in batches:
        done = 0
        for part in W.slices(batch.column(2)):
            texts = W.as_texts(part)
            words, lines = W.words(texts), W.lines(texts)
            hosts = batch.column(1).slice(done, len(part))
            keys, counts = _line_keys(texts, words, lines, _numbers(hosts))
            distinct = [np.unique(keys[a:b][counts[a:b] > 0]).view(np.int64) for a, b in zip(lines.first[:-1], lines.first[1:])]
            minima = np.array([least_hashes(s, factors) for s in shingle_sets(part, COPIES.shingle)])
            lists = (distinct, list(band_keys(minima, COPIES).view(np.int64)), list(pack_bits(minima).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], names=["id", "lines", "bands", "signature"])
            done += len(part)


def _keys(text_col: str, host_col: str) -> list[Column]:
    """Hashes of a document's host and text, and of its host."""
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    return [F.xxhash64(host, F.col(text_col)), F.xxhash64(host)]


def boilerplate(docs: DataFrame, spec: QualitySpec, text_col: str = "text", host_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The keys of all lines over the limit, and (id, line) for the texts that hold lines which may be over it.

    Texts are read once. After that only hashes are moved, and only texts that
    hold a line of many documents are searched for near copies.
    """
    text_key, host_key = _keys(text_col, host_col)
    rows = docs.select(text_key.alias("id"), host_key.alias("host"), F.col(text_col).alias("text"))
    found = written(rows.mapInArrow(releasing(_described), "id long, lines array<long>, bands array<long>, signature array<long>"), "described-texts")
    lines = found.select("id", F.explode("lines").alias("line"))
    frequent = written(lines.groupBy("line").count().where(F.col("count") >= spec.line_documents).select("line"), "frequent-lines")
    held = written(lines.join(frequent, "line").distinct(), "frequent-lines-held")
    signed = found.join(held.select("id").distinct(), "id", "left_semi").select("id", "bands", "signature").dropDuplicates(["id"])
    copies = written(likely_copies(written(signed, "copy-signatures"), COPIES), "near-copies")
    groups = held.join(copies.withColumnRenamed("node", "id"), "id", "left").select("line", F.coalesce("component", "id").alias("copies")).distinct()
    over = groups.groupBy("line").count().where(F.col("count") >= spec.line_documents).select("line")
    return written(over, "boilerplate-lines"), held


def judge_texts(docs: DataFrame, spec: QualitySpec, text_col: str, host_col: str, judged: Callable[[pa.RecordBatch, dict[str, np.ndarray], list[str | None]], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply `judge` to all documents and make the result from each run of rows, their figures and their cleaned texts.

    Up to MOST_SENT boilerplate lines go to every task; if there are more, each
    text is joined with its own.
    """
    over, held = boilerplate(docs, spec, text_col, host_col)
    text_key, host_key = _keys(text_col, host_col)
    names = ["_lines", "_host"]
    while set(names) & set(docs.columns):
        names = [f"_{n}" for n in names]
    rows, sent = docs.withColumn(names[1], host_key), None
    if over.count() <= MOST_SENT:
        sent = np.sort(_numbers(over.toArrow().column(0).combine_chunks()))
        rows = rows.withColumn(names[0], F.lit(None).cast("array<long>"))
    else:
        known = held.join(over, "line").groupBy("id").agg(F.collect_list("line").alias(names[0])).withColumnRenamed("id", "_id")
        rows = rows.join(written(known, "boilerplate-held"), text_key == F.col("_id"), "left")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in W.slices(batch.column(at)):
                rows = batch.slice(done, len(part))
                done += len(part)
                own = np.unique(_numbers(rows.column(rows.num_columns - 1).flatten())) if sent is None else sent
                figures, cleaned = judge(part, _numbers(rows.column(rows.num_columns - 2)), own, spec)
                yield judged(rows.select(range(rows.num_columns - 2)), figures, cleaned)

    return rows.select(*docs.columns, names[1], names[0]).mapInArrow(releasing(run), schema)


def judge(column: pa.Array, hosts: np.ndarray, over: np.ndarray, spec: QualitySpec) -> tuple[dict[str, np.ndarray], list[str | None]]:
    """The figures of each text, and the texts without the lines whose keys are in `over` (None: nothing to take out)."""
    texts = W.as_texts(column)
    words, lines = W.words(texts), W.lines(texts)
    hashes = W.hash_spans(texts.data, words.starts, words.ends)
    line_keys, line_words = _line_keys(texts, words, lines, hosts)
    boilerplate = np.isin(line_keys, over) & (line_words > 0)
    exact = W.hash_spans(texts.data, lines.starts, lines.ends)
    points = W.code_points(texts)
    n_words = np.diff(words.first)
    repeated = np.zeros(len(texts), np.int64)
    again = np.zeros(len(texts), np.int64)
    left = n_words.copy()
    cleaned: list[str | None] = [None] * len(texts)
    for i in range(len(texts)):
        runs = W.windows(hashes[words.first[i] : words.first[i + 1]], WINDOW)
        ordered = np.sort(runs)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            edge = np.zeros(n_words[i] + 1, np.int64)
            at = np.flatnonzero(np.isin(runs, twice))
            edge[at] += 1
            edge[at + WINDOW] -= 1
            repeated[i] = np.count_nonzero(np.cumsum(edge))
        a, b = lines.first[i], lines.first[i + 1]
        full = line_words[a:b] > 0
        again[i] = full.sum() - len(np.unique(exact[a:b][full]))
        gone = boilerplate[a:b]
        if gone.any():
            left[i] -= line_words[a:b][gone].sum()
            kept = [texts.data[s:e].tobytes() for s, e in zip(lines.starts[a:b][~gone], lines.ends[a:b][~gone])]
            cleaned[i] = b"\n".join(kept).decode()
    failed = (n_words < spec.min_words) | (100 * repeated > spec.repeat_percent * n_words)
    figures = {
        "n_words": n_words,
        "word_chars": _sums(points[words.ends] - points[words.starts], words.first),
        "n_symbols": _sums(_IS_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": again,
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & (left >= spec.min_words),
    }
    return figures, cleaned


def quality_figures(docs: DataFrame, spec: QualitySpec = QualitySpec(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document with the figures and verdicts of `judge`.

    A null or empty text has no words and fails the base rules.  Documents
    without a host form one host of their own.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]

    def judged(rows: pa.RecordBatch, figures: dict[str, np.ndarray], cleaned: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(figures[n]) for n in names)], names=["id", *names])

    kinds = ", ".join(f"{n} {'boolean' if n in ('base_failed', 'kept') else 'long'}" for n in names)
    found = judge_texts(rows, spec, "text", "host", judged, f"id {rows.schema['id'].dataType.simpleString()}, {kinds}")
    return found.withColumnRenamed("id", id_col)


def quality_filter(docs: DataFrame, spec: QualitySpec = QualitySpec(), text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, all columns, with boilerplate lines taken out of their texts."""
    at = docs.columns.index(text_col)

    def judged(rows: pa.RecordBatch, figures: dict[str, np.ndarray], cleaned: list[str | None]) -> pa.RecordBatch:
        columns = rows.columns
        if any(c is not None for c in cleaned):
            columns[at] = pa.array([t if c is None else c for c, t in zip(cleaned, columns[at].to_pylist())], columns[at].type)
        return pa.RecordBatch.from_arrays(columns, names=rows.schema.names).filter(pa.array(figures["kept"]))

    return judge_texts(docs, spec, text_col, host_col, judged, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdicts of the documents; a document's source is its host."""
    return quality_figures(read_table(spark, data_dir, "documents"))
