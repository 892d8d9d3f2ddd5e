"""Byte-level BPE: whole words by a minimal perfect hash, the others by merging over a heap."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from skytiles.llm import words as W
from skytiles.llm.tokens import tokenizer_file
from skytiles.sources.tables import read_table

#: How texts are cut before encoding.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same within a unit, where white space is never followed by a text that it must leave a space to.
_IN_UNIT = PATTERN.replace(r"\s+(?!\S)|", "")
#: White space that isn't a word boundary here; a text that holds any is one unit.
_ODD_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Units that Arrow's pattern matcher cuts as `regex` does; the mark that it puts behind each word isn't among them.
#: Nor is the vertical tab, which Arrow doesn't take for white space.
_PLAIN = "^[\\x01-\\x0a\\x0c-\\x1b\\x20-\\x7f\xa1-\u024f]*$"


#: Merged words that a worker remembers; the frequent ones come early, and the others are merged again.
REMEMBERED = 600_000


class PerfectHash:
    """A minimal perfect hash of 64-bit keys: each of n keys has one of n slots of its own.

    Keys are dealt into buckets.  From the largest bucket down, a displacement
    is looked for that sends all its keys to free slots; single keys get the
    slots left over, written as negative displacements.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.buckets = np.uint64(max(1, n // 3))
        self.moves = np.zeros(int(self.buckets), np.int64)
        self.keys = np.zeros(n, np.uint64)
        self.number = np.zeros(n, np.int64)
        bucket = (keys % self.buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=int(self.buckets))
        starts = np.cumsum(counts) - counts
        free = np.ones(n, bool)
        tries = np.arange(1, 33, dtype=np.int64)
        for b in np.argsort(-counts, kind="stable"):
            members = order[starts[b] : starts[b] + counts[b]]
            if len(members) < 2:
                break
            first = 0
            while True:
                slots = self._slots(keys[members][None, :], tries[:, None] + first, n)
                ok = free[slots].all(axis=1)
                ordered = np.sort(slots, axis=1)
                ok &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if ok.any():
                    break
                first += len(tries)
            found = int(np.argmax(ok))
            self.moves[b] = first + found + 1
            free[slots[found]] = False
            self._put(slots[found], keys, members)
        single = np.flatnonzero(counts == 1)
        slots = np.flatnonzero(free)[: len(single)]
        self.moves[single] = -1 - slots
        self._put(slots, keys, order[starts[single]])

    def _put(self, slots: np.ndarray, keys: np.ndarray, members: np.ndarray) -> None:
        self.keys[slots] = keys[members]
        self.number[slots] = members

    @staticmethod
    def _slots(keys: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
        return (W.mix(keys + moves.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key in the order given, or -1 if it isn't one of them."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        moves = self.moves[(keys % self.buckets).astype(np.int64)]
        slots = np.where(moves < 0, -1 - moves, self._slots(keys, moves, len(self.keys)))
        return np.where(self.keys[slots] == keys, self.number[slots], -1)


def merge(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The tokens of a word: the pair of lowest rank is merged first, the leftmost of equals.

    Parts are linked by the positions where they end and where the one before
    begins; a heap holds the pairs, and those outdated by a merge are skipped.
    """
    n = len(word)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    find = ranks.get
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := find(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle == n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            rank = find(word[i : end[stop]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        left = before[i]
        if left >= 0:
            rank = find(word[left:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, left, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i : end[i]]])
        i = end[i]
    return tuple(out)


class ByteBpe:
    """Encoder and decoder for a file of byte strings and ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        names = list(self.ranks)
        self.numbers = np.array(list(self.ranks.values()), np.int64)
        sizes = np.array([len(t) for t in names])
        ends = np.cumsum(sizes)
        self.whole = PerfectHash(W.hash_spans(np.frombuffer(b"".join(names), np.uint8), ends - sizes, ends))
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.decimal = {rank: str(rank) for rank in self.token}
        self.cut = regex.compile(PATTERN)
        self.merged: dict[bytes, tuple[int, ...]] = {}

    def _merged(self, word: bytes) -> tuple[int, ...]:
        ids = self.merged.get(word)
        if ids is None:
            ids = merge(word, self.ranks)
            if len(self.merged) < REMEMBERED:
                self.merged[word] = ids
        return ids

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of the words that lie at the given places."""
        at = self.whole.find(W.hash_spans(data, starts, ends))
        sizes = np.ones(len(at), np.int64)
        text = data.tobytes()
        others = np.flatnonzero(at < 0)
        found = [self._merged(text[a:b]) for a, b in zip(starts[others].tolist(), ends[others].tolist())]
        sizes[others] = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.repeat(self.numbers[at], sizes)
        ids[np.repeat(at < 0, sizes)] = np.fromiter((i for own in found for i in own), np.int64)
        return ids, sizes

    def _units(self, texts: W.Texts, regular: np.ndarray) -> np.ndarray:
        """Where to cut the texts into units that are encoded alike wherever they stand.

        A unit is a word with the one white space before it, or the white space
        before that.
        """
        spans = W.words(texts)
        row = np.searchsorted(texts.offsets, spans.starts, "right") - 1
        starts = np.maximum(spans.starts - 1, texts.offsets[row])
        return np.unique(np.concatenate([texts.offsets, starts[regular[row]], spans.ends[regular[row]]]))

    def _distinct(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, sizes, places): unit i has the ids of run places[i]."""
        plain = pc.match_substring_regex(units, _PLAIN).to_numpy(zero_copy_only=False)
        marked = pc.replace_substring_regex(units.filter(pa.array(plain)), _IN_UNIT, "\\0\0")
        data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)
        marks = np.flatnonzero(data == 0)
        words = np.diff(np.searchsorted(marks, np.frombuffer(marked.buffers()[1], np.int64)[: len(marked) + 1])) if len(marked) else np.zeros(0, np.int64)
        ids, sizes = self._words(data, np.concatenate([[0], marks[:-1] + 1])[: len(marks)], marks)
        by_hand = [[w.encode() for w in self.cut.findall(u)] for u in units.filter(pa.array(~plain)).to_pylist()]
        ends = np.cumsum([len(w) for own in by_hand for w in own], dtype=np.int64)
        more, more_sizes = self._words(np.frombuffer(b"".join(w for own in by_hand for w in own), np.uint8), np.concatenate([[0], ends])[:-1], ends)
        words = np.concatenate([words, np.array([len(own) for own in by_hand], np.int64)])
        totals = np.concatenate([[0], np.cumsum(np.concatenate([sizes, more_sizes]))])
        last = np.cumsum(words)
        places = np.empty(len(units), np.int64)
        places[np.flatnonzero(plain)] = np.arange(len(marked))
        places[np.flatnonzero(~plain)] = np.arange(len(marked), len(units))
        return np.concatenate([ids, more]), totals[last] - totals[last - words], places

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets) for runs of rows: text i of a run has ids[offsets[i]:offsets[i + 1]]; null is empty."""
        for part in W.slices(column, 6 * W.BLOCK):
            part = part.fill_null("")
            texts = W.as_texts(part)
            regular = pc.invert(pc.match_substring_regex(part, _ODD_SPACE)).to_numpy(zero_copy_only=False)
            bounds = self._units(texts, regular)
            units = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(texts.data)])
            coded = units.dictionary_encode()
            ids, sizes, places = self._distinct(coded.dictionary)
            ids, ends = W.gather_runs(ids, sizes, places[coded.indices.to_numpy(zero_copy_only=False)])
            yield ids, ends[np.searchsorted(bounds, texts.offsets)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


_loaded: dict[str, ByteBpe] = {}


def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a file, made once a worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `tokens`, the token ids; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, ends in byte_bpe(ranks).encode(batch.column(1)):
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(tokens)), tokens], names=["id", "tokens"])
                done += len(tokens)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, ranks: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """One row per list of token ids: its id, tokens and `text`, the bytes they stand for (null: none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_bpe(ranks).decode
        for batch in batches:
            texts = [decode(row.values.to_pylist()) if row.is_valid else None for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["id", "tokens", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("text", BinaryType())])).withColumnRenamed("id", id_col)


def coding_digests(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text and decode it again in one pass: n_tokens, and digests of the ids, as decimals with commas, and of the decoded bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, coder = 0, byte_bpe(ranks)
            for ids, ends in coder.encode(batch.column(1)):
                rows = []
                for a, b in zip(ends[:-1], ends[1:]):
                    own = ids[a:b].tolist()
                    text = ",".join(map(coder.decimal.__getitem__, own))
                    rows.append((len(own), hashlib.sha256(text.encode()).hexdigest(), hashlib.sha256(coder.decode(own)).hexdigest()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(rows)), *columns], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])
                done += len(rows)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    return coding_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
