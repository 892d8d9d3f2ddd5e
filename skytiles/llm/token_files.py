"""Token ids in compressed files that can be searched in place: one wavelet matrix per file.

A file holds the ids of consecutive documents as bit planes, from the highest
bit to the lowest; below each plane the ids are stably parted by that bit.
With the number of ones before each block of a plane this gives, without
unpacking the file, the token at any place, the count of a token up to any
place, and the place of its k-th occurrence.

    8 bytes     MAGIC
    blocks      of each plane in turn, BLOCK bits each, compressed one by one
    documents   their ids and first tokens, compressed
    header      JSON: sizes and the table of blocks, compressed
    16 bytes    length of the header, MAGIC
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytiles.llm.files import open_for_reading, open_for_writing
from skytiles.llm.tokens import tokenizer_file, word_tokenizer
from skytiles.session import new_output_dir, written
from skytiles.sources.tables import read_table

MAGIC = b"WAVELET1"
BLOCK = 1 << 19
#: Tokens after which a file is closed; a document is never cut.
FILE_TOKENS = 4_000_000


def write_tokens(out, ids: np.ndarray, documents: np.ndarray, starts: np.ndarray) -> None:
    """Write one file: the ids of its documents in order, with each document's id and first token."""
    pack = zstandard.ZstdCompressor(level=1).compress
    levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    out.write(MAGIC)
    at, planes = len(MAGIC), []
    sequence = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    for level in range(levels - 1, -1, -1):
        ones = (sequence >> level & 1).astype(bool)
        blocks, before = [], 0
        for i in range(0, len(ones), BLOCK):
            part = ones[i : i + BLOCK]
            data = pack(np.packbits(part).tobytes())
            out.write(data)
            blocks.append((at, len(data), before))
            at += len(data)
            before += int(np.count_nonzero(part))
        planes.append({"zeros": len(ones) - before, "blocks": blocks})
        sequence = np.concatenate([sequence[~ones], sequence[ones]])
    table = pack(np.concatenate([np.asarray(documents, "<i8"), np.asarray(starts, "<i8")]).tobytes())
    out.write(table)
    header = pack(json.dumps({"tokens": len(ids), "documents": [at, len(table)], "planes": planes}).encode())
    out.write(header)
    out.write(len(header).to_bytes(8, "little") + MAGIC)


class TokenFile:
    """Reads a file of `write_tokens` by ranges."""

    def __init__(self, source):
        self.source = source
        self.unpack = zstandard.ZstdDecompressor().decompress
        size = source.size()
        tail = self._range(size - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:8], "little")
        header = json.loads(self.unpack(self._range(size - 16 - length, length)))
        self.tokens, self.planes = header["tokens"], header["planes"]
        table = np.frombuffer(self.unpack(self._range(*header["documents"])), "<i8")
        self.documents, self.starts = table[: len(table) // 2], table[len(table) // 2 :]
        self._bits = lru_cache(64)(self._read_bits)

    def __len__(self) -> int:
        return self.tokens

    def _range(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(length)

    def _read_bits(self, plane: int, block: int) -> np.ndarray:
        at, length, _ = self.planes[plane]["blocks"][block]
        count = min(BLOCK, self.tokens - block * BLOCK)
        return np.unpackbits(np.frombuffer(self.unpack(self._range(at, length)), np.uint8), count=count)

    def _ones(self, plane: int, place: int) -> int:
        """Ones of a plane before a place."""
        block, rest = divmod(place, BLOCK)
        if block == len(self.planes[plane]["blocks"]):
            return self.tokens - self.planes[plane]["zeros"]
        return self.planes[plane]["blocks"][block][2] + (int(np.count_nonzero(self._bits(plane, block)[:rest])) if rest else 0)

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        token = 0
        for k, plane in enumerate(self.planes):
            bit = int(self._bits(k, place // BLOCK)[place % BLOCK])
            ones = self._ones(k, place)
            place = plane["zeros"] + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _narrow(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before `end` stand below the last plane."""
        low, high = 0, end
        if token >> len(self.planes):
            return 0, 0
        for k, plane in enumerate(self.planes):
            a, b = self._ones(k, low), self._ones(k, high)
            low, high = (plane["zeros"] + a, plane["zeros"] + b) if token >> (len(self.planes) - 1 - k) & 1 else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before a place, by default in the file."""
        low, high = self._narrow(token, self.tokens if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, from 0."""
        low, high = self._narrow(token, self.tokens)
        if not 0 <= k < high - low:
            raise IndexError(k)
        place = low + k
        for p in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - p) & 1
            place = self._select(p, bit, place - self.planes[p]["zeros"] * bit)
        return place

    def _select(self, plane: int, bit: int, k: int) -> int:
        blocks = self.planes[plane]["blocks"]
        before = np.array([b[2] for b in blocks])
        if not bit:
            before = np.arange(len(blocks)) * BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._bits(plane, block) == bit)[k - before[block]])

    def ids(self) -> np.ndarray:
        """All ids in order, put together from the lowest plane up."""
        sequence = np.zeros(self.tokens, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.concatenate([self._read_bits(k, b) for b in range(len(self.planes[k]["blocks"]))] or [np.zeros(0, np.uint8)]).astype(bool)
            upper = np.empty_like(sequence)
            upper[~ones] = sequence[: self.planes[k]["zeros"]]
            upper[ones] = sequence[self.planes[k]["zeros"] :] | sequence.dtype.type(1 << (len(self.planes) - 1 - k))
            sequence = upper
        return sequence


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' ids in ascending order of document id; returns one row per file.

    The rows say what a file holds: path, first (its place in the order) and
    tokens.  A null or empty text has the end id only.  Rows without an id go
    first, under the id -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        names: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            out, path = open_for_writing(folder, ".tokens")
            lengths, documents = np.concatenate(sizes), np.concatenate(names)
            with out:
                write_tokens(out, np.concatenate(kept), documents, np.cumsum(lengths) - lengths)
            row = [[path], [int(documents[0])], [int(lengths.sum())]]
            for x in (kept, names, sizes):
                x.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["path", "first", "tokens"])

        for batch in batches:
            done = 0
            for ids, ends in word_tokenizer(tokenizer).encode(batch.column(1)):
                n = len(ends) - 1
                kept.append(np.insert(ids, ends[1:], end_id).astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32))
                sizes.append(np.diff(ends) + 1)
                names.append(batch.column(0).slice(done, n).to_numpy(zero_copy_only=False))
                done += n
                if sum(map(len, kept)) >= FILE_TOKENS:
                    yield flush()
        if kept:
            yield flush()

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(run, "path string, first long, tokens long").withColumn("number", F.monotonically_increasing_id())
    return written(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: id, start (ids of all documents before it), n_tokens and a checksum of its ids."""
    # one narrow row per file of millions of tokens: a single window is enough for the running total
    placed = files.withColumn("before", F.sum("tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)))
    placed = written(placed.select("path", F.coalesce("before", F.lit(0)).alias("before")), "token-file-places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_for_reading(path) as source:
                    file = TokenFile(source)
                    ids = file.ids().astype("<u4")
                ends = np.append(file.starts[1:], len(ids))
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(file.starts, ends)]
                columns = (file.documents, file.starts + before, ends - file.starts, crc)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, placed.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' tokens to searchable files and read each document's place and checksum back."""
    docs = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, new_output_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json")))
