"""Words, lines and their hashes for a batch of texts, computed over whole Arrow buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All separators are single ASCII bytes, so the work is done on
UTF-8 bytes without decoding.  Hashes are 64-bit: a polynomial over the bytes,
then a mixing step.  Equal strings always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes hashed at once; it bounds the working memory of one batch.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(size, BLOCK), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    codes = _LOWER_CODES if lower else _CODES
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _power_table(b - a + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(codes[data[a:b]] * up[: b - a], out=total[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


@dataclass
class Texts:
    """A run of texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte spans in order; those of text i are numbers first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, size: int = 4 * BLOCK) -> Iterator[pa.Array]:
    """The column in runs of about that many bytes, each of one row at least."""
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else [0]
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + size, "right")) - 1)
        yield column.slice(i, j - i)
        i = j


def words(texts: Texts) -> Spans:
    """The words of each text."""
    gap = np.ones(len(texts.data) + 1, bool)
    np.take(_IS_SPACE, texts.data, out=gap[:-1])
    inner = texts.offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(texts.data))])
    ends_at = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
    starts_at = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
    if not gap[0]:
        starts_at = np.insert(starts_at, 0, 0)
    joined = inner[~gap[inner] & ~gap[inner - 1]]  # a text ends and the next begins without a space
    if len(joined):
        starts_at = np.sort(np.concatenate([starts_at, joined]))
        ends_at = np.sort(np.concatenate([ends_at, joined]))
    return Spans(starts_at, ends_at, np.searchsorted(starts_at, texts.offsets))


def lines(texts: Texts) -> Spans:
    """The lines of each text, cut at newlines; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.offsets[1:], breaks]), kind="stable")
    per_text = np.searchsorted(breaks, texts.offsets[1:]) - np.searchsorted(breaks, texts.offsets[:-1]) + 1
    return Spans(starts, ends, np.concatenate([[0], np.cumsum(per_text)]))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of that many consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def code_points(texts: Texts) -> np.ndarray:
    """For each byte offset, how many code points begin before it."""
    begins = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=begins[1:])
    return begins


def hash_runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each run hashes[first:last] of word hashes, by its words in order."""
    up, down = _power_table(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))


def gather_runs(flat: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of `flat`, which holds one of each size in order, put together by their numbers; also where each begins and the end."""
    starts = np.cumsum(sizes) - sizes
    ends = np.concatenate([[0], np.cumsum(sizes[at])])
    take = np.repeat((starts[at] - ends[:-1]).astype(np.int32), sizes[at])
    take += np.arange(ends[-1], dtype=np.int32)
    return flat[take], ends
