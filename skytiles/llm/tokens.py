"""Token ids of whole texts from a word-level tokenizer file, for Arrow columns of texts."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytiles.llm import words as W

#: Chunks that normalising only lower-cases: printable ASCII and Latin-1.
PLAIN = "^[\\x21-\\x7e\u00a1-\u00ff]*$"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_values() -> dict[str, int]:
    """The byte for which each character stands in the vocabulary: itself if printable, else those from 256 on in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return {chr(b if b in printable else next(rest)): b for b in range(256)}


class WordTokenizer:
    """Encodes texts by a BPE tokenizer file with word ends, each distinct chunk between white space once a batch.

    The tokenizer must split at white space and drop it, so that chunks don't
    influence each other.  The tokenizers library loads the file and encodes
    the chunks with characters that normalising may change.  The rest, nearly
    all, are lower-cased and cut by PATTERN, and the file's merges run in
    tiktoken, several times as fast: a space after each piece stands for the
    end of a word, and merging it to the last byte comes first.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    WORD_END = "</w>"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(self.tokenizer.to_str())["model"]
        value = _byte_values()

        def as_bytes(name: str) -> bytes:
            word = name.removesuffix(self.WORD_END)
            return bytes(value[c] for c in word) + b" " * (word != name)

        order = [bytes([b]) for b in range(256)] + [bytes([b]) + b" " for b in range(256)]
        order += ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
        ranks: dict[bytes, int] = {}
        for token in order:
            ranks.setdefault(as_bytes(token) if isinstance(token, str) else token, len(ranks))
        self.merges = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.zeros(len(ranks), np.uint32)
        for name, number in model["vocab"].items():
            if set(name.removesuffix(self.WORD_END)) <= value.keys() and as_bytes(name) in ranks:
                self.ids[ranks[as_bytes(name)]] = number
        self.newline = ranks[b"\n"]

    def distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of texts without ASCII white space."""
        plain = pc.match_substring_regex(chunks, PLAIN)
        pieces = pc.replace_substring_regex(pc.utf8_lower(pc.if_else(plain, chunks, pa.scalar("", chunks.type))), self.PATTERN, r"\0 ")
        lines = pc.binary_join_element_wise(pieces, *(pa.scalar(x, chunks.type) for x in ("", "\n")))
        text = lines.buffers()[2].to_pybytes() if len(lines) else b""
        found = np.array(self.merges.encode_ordinary(text.decode()), np.int32)
        ends = np.flatnonzero(found == self.newline)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = self.ids[found[found != self.newline]]
        others = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        if len(others):
            own = [e.ids for e in self.tokenizer.encode_batch(chunks.take(pa.array(others)).to_pylist(), add_special_tokens=False)]
            places = np.repeat(np.cumsum(sizes)[others], [len(x) for x in own])
            sizes[others] = [len(x) for x in own]
            ids = np.insert(ids, places, np.array([k for x in own for k in x], np.uint32))
        return ids, sizes

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets) for runs of rows: text i of a run has ids[offsets[i]:offsets[i + 1]]; null is empty."""
        for part in W.slices(column, 12 * W.BLOCK):
            chunks = pc.ascii_split_whitespace(part.fill_null(""))
            coded = chunks.flatten().dictionary_encode()
            flat, sizes = self.distinct(coded.dictionary)
            ids, ends = W.gather_runs(flat, sizes, coded.indices.to_numpy(zero_copy_only=False))
            yield ids, ends[np.asarray(chunks.offsets) - chunks.offsets[0].as_py()]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once a worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
