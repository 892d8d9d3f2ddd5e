"""Packing: the pieces are those of the tokenizers library, and the sequences hold each once without gaps."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from skytiles.llm.packing import PackingSpec, best_fit, complete_bins, pack, token_pieces
from skytiles.llm.tokens import tokenizer_file


def test_search_beats_best_fit_and_keeps_every_size():
    sizes = [6, 6, 4, 4, 3, 3, 2, 2]  # best fit needs an optimal 3 of 10, with 30 in all
    assert len(complete_bins(sizes, 10, 1000)) == 3
    rng = np.random.default_rng(0)
    better = 0
    for _ in range(40):
        sizes = rng.integers(15, 60, 40).tolist()
        found = complete_bins(sizes, 100, 3000)
        assert sorted(x for b in found for x in b) == sorted(sizes) and max(map(sum, found)) <= 100
        assert len(found) <= len(best_fit(sizes, 100))
        better += len(found) < len(best_fit(sizes, 100))
    assert better


def _fewest_bins(sizes, capacity):
    """The least number of bins, from the fewest bins and then the least fill of the last one for every subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        ways = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                bins, last = best[subset ^ 1 << i]
                ways.append((bins, last + size) if last + size <= capacity else (bins + 1, size))
        best.append(min(ways))
    return best[-1][0]


def test_small_cases_need_the_fewest_bins():
    assert len(complete_bins([33, 26, 17, 31, 15, 18, 29, 39, 18, 56, 18], 100, 100_000)) == 3
    rng = np.random.default_rng(5)
    for case in range(150):
        sizes = rng.integers(*[(15, 60), (1, 40), (20, 100), (30, 36)][case % 4], 11).tolist()
        found = complete_bins(sizes, 100, 100_000)
        assert sorted(x for b in found for x in b) == sorted(sizes) and max(map(sum, found)) <= 100
        assert len(found) == _fewest_bins(sizes, 100), sizes


def test_pieces_and_sequences(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"Wörd{rng.integers(50)}." for _ in range(rng.integers(1, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "long text " * 900), (304, "x"), (304, "x"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, length string")
    path, spec = tokenizer_file("word_bpe_49k.json"), PackingSpec(length=256, group=64)
    found = pack(token_pieces(docs, path, spec), spec).collect()
    library = Tokenizer.from_file(path)
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want += [(i, k // 256, k, len(ids[k : k + 256]), zlib.crc32(np.array(ids[k : k + 256], "<u4"))) for k in range(0, len(ids), 256)]
    assert sorted(tuple(r)[:5] for r in found if r.doc_id is not None) == sorted(w for w in want if w[0] is not None)
    bins = defaultdict(list)
    for r in found:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(bins) <= sum(w[3] for w in want) / 256 * 1.05 + 6


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"))).count() == 0
