"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from skytiles.llm import near_duplicates as N


def brute_force(rows, size, percent):
    sets, parent = {}, {}
    for doc_id, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        k = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
        parent[doc_id] = doc_id

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited_copies(seed=3):
    """Texts made up for the test: copies with growing numbers of changed words, and odd rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for family in range(6):
        base = [f"w{x}" for x in rng.integers(0, 5000, 80)]
        for copy in range(25):
            text = list(base)
            for at in rng.integers(0, 80, rng.integers(0, 14)):
                text[at] = f"x{rng.integers(0, 10**6)}"
            rows.append(" ".join(text))
    rows += ["", None, " \n\t ", "one", "ONE", "one two", "one two", "é", "É", "a b c d e f"]
    rows += [" ".join(f"long{i}" for i in range(9000))] * 2
    order = rng.permutation(len(rows))
    return [(int(i), rows[j]) for i, j in enumerate(order)]


@pytest.mark.parametrize("size,block", [(2, 1024), (5, 4)])
def test_components_equal_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(N, "BLOCK", block)
    rows = edited_copies()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, bucket int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(docs, N.NearDuplicateSpec(shingle=size)).collect()}
    assert found == brute_force(rows, size, 80)


def test_empty_table(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bit_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(1)
    spec = N.NearDuplicateSpec()
    common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    packed = N.pack_bits(np.array([N.least_hashes(np.concatenate([common, x]), N.hash_factors(spec.hashes)) for x in (a, b)]))
    assert abs(N.estimate(packed, packed[0], spec.hashes)[1] - 0.8) < 0.15
