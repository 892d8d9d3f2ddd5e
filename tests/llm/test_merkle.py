"""Merkle proofs against a plain version in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from skytiles.llm.merkle import folded, leaf_hash, merkle_proofs, siblings

SCHEMA = "id long, host string, text string"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root of some nodes and, for each of them, its siblings from the lowest level up."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[k] for k in run if k != i]
        nodes, under = [_sha(*(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], proofs


def _expected(rows):
    groups = defaultdict(list)
    for i, host, text in rows:
        value = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, host, text))
        groups[host].append((i, _sha(value)))
    hosts = sorted(groups, key=lambda h: (h is not None, (h or "").encode()))
    trees = {h: (sorted(groups[h]), *_tree([leaf for _, leaf in sorted(groups[h])])) for h in hosts}
    root, upper = _tree([trees[h][1] for h in hosts])
    return {i: (leaf, trees[h][1], root, "".join(below + above)) for h, above in zip(hosts, upper) for (i, leaf), below in zip(trees[h][0], trees[h][2])}


def test_proofs_equal_plain_version(spark):
    sizes = {None: 2, "": 1, "é": 4, "z": 10, "𝔸": 3, "big": 800, "edge": 243, "over": 244}
    rows = [(i, host, None if i % 9 == 0 else "x\ny" * (i % 5)) for i, host in enumerate(h for h, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows[::-1], SCHEMA)
    leaves = df.select("id", "host", leaf_hash(*(F.col(c) for c in ("id", "host", "text"))).alias("leaf"), F.lit(1).alias("root"), F.lit(2).alias("rank"))
    found = merkle_proofs(leaves, "host", "id").withColumn("siblings", siblings(F.col("proof"))).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.siblings) for r in found} == _expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root and r.rank == 2 for r in found)


def test_few_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "x")], "id long, host string, leaf string")
    (row,) = merkle_proofs(leaves, "host", "id").collect()
    assert (row.subroot, row.root, row.proof) == ("x", "x", [])
    assert merkle_proofs(leaves.limit(0), "host", "id").count() == 0
    twice = merkle_proofs(leaves.union(leaves), "host", "id").collect()
    assert [r.root for r in twice] == [_sha("x", "x")] * 2
