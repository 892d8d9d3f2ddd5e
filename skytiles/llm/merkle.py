"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves.  Within each group, and then over the groups' roots, every
RUN consecutive nodes become one, until one is left.  The digits of a node's
rank in base RUN say which nodes are joined: grouping them away one after the
other, from the last, nests the nodes as structs.  This is done within blocks
of RUN ** DIGITS nodes, whose roots are the nodes of the next round, so no row
grows with the dataset.  Once the paths above the blocks are known, the nested
structs are opened again, and each leaf comes out with its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skytiles.session import written

RUN = 3
#: Digits grouped away in one round; a block then holds at most 243 nodes.
DIGITS = 5
_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of some values in lower-case hex: each as its length in UTF-8 bytes, a colon and itself, or - if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All siblings of a proof, from the leaf's level up and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows with their rank in their group, from 0, and the group's size.

    Rows are dealt by ranges of group and order, so a large group is ranked by
    many tasks: a row's place in its task and the counts of earlier tasks suffice.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    seated = written(dealt.withColumn("seat", F.monotonically_increasing_id()), "merkle-seats")
    task = F.shiftright("seat", 33)
    counts = seated.groupBy(F.col(group).alias("counted"), task.alias("task")).agg(F.min("seat").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy("counted")
    before = F.coalesce(F.sum("n").over(of_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = written(counts.select("counted", "task", (F.col("first") - before).alias("start"), F.sum("n").over(of_group).alias("size")), "merkle-starts")
    placed = seated.join(starts, (F.col(group) == F.col("counted")) & (task == F.col("task")))
    return placed.select(*rows.columns, (F.col("seat") - F.col("start")).alias("rank"), "size")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (group, rank, size, hash, item): its root's hash, and its nodes as nested structs."""
    digits = [f"digit_{k}" for k in range(DIGITS)]
    rank = F.col("rank")
    rows = nodes.select(
        "group", "size", F.floor(rank / RUN**DIGITS).alias("block"),
        *(F.floor(rank / RUN**k % RUN).cast("int").alias(d) for k, d in enumerate(digits)),
        "hash", F.col("item").alias("inner"),
    ).repartition("group", "block")
    for k, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "hash", "inner")))
        rows = rows.groupBy("group", "size", "block", *digits[k + 1 :]).agg(children.alias("inner"))
        # a group that has come down to one node stays as it is
        joined = F.when(F.col("size") > RUN**k, F.sha2(F.array_join("inner.hash", ""), 256)).otherwise(F.col("inner")[0]["hash"])
        rows = rows.withColumn("hash", joined)
    return rows


def _opened(inner: Column, level: int, above: Column) -> Column:
    """The items of nested structs, each with its steps from its level up to the end of `above`."""

    def open_one(node: Column, i: Column) -> Column:
        hashes = inner["hash"]
        step = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(hashes, i + 2, F.lit(RUN)), "").alias("after"),
        )
        steps = F.concat(F.when(F.col("size") > RUN**level, F.array(step)).otherwise(F.array().cast(_STEPS)), above)
        return _opened(node["inner"], level - 1, steps) if level else F.struct(node["inner"].alias("item"), steps.alias("proof"))

    opened = F.transform(inner, open_one)
    return F.flatten(opened) if level else opened


def _proved(nodes: DataFrame, over_groups: bool) -> DataFrame:
    """(item, proof, subroot, root) of each node; with `over_groups`, the groups' roots are joined too."""
    blocks = written(_nested(nodes), "merkle-blocks")
    heads = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / RUN**DIGITS).alias("size"), "hash")
    item = F.struct("group", F.col("rank").alias("block"))
    if not heads.where("size > 1").isEmpty():
        above = _proved(heads.withColumn("item", item), over_groups).select("item.group", "item.block", "proof", "subroot", "root")
    elif over_groups:
        roots = heads.select(F.struct(F.lit(0)).alias("all"), "group", "rank", "hash")
        roots = ranked(roots.withColumnRenamed("rank", "block"), "all", "group").select(F.col("all").alias("group"), "rank", "size", "hash", F.struct("group", "block", "hash").alias("item"))
        above = _proved(roots, False).select("item.group", "item.block", "proof", F.col("item.hash").alias("subroot"), "root")
    else:
        above = heads.select("group", F.col("rank").alias("block"), F.array().cast(_STEPS).alias("proof"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    # a block and the path above it meet as two rows of one group
    both = blocks.select("group", "block", "size", "inner").unionByName(above, allowMissingColumns=True)
    met = both.groupBy("group", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "inner", "proof", "subroot", "root")))
    leaves = met.select(F.explode(_opened(F.col("inner"), DIGITS - 1, F.col("proof"))).alias("leaf"), "subroot", "root")
    return leaves.select("leaf.item", "leaf.proof", "subroot", "root")


def merkle_proofs(leaves: DataFrame, group_col: str, id_col: str, hash_col: str = "leaf") -> DataFrame:
    """The leaves with subroot (the root of their group), root (of all) and proof.

    A proof lists, from the leaf's level up, the hashes to put before and after
    a node to get the next one (see `folded`).  Leaves are ordered by id within
    their group, and groups by name, nulls first; rows of one id by their hash.
    Columns of the leaves named like the new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(F.struct(F.col(group_col)).alias("group"), F.col(id_col).alias("id"), F.col(hash_col).alias("hash"), F.struct(*kept).alias("item"))
    nodes = ranked(written(rows, "merkle-leaves"), "group", "id", "hash")
    return _proved(nodes, True).select("item.*", "subroot", "root", "proof")
