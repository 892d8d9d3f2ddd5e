"""Pairs of positions within a small angle, found through cells with margins.

This is the use the layout's border copies exist for, applied at the
scale of the match radius.  Unit vectors are cut into cubic cells of side
``s`` (several times the chord of the radius).  Each point is *primary* in
its own cell and copied into a neighbouring cell only when it lies within
one chord of that cell's face, so most points travel once.  A pair (a, b)
with a < b is emitted only where a is primary: b is within the radius of a,
hence in a's cell or copied into it, and a is primary in exactly one cell,
so every pair is found exactly once, with no pair enumeration beyond the
cell and no cross join.  Cells are counted first: the points of a crowded
one are dealt over several join keys, each of which meets all its neighbours.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytiles.functions.sphere import chord, separation_deg, unit_vector
from skytiles.operators.graph import components
from skytiles.session import written

# Cell side in multiples of the match chord.
CELL_FACTOR = 8.0
CELL = ["_cx", "_cy", "_cz"]
# Points of one cell that share a join key.
POINTS_PER_KEY = 4096
# Points that one meets on average in the first, narrowest search for its nearest neighbours.
MEETINGS = 64
# Pairs that are counted one by one.
MOST_PAIRS = 1e10


def _axis_cells(v, side: float, margin: float):
    """The cell of v on one axis, plus the neighbour when v lies within ``margin`` of a face."""
    k = F.floor(v / F.lit(side))
    lo_face = k * F.lit(side)
    return F.array_distinct(F.array(
        k,
        F.when(v - lo_face <= F.lit(margin), k - 1).otherwise(k),
        F.when(lo_face + F.lit(side) - v <= F.lit(margin), k + 1).otherwise(k)))


def cells(df: DataFrame, ra: str, dec: str, radius_deg: float, with_copies: bool) -> DataFrame:
    """``df`` plus cell key columns _cx, _cy, _cz and ``_primary``; copies added when asked."""
    m = chord(radius_deg) * 1.0000001
    side = m * CELL_FACTOR
    vx, vy, vz = unit_vector(F.col(ra), F.col(dec))
    out = df.withColumns({"_vx": vx, "_vy": vy, "_vz": vz})
    own = {"_hx": F.floor(F.col("_vx") / side), "_hy": F.floor(F.col("_vy") / side),
           "_hz": F.floor(F.col("_vz") / side)}
    out = out.withColumns(own)
    if not with_copies:
        return (out.withColumnsRenamed({"_hx": "_cx", "_hy": "_cy", "_hz": "_cz"})
                   .withColumn("_primary", F.lit(True)).drop("_vx", "_vy", "_vz"))
    out = (out.withColumn("_cx", F.explode(_axis_cells(F.col("_vx"), side, m)))
              .withColumn("_cy", F.explode(_axis_cells(F.col("_vy"), side, m)))
              .withColumn("_cz", F.explode(_axis_cells(F.col("_vz"), side, m))))
    primary = (F.col("_cx") == F.col("_hx")) & (F.col("_cy") == F.col("_hy")) & (F.col("_cz") == F.col("_hz"))
    return out.withColumn("_primary", primary).drop("_vx", "_vy", "_vz", "_hx", "_hy", "_hz")


def join_cells(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
               points_per_key: int = POINTS_PER_KEY) -> DataFrame:
    """Join two sets of points by cell, with the work of a crowded cell spread over many tasks.

    Where a cell holds more than ``points_per_key`` left points, these are
    dealt over several parts, and its right points are copied to each, so
    every pair still meets exactly once.  The table of crowded cells is written
    first; Spark broadcasts it only if it is small.
    """
    parts = F.ceil(F.count(F.lit(1)) / points_per_key).cast("int").alias("_parts")
    crowded = written(left.groupBy(*keys).agg(parts).where("_parts > 1"), "crowded-cells")
    if crowded.isEmpty():
        return left.join(right, keys, how)
    n = F.coalesce("_parts", F.lit(1))
    dealt = F.pmod(F.xxhash64(*[c for c in left.columns if c not in keys]), n).cast("int")
    left = left.join(crowded, keys, "left").withColumn("_part", dealt).drop("_parts")
    right = (right.join(crowded, keys, "left")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts"))
    return left.join(right, [*keys, "_part"], how).drop("_part")


def pairs_within(points: DataFrame, key: str, ra: str, dec: str, radius_deg: float) -> DataFrame:
    """Unordered pairs of distinct ``key`` values within ``radius_deg``: key_a < key_b, sep_deg."""
    points = points.select(key, ra, dec)
    a = cells(points, ra, dec, radius_deg, with_copies=False).select(
        F.col(key).alias("a"), F.col(ra).alias("ra_a"), F.col(dec).alias("dec_a"), *CELL)
    b = cells(points, ra, dec, radius_deg, with_copies=True).select(
        F.col(key).alias("b"), F.col(ra).alias("ra_b"), F.col(dec).alias("dec_b"), *CELL)
    j = join_cells(a, b, CELL).where(F.col("a") < F.col("b"))
    sep = separation_deg(F.col("ra_a"), F.col("dec_a"), F.col("ra_b"), F.col("dec_b"))
    return j.select("a", "b", sep.alias("sep_deg")).where(F.col("sep_deg") <= F.lit(radius_deg))


def nearest_within(left: DataFrame, lkey: str, lra: str, ldec: str,
                   right: DataFrame, rkey: str, rra: str, rdec: str, radius_deg: float) -> DataFrame:
    """For each left row, the nearest right row within the radius (smaller key on ties).

    Right rows carry the border copies; left rows sit in their own cell only.
    The nearest is a ``min(struct(sep, key))`` aggregation with a map-side
    partial step.  Left keys without a match are kept with nulls.
    """
    lc = cells(left.select(lkey, lra, ldec), lra, ldec, radius_deg, with_copies=False)
    rc = cells(right.select(F.col(rkey).alias("_rk"), F.col(rra).alias("_rra"), F.col(rdec).alias("_rdec")),
               "_rra", "_rdec", radius_deg, with_copies=True).drop("_primary")
    j = join_cells(lc.drop("_primary"), rc, CELL)
    sep = separation_deg(F.col(lra), F.col(ldec), F.col("_rra"), F.col("_rdec"))
    best = (j.select(lkey, F.struct(sep.alias("sep"), F.col("_rk").alias("k")).alias("m"))
             .where(F.col("m.sep") <= F.lit(radius_deg))
             .groupBy(lkey).agg(F.min("m").alias("m")))
    return (left.select(lkey).join(best, lkey, "left")
                .select(lkey, F.col("m.k").alias("match_key"), F.col("m.sep").alias("sep_deg")))


def pairs_within_blocks(copies: DataFrame, key: str, ra: str, dec: str, radius_deg: float,
                        block: str = "block_id", primary: str = "is_primary") -> DataFrame:
    """Pairs within the radius found inside each block, from its primaries and border copies.

    ``copies`` are the rows of a layout with margins (one row per row and
    block holding it).  A pair (a, b), a < b, is emitted in the block where a
    is primary, when b has a copy in that block; the join key is (block,
    cell), so a block is never enumerated pairwise.  Pairs whose second row
    falls outside the widened block of the first (across the ra 0/360 seam,
    where planar margins do not wrap) are not found: this is what the
    layout's margins alone can answer.
    """
    a = cells(copies.where(F.col(primary)).select(key, ra, dec, block), ra, dec, radius_deg, with_copies=False).select(
        F.col(key).alias("a"), F.col(ra).alias("ra_a"), F.col(dec).alias("dec_a"), block, *CELL)
    b = cells(copies.select(key, ra, dec, block), ra, dec, radius_deg, with_copies=True).select(
        F.col(key).alias("b"), F.col(ra).alias("ra_b"), F.col(dec).alias("dec_b"), block, *CELL)
    j = join_cells(a, b, [block, *CELL]).where(F.col("a") < F.col("b"))
    sep = separation_deg(F.col("ra_a"), F.col("dec_a"), F.col("ra_b"), F.col("dec_b"))
    return j.select("a", "b", block, sep.alias("sep_deg")).where(F.col("sep_deg") <= F.lit(radius_deg))


def nearest_within_blocks(left: DataFrame, lkey: str, lra: str, ldec: str,
                          right_copies: DataFrame, rkey: str, rra: str, rdec: str, radius_deg: float,
                          block: str = "block_id") -> DataFrame:
    """For each left row, the nearest right row within the radius among its block's copies.

    ``left`` holds one row per key with the block it is stored in (null
    when it has none, which matches nothing); ``right_copies`` holds one row per right row and
    block holding it, border copies included.  The search never leaves the
    left row's block: the join key is (block, cell), so a block is never
    enumerated pairwise.  Ties go to the smaller right key; left keys with no
    match, or no block, are kept with nulls.
    """
    lc = cells(left.select(lkey, lra, ldec, block), lra, ldec, radius_deg, with_copies=False).drop("_primary")
    rc = cells(right_copies.select(F.col(rkey).alias("_rk"), F.col(rra).alias("_rra"), F.col(rdec).alias("_rdec"),
                                   block), "_rra", "_rdec", radius_deg, with_copies=True).drop("_primary")
    # a left outer join keeps unmatched rows, so the left side is read once
    j = join_cells(lc, rc, [block, *CELL], "left")
    sep = separation_deg(F.col(lra), F.col(ldec), F.col("_rra"), F.col("_rdec"))
    # the separation of an unmatched row is not null (its clamp skips nulls), so test the key too
    hit = F.when(F.col("_rk").isNotNull() & (sep <= F.lit(radius_deg)), F.struct(sep.alias("sep"), F.col("_rk").alias("k")))
    return (j.groupBy(lkey, block).agg(F.min(hit).alias("m"))
             .select(lkey, block, F.col("m.k").alias("match_key"), F.col("m.sep").alias("sep_deg")))


def linked_groups(points: DataFrame, key: str, ra: str, dec: str, radius_deg: float) -> DataFrame:
    """``points`` plus ``first_key``: the smallest key reachable by links of at most ``radius_deg``.

    Points that share a cube as wide as the radius across its diagonal are
    linked in any case.  Such a cube is one node of the graph, so repeated
    observations of one spot are never paired with each other; only points of
    different cubes are.
    """
    side = chord(radius_deg) * (1 - 1e-9) / math.sqrt(3.0)
    cube = {f"_cube{i}": F.floor(v / side) for i, v in enumerate(unit_vector(F.col(ra), F.col(dec)))}
    points = written(points.withColumns(cube), "points")
    nodes = points.groupBy(*cube).agg(F.min(key).alias("_node"))
    points = written(points.join(nodes, list(cube)).drop(*cube), "points-in-cubes")
    links = pairs_within(points.select("_node", ra, dec).distinct(), "_node", ra, dec, radius_deg).select("a", "b")
    groups = components(links).withColumnRenamed("node", "_node")
    return (points.join(groups, "_node", "left")
            .withColumn("first_key", F.coalesce("component", "_node")).drop("_node", "component"))


def _first_radius(points: DataFrame, ra: str, dec: str) -> float:
    """The widest of some radii at which a point meets few others on average, in degrees."""
    sides = [2.0**-level for level in range(24)]
    vector = unit_vector(F.col(ra), F.col(dec))
    level = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), *(F.floor(v / s).alias(c) for v, c in zip(vector, CELL))) for i, s in enumerate(sides)]))
    counts = points.select(level.alias("c")).groupBy("c").agg(F.count(F.lit(1)).cast("double").alias("n"))
    met = counts.groupBy("c.level").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("met")).where(F.col("met") <= MEETINGS)
    widest = met.agg(F.min("level")).first()[0]
    return math.degrees(sides[widest if widest is not None else -1] / CELL_FACTOR)


def nearest_k(points: DataFrame, key: str, ra: str, dec: str, k: int) -> DataFrame:
    """The k nearest other points of each point, however far: key, rank, neighbour and sep_deg.

    Points are searched within a radius that suits the crowds first.  Those
    with k neighbours there are settled, as nothing nearer can lie outside.  The
    others, which are fewer and lie sparser each time, are searched again within
    three times the radius.  Ties go to the smaller key.  With fewer than k other
    points, all are returned.
    """
    points = written(points.select(F.col(key).alias("a"), F.col(ra).alias("ra"), F.col(dec).alias("dec")), "points")
    wanted = min(k, points.count() - 1)
    best = Window.partitionBy("a").orderBy("sep_deg", "b")
    left, settled, radius = points, [], _first_radius(points, "ra", "dec")
    while wanted > 0:
        own = cells(left, "ra", "dec", radius, with_copies=False).drop("_primary")
        others = cells(points.select(F.col("a").alias("b"), F.col("ra").alias("ra_b"), F.col("dec").alias("dec_b")), "ra_b", "dec_b", radius, with_copies=True).drop("_primary")
        near = join_cells(own, others, CELL).where("a <> b").select("a", "b", separation_deg(F.col("ra"), F.col("dec"), F.col("ra_b"), F.col("dec_b")).alias("sep_deg"))
        ranked = near.where(F.col("sep_deg") <= radius).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
        found = written(ranked.withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("a"))).where(F.col("found") == wanted).drop("found"), "nearest")
        settled.append(found)
        left = written(left.join(found.select("a").distinct(), "a", "left_anti"), "unsettled")
        if radius >= 180 or left.isEmpty():
            break
        radius = min(180.0, 3 * radius)
    found = reduce(DataFrame.unionByName, settled) if settled else points.select("a", F.col("a").alias("b"), F.lit(0.0).alias("sep_deg"), F.lit(0).alias("rank")).limit(0)
    return found.select(F.col("a").alias(key), "rank", F.col("b").alias("neighbour"), "sep_deg")


def _possible_pairs(points: DataFrame, ra: str, dec: str, radii: list[float]) -> list[float]:
    """For each radius, in degrees, more pairs than there are within it."""
    vector = unit_vector(F.col(ra), F.col(dec))
    cubes = [F.struct(F.lit(i).alias("i"), *(F.floor(v / chord(r)).alias(c) for v, c in zip(vector, CELL))) for i, r in enumerate(radii)]
    counts = points.select(F.explode(F.array(*cubes)).alias("c")).groupBy("c").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # each cube has 26 neighbours, and a pair's cubes hold at most half the sum of their squares
    found = {r["i"]: r["pairs"] for r in counts.groupBy("c.i").agg((27 * F.sum(F.col("n") * F.col("n")) / 2).alias("pairs")).collect()}
    return [found.get(i, 0.0) for i in range(len(radii))]


def _pairs_in_rings(points: DataFrame, rings: list[tuple[float, float]]) -> list[int]:
    """How many pairs of points (id, ra, dec, n), each standing for n, lie more than lo and at most hi degrees apart."""
    radius = max(hi for _, hi in rings)
    a = cells(points, "ra", "dec", radius, with_copies=False).select(F.col("id").alias("a"), F.col("ra").alias("ra_a"), F.col("dec").alias("dec_a"), F.col("n").alias("n_a"), *CELL)
    b = cells(points, "ra", "dec", radius, with_copies=True).select(F.col("id").alias("b"), F.col("ra").alias("ra_b"), F.col("dec").alias("dec_b"), F.col("n").alias("n_b"), *CELL)
    pairs = join_cells(a, b, CELL).where("a < b").select(separation_deg(F.col("ra_a"), F.col("dec_a"), F.col("ra_b"), F.col("dec_b")).alias("sep"), (F.col("n_a") * F.col("n_b")).alias("n"))
    sums = [F.sum(F.when((F.col("sep") > lo) & (F.col("sep") <= hi), F.col("n"))) for lo, hi in rings]
    return [int(n or 0) for n in pairs.agg(*(s.alias(f"ring{i}") for i, s in enumerate(sums))).first()]


def pair_counts(points: DataFrame, key: str, ra: str, dec: str, rings: list[tuple[float, float]],
                most_pairs: float = MOST_PAIRS) -> list[int]:
    """How many pairs of points lie in each ring: more than lo and at most hi degrees apart, lo being half of hi.

    Rings that can't hold over ``most_pairs`` are counted pair by pair, in one
    pass.  In the others, points are first merged in cubes a fiftieth of the
    ring's radius wide, and the cubes' mean positions are paired, so the work no
    longer grows with the crowd.  With so many pairs, those that change sides at a
    ring's edges are far below a hundredth of its count.
    """
    points = written(points.select(F.col(key).alias("id"), F.col(ra).alias("ra"), F.col(dec).alias("dec"), F.lit(1).cast("bigint").alias("n")), "points")
    possible = _possible_pairs(points, "ra", "dec", [hi for _, hi in rings])
    few = [i for i, n in enumerate(possible) if n <= most_pairs]
    counts = dict(zip(few, _pairs_in_rings(points, [rings[i] for i in few]))) if few else {}
    for i in set(range(len(rings))) - set(few):
        vector = unit_vector(F.col("ra"), F.col("dec"))
        cubes = [F.floor(v / (chord(rings[i][1]) / 50)).alias(c) for v, c in zip(vector, CELL)]
        x, y, z = (F.sum(v) for v in vector)
        merged = points.groupBy(*cubes).agg(F.min("id").alias("id"), F.degrees(F.atan2(y, x)).alias("ra"), F.degrees(F.atan2(z, F.hypot(x, y))).alias("dec"), F.count(F.lit(1)).alias("n"))
        counts[i] = _pairs_in_rings(written(merged.select("id", "ra", "dec", "n"), "merged-points"), [rings[i]])[0]
    return [counts[i] for i in range(len(rings))]
