"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.llm import words as W
from skytiles.llm.groups import whole_groups
from skytiles.llm.memory import releasing
from skytiles.operators.graph import components
from skytiles.session import written
from skytiles.sources.tables import read_table

#: Low bits kept of each minimum.
BITS = 4
#: Members of one bucket compared in one piece of work; larger buckets are cut into pairs of such blocks.
BLOCK = 1024


@dataclass(frozen=True)
class NearDuplicateSpec:
    """What counts as a near duplicate, and how candidates are found.

    Texts are linked if the Jaccard similarity of their sets of `shingle`-word
    runs is at least `percent` / 100.  With 24 bands of 4 minima, a pair at 0.8
    misses all bands with a probability of 3 in a million.  Candidates whose
    estimated similarity is under `least_estimate` are not compared in full:
    five standard errors below 0.8.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 4
    least_estimate: float = 0.58

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text with fewer words is one shingle, one without words none."""
    for part in W.slices(column):
        texts = W.as_texts(part)
        spans = W.words(texts)
        hashes = W.hash_spans(texts.data, spans.starts, spans.ends, lower=True)
        for a, b in zip(spans.first[:-1], spans.first[1:]):
            yield np.unique(W.windows(hashes[a:b], max(1, min(size, b - a))))


def least_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    out = np.full(len(factors), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(out, np.multiply.outer(factors, shingles[i : i + 4096]).min(axis=1), out=out)
    return out


def hash_factors(count: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def pack_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of each row of minima, packed into 64-bit words."""
    per_word = 64 // BITS
    low = minima & np.uint64(2**BITS - 1)
    low = np.pad(low, ((0, 0), (0, -low.shape[1] % per_word))).reshape(len(low), -1, per_word)
    return np.bitwise_or.reduce(low << (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimate(packed: np.ndarray, one: np.ndarray, hashes: int) -> np.ndarray:
    """Estimated similarity of one packed signature to each of several, corrected for chance agreement of the low bits."""
    differ = packed ^ one
    for step in (1, 2):
        differ = differ | (differ >> np.uint64(step))
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 0.5**BITS
    return ((1 - unequal / hashes) - chance) / (1 - chance)


def band_keys(minima: np.ndarray, spec: NearDuplicateSpec) -> np.ndarray:
    """A key for each text and band; texts that agree in all minima of a band share its key."""
    keys = np.zeros((len(minima), spec.bands), np.uint64) + np.arange(spec.bands, dtype=np.uint64)
    for k in range(spec.rows):
        keys = W.mix(keys * np.uint64(31) + minima[:, k :: spec.rows])
    return keys


def likely_copies(signed: DataFrame, spec: NearDuplicateSpec) -> DataFrame:
    """(node, component) for the rows of (id, bands, signature) that seem to be near copies of others, by their signatures alone.

    Each row of a bucket is compared with the one of the smallest id there, so
    the work grows with the rows, however large a group is.  Signatures are
    arrays of 64-bit words.
    """
    bands = signed.select("id", F.explode("bands").alias("bucket"))
    buckets = written(bands.groupBy("bucket").agg(F.min("id").alias("low"), F.count("*").alias("size")).where("size > 1").select("bucket", "low"), "copy-buckets")
    pairs = written(bands.join(buckets, "bucket").where("id <> low").select("id", "low").distinct(), "copy-pairs")
    own, other = signed.select("id", "signature"), signed.select(F.col("id").alias("low"), F.col("signature").alias("other"))
    word_unequal = F.lit(0)
    for k in range(-(-spec.hashes * BITS // 64)):
        differ = F.col("signature")[k].bitwiseXOR(F.col("other")[k])
        for step in (1, 2):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, step))
        word_unequal = word_unequal + F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 0.5**BITS
    most = spec.hashes * (1 - chance - spec.least_estimate * (1 - chance))
    return components(pairs.join(own, "id").join(other, "low").where(word_unequal <= most).select(F.col("id").alias("a"), F.col("low").alias("b")))


def _signatures(spec: NearDuplicateSpec):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = hash_factors(spec.hashes)
        for batch in batches:
            sizes, prints, minima = [], [], []
            for s in shingle_sets(batch.column(1), spec.shingle):
                sizes.append(len(s))
                prints.append((s.sum(dtype=np.uint64), W.mix(s).sum(dtype=np.uint64)))
                minima.append(least_hashes(s, factors))
            if not sizes:
                continue
            table = np.array(minima)
            keys = band_keys(table, spec)
            marks = np.array(prints, np.uint64).view(np.int64)
            packed = pack_bits(table)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks[:, 0]),
                    pa.array(marks[:, 1]),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in packed], pa.binary()),
                ],
                names=["id", "n_shingles", "print1", "print2", "bands", "signature"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def linked_members(sets: list[np.ndarray], packed: np.ndarray, spec: NearDuplicateSpec) -> np.ndarray:
    """For each member the first member of its connected group, by full comparison.

    A search from each member in turn looks only at members not reached yet, so
    a group of close copies costs about one comparison a member, not one a pair.
    """
    n = len(sets)
    root = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    has = np.zeros(len(flat) + 1, bool)
    left, left_flat = np.arange(n), flat
    queue: list[int] = []
    while len(left):
        if queue:
            x = queue.pop()
        else:
            x, left, left_flat = int(left[0]), left[1:], left_flat[sizes[left[0]] :]
            if not len(left):
                break
        if not (estimate(packed[left], packed[x], spec.hashes) >= spec.least_estimate).any():
            continue
        own = flat[bounds[x] : bounds[x + 1]]
        has[own] = True
        starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
        common = np.add.reduceat(has[left_flat], starts, dtype=np.int64)
        has[own] = False
        linked = 100 * common >= spec.percent * (sizes[x] + sizes[left] - common)
        if linked.any():
            root[left[linked]] = root[x]
            queue += left[linked].tolist()
            left_flat = left_flat[np.repeat(~linked, sizes[left])]
            left = left[~linked]
    return root


def _links(spec: NearDuplicateSpec):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "work"):
            ids = table.column("id").to_numpy()
            shingles = table.column("shingles").to_pylist()
            signatures = table.column("signature").to_pylist()
            a, b = [], []
            for i, j in zip(bounds[:-1], bounds[1:]):
                sets = [np.frombuffer(s, np.uint64) for s in shingles[i:j]]
                packed = np.frombuffer(b"".join(signatures[i:j]), np.uint64).reshape(j - i, -1)
                root = linked_members(sets, packed, spec)
                far = np.flatnonzero(root != np.arange(j - i))
                a.append(ids[i + far])
                b.append(ids[i + root[far]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, spec: NearDuplicateSpec = NearDuplicateSpec(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, and component_id, the smallest id that links lead to.

    Equal sets are one class from the start, so exact copies cost nothing later.
    Classes that share a band are candidates.  The members of each bucket are
    compared on their full sets, in blocks of bounded size: every pair of
    blocks is covered, and only links to the first member of a connected group
    come out.  A null, empty or blank text has no shingles and no links; it is
    its own component.  Rows that repeat an id are kept and count as one
    document.  A row without an id joins its class, but gives it no name.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(
        texts.mapInArrow(releasing(_signatures(spec)), "id long, n_shingles long, print1 long, print2 long, bands array<long>, signature binary"), "signatures"
    )
    same_set = ["n_shingles", "print1", "print2"]
    names = written(signed.where("n_shingles > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("class")), "classes")
    classes = written(
        signed.join(names, same_set).where("id = class").dropDuplicates(["id"]).select("id", "bands", "signature"), "class-signatures"
    )
    bands = classes.select("id", F.explode("bands").alias("bucket"))
    # buckets of the same members are compared once
    buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"), F.expr("sum(xxhash64(id) >> 20)").alias("all"))
        .where("size > 1")
        .groupBy("size", "low", "high", "all")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    buckets = written(buckets, "buckets")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", "bucket"), blocks).cast("int")
    members = (
        bands.join(buckets, "bucket")
        .select("id", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("work"))
    )
    members = written(members, "members")
    wanted = written(members.select("id").distinct(), "compared")
    sets = written(
        texts.join(wanted, "id", "left_semi")
        .mapInArrow(releasing(_sets(spec.shingle)), "id long, shingles binary")
        .dropDuplicates(["id"])
        .join(classes.select("id", "signature"), "id"),
        "shingle-sets",
    )
    links = members.join(sets, "id").repartition("work").sortWithinPartitions("work", "id").mapInArrow(releasing(_links(spec)), "a long, b long")
    found = components(links)
    named = names.join(found.withColumnRenamed("node", "class"), "class", "left").select(*same_set, F.coalesce("component", "class").alias("component_id"))
    return signed.join(written(named, "named"), same_set, "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")).withColumnRenamed("id", id_col)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents by two-word shingles; `kept` marks the one that stays of each group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), NearDuplicateSpec(shingle=2))
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))
