"""Packing token sequences of documents into fixed-length training sequences by bin completion."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skytiles.llm import words as W
from skytiles.llm.memory import releasing
from skytiles.llm.tokens import tokenizer_file, word_tokenizer
from skytiles.session import written
from skytiles.sources.tables import read_table


@dataclass(frozen=True)
class PackingSpec:
    """Sequences of at most `length` tokens; `end_id` closes each document.

    Pieces are packed in groups of about `group` pieces, dealt out by a hash,
    so a group stays one small task at any size of the corpus and costs at most
    about one partly filled sequence.  `steps` bounds the search in a group.
    """

    length: int = 2048
    end_id: int = 0
    group: int = 8192
    steps: int = 20_000


#: Says that a bin has no more fillings; an empty filling is a tuple of its own.
_END: tuple[int, ...] = (0,)
#: Bins whose fillings a search keeps at hand; those of earlier ones are found again if it comes back to them.
KEPT_OPEN = 16
#: Bytes of text encoded at once.
RUN_BYTES = 6 * W.BLOCK


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of sizes by best fit: each size in falling order goes to the fullest bin that takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        at = bisect_left(room, (size, -1))
        if at == len(room):
            bins.append([])
            free, k = capacity, len(bins) - 1
        else:
            free, k = room.pop(at)
        bins[k].append(size)
        insort(room, (free - size, k))
    return bins


def _dominated(filling: tuple[int, ...], waste: int, others: int) -> bool:
    """Whether a size left over could take the place of some of the filling, or of nothing, and fill the bin as well or better.

    Sets of sizes and of sums are the bits of an integer.
    """
    sums, of_several = 1, 0
    for size in filling:
        of_several |= of_several << size | (sums ^ 1) << size
        sums |= sums << size
    larger, reach = 0, 0
    while reach < waste:  # all sums raised by 1 to `waste`
        step = min(max(reach, 1), waste - reach)
        larger |= larger << step | sums << step
        reach += step
    return bool(others & (larger | of_several))


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill the room from the sizes left, least waste first; None for each other way passed over."""
    sizes = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    number = counts[sizes].tolist()
    fits = (1 << room + 1) - 1
    reachable = [1]  # sums that the sizes from each place on can make
    for size, n in zip(sizes[::-1], number[::-1]):
        sums, copies = reachable[-1], 1
        n = min(n, room // size)
        while n:
            step = min(copies, n)
            sums |= sums << size * step & fits
            n, copies = n - step, 2 * copies
        reachable.append(sums)
    reachable.reverse()

    def exactly(first: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for k in range(first, len(sizes)):
            if not reachable[k] >> total & 1:
                return
            for n in range(min(number[k], total // sizes[k]), 0, -1):
                if reachable[k + 1] >> total - n * sizes[k] & 1:
                    for rest in exactly(k + 1, total - n * sizes[k]):
                        yield (sizes[k],) * n + rest

    left_over = sum(1 << size for size in sizes)
    for waste in range(room + 1):
        if reachable[0] >> room - waste & 1:
            for filling in exactly(0, room - waste):
                used_up = sum(1 << size for size in set(filling) if filling.count(size) == counts[size])
                yield None if _dominated(filling, waste, left_over ^ used_up) else filling


def complete_bins(sizes: list[int], capacity: int, steps: int) -> list[list[int]]:
    """Pack sizes into few bins by branch and bound.

    Each bin takes the largest size left and one of the undominated fillings of
    its room, all of which are tried in turn.  A branch ends once its waste rules
    out fewer bins than the best packing so far, which best fit gives at first.
    The search stops at the lower bound, or after that many steps.
    """
    best = best_fit(sizes, capacity)
    total = sum(sizes)
    least = -(-total // capacity)
    counts = np.bincount(sizes, minlength=capacity + 1)
    path: list[tuple[int, ...]] = []
    options: list[tuple[int, int]] = []  # a bin's largest size, and the number of fillings tried
    ways: dict[int, Iterator[tuple[int, ...] | None]] = {}  # those not tried yet, of the last bins only
    waste, left = [0], len(sizes)
    while steps and len(best) > least:
        steps -= 1
        if len(options) == len(path):
            options.append((int(np.flatnonzero(counts)[-1]), 0))
            ways.pop(len(path) - KEPT_OPEN, None)
        top, tried = options[-1]
        if len(path) not in ways:
            counts[top] -= 1
            ways[len(path)] = islice(fillings(counts.copy(), capacity - top), tried, None)
            counts[top] += 1
        rest = next(ways[len(path)], _END)
        options[-1] = (top, tried + 1)
        if rest is None:
            continue
        filling = (top, *rest)
        lost = waste[-1] + capacity - sum(filling)
        if rest is _END or lost + total > (len(best) - 1) * capacity and left > len(filling):
            options.pop()  # the fillings not tried yet waste more
            del ways[len(path)]
        else:
            path.append(filling)
            waste.append(lost)
            np.subtract.at(counts, list(filling), 1)
            left -= len(filling)
            if left:
                continue
            if len(path) < len(best):
                best = [list(f) for f in path]
        if not path:
            break
        filling = path.pop()
        waste.pop()
        np.add.at(counts, list(filling), 1)
        left += len(filling)
    return best


def token_pieces(docs: DataFrame, tokenizer: str, spec: PackingSpec = PackingSpec(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document's tokens: piece, start, length and a checksum of its ids.

    A null or empty text is one piece that holds only the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, ends in chain.from_iterable(map(word_tokenizer(tokenizer).encode, W.slices(batch.column(1), RUN_BYTES))):
                n = len(ends) - 1
                ids = np.insert(ids, ends[1:], spec.end_id).astype("<u4")
                sizes = np.diff(ends) + 1
                pieces = -(-sizes // spec.length)
                row = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * spec.length
                length = np.minimum(sizes[row] - start, spec.length)
                at = (np.cumsum(sizes) - sizes)[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)]
                columns = [batch.column(0).slice(done, n).take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids_crc32"])
                done += n

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(releasing(run), f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, spec: PackingSpec = PackingSpec()) -> DataFrame:
    """Give each piece, by its `length`, a sequence_id and an offset there; all other columns stay.

    Pieces of full length have a sequence each, with numbers from 0 up; packed
    sequences have numbers below 0.
    """
    pieces = written(pieces, "pieces")
    full = F.col("length") == spec.length
    groups = max(1, -(-pieces.where(~full).count() // spec.group))
    number = pieces.withColumn("sequence_id", F.when(full, F.monotonically_increasing_id()))

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        rows = np.argsort(sizes, kind="stable")
        after = np.searchsorted(sizes[rows], np.arange(spec.length + 2)).tolist()
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        group = table.column("sequence_id")[0].as_py()
        for k, filling in enumerate(complete_bins(sizes.tolist(), spec.length, spec.steps)):
            place = 0
            for size in filling:
                row = rows[after[size]]
                after[size] += 1
                sequence[row], offset[row] = -1 - (group << 32 | k), place
                place += size
        return table.set_column(table.schema.get_field_index("sequence_id"), "sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = StructType([*number.schema.fields, StructField("offset", LongType())])
    rest = number.where(~full).withColumn("sequence_id", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    packed = rest.groupBy("sequence_id").applyInArrow(run, schema)
    return number.where(full).withColumn("offset", F.lit(0).cast("long")).unionByName(packed)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048."""
    return pack(token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
