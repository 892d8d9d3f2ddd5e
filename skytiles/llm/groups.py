"""Work on whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by an integer key, with the groups' bounds.

    Only the last, unfinished group of a batch waits for the next batch.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1])) if keys[0] != keys[-1] else 0
        if last == 0 and rest and rest[-1].column(key)[-1].as_py() == keys[0]:
            rest.append(batch)
            continue
        ready = pa.Table.from_batches([*rest, batch.slice(0, last)]) if last or rest else None
        rest = [batch.slice(last)]
        if ready is not None and ready.num_rows:
            yield ready, _bounds(ready, key)
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, _bounds(table, key)


def _bounds(table: pa.Table, key: str) -> np.ndarray:
    keys = table.column(key).to_numpy()
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
