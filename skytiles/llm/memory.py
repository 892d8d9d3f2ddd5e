"""Memory of Python workers, which serve one task after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(run: Run) -> Run:
    """`run`, which then gives the memory that it freed back to the system.

    Allocators keep freed pages for later use. A worker lives on after its task,
    so the pages would count against the executor while other work needs them.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return task
