"""Cell arithmetic on one axis of a regular grid, as column expressions.

An axis from ``lo`` to ``hi`` is cut into ``n`` cells of width
``w = (hi - lo) / n``.  Edge k is ``lo + k * w`` except the last, which is
pinned to ``hi`` so the extreme row always falls inside.  Cells are closed
intervals, and a value on a shared edge belongs to the lower cell.

Plain ``floor`` picks the upper cell on an edge and can be one off when the
division rounds, so the index is taken from ``floor`` and then moved by one
where the closed-interval test says so.  An axis of zero extent has a single
cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    lo: float
    hi: float
    n: int

    @property
    def width(self) -> float:
        return (self.hi - self.lo) / self.n

    @property
    def cells(self) -> int:
        """Distinct cells; a zero-extent axis collapses to one."""
        return 1 if self.width == 0 else self.n

    def edge_value(self, k: int) -> float:
        return self.hi if k >= self.n else self.lo + k * self.width

    def edge(self, k: Column) -> Column:
        """Edge k as an expression; edge n is exactly ``hi``."""
        return F.when(k >= self.n, F.lit(self.hi)).otherwise(F.lit(self.lo) + k.cast("double") * F.lit(self.width))

    def raw_index(self, v: Column) -> Column:
        """floor((v - lo) / w) clamped to the cells, before the edge correction."""
        if self.cells == 1:
            return F.lit(0)
        q = (v - F.lit(self.lo)) / F.lit(self.width)
        return F.floor(F.least(F.greatest(q, F.lit(0.0)), F.lit(float(self.n - 1)))).cast("int")

    def index(self, v: Column, k: Column | None = None) -> Column:
        """Lowest cell whose closed interval holds v; null when none does.

        ``k`` may carry ``raw_index(v)`` computed in an earlier projection,
        which keeps the generated code small.
        """
        inside = (v >= F.lit(self.lo)) & (v <= F.lit(self.hi))
        if self.cells == 1:
            return F.when(inside, F.lit(0))
        k = self.raw_index(v) if k is None else k
        moved = (F.when((k > 0) & (v <= self.edge(k)), k - 1)
                 .when((k < self.n - 1) & (v > self.edge(k + 1)), k + 1)
                 .otherwise(k))
        return F.when(inside, moved)

    def padded_cells(self, v: Column, margin: float, k: Column | None = None) -> Column:
        """Array of all cells whose interval widened by ``margin`` holds v.

        The cells as far from the floor cell as the margin reaches are tested.
        """
        if self.cells == 1:
            return F.when((v >= F.lit(self.lo - margin)) & (v <= F.lit(self.hi + margin)),
                          F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
        k = self.raw_index(v) if k is None else k
        reach = max(1, math.ceil(margin / self.width))
        candidates = F.array(k - 1, k, k + 1) if reach == 1 else F.sequence(k - reach, k + reach)
        return F.filter(
            candidates,
            lambda c: (c >= 0) & (c < self.n)
            & (v >= self.edge(c) - F.lit(margin)) & (v <= self.edge(c + 1) + F.lit(margin)))
