"""Ids of the hierarchical triangular mesh on the sphere.

A triangle is cut in four by the middles of its sides, twenty times over.  As
column expressions that outgrows what Spark compiles, so whole Arrow batches are
worked out with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEPTH = 20
#: Corners of triangles 8 to 15: the axes X, Y, Z (ra 0 and 90 at decl 0, and decl 90) and the points opposite.
OCTANTS = ("XzY", "Yzx", "xzy", "yzX", "XZy", "yZx", "xZY", "YZX")
#: Corners of the four parts of a triangle ABC, whose sides BC, AC and AB have the middles P, Q and R.
PARTS = ("ARQ", "BPR", "CQP", "PQR")


def _left_of(a: np.ndarray, b: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Whether v isn't right of the great circle from a to b, from the differences to v, which stay precise in small triangles."""
    return np.einsum("ij,ij->i", np.cross(a - v, b - v), v) >= 0


def mesh_ids(ra: np.ndarray, decl: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The id of the triangle that holds each position, given in degrees."""
    east, north = np.radians(np.mod(ra, 360.0)), np.radians(decl)
    v = np.column_stack([np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)])
    axes = {name: np.eye(3)[k] * sign for k, pair in enumerate(("Xx", "Yy", "Zz")) for name, sign in zip(pair, (1, -1))}
    by_signs = {tuple(np.sum([axes[c] for c in corners], axis=0) > 0): i for i, corners in enumerate(OCTANTS)}
    octant = np.array([by_signs[key] for key in sorted(by_signs)])[(v >= 0) @ (4, 2, 1)] if len(v) else np.zeros(0, int)
    corners = np.array([[axes[c] for c in o] for o in OCTANTS])[octant]
    ids = octant.astype(np.int64) + 8
    for _ in range(depth):
        at = dict(zip("ABC", corners.transpose(1, 0, 2)))
        for name, (i, j) in {"P": "BC", "Q": "AC", "R": "AB"}.items():
            middle = at[i] + at[j]
            at[name] = middle / np.linalg.norm(middle, axis=1, keepdims=True)
        part = np.select([_left_of(at["R"], at["Q"], v), _left_of(at["P"], at["R"], v), _left_of(at["Q"], at["P"], v)], [0, 1, 2], 3)
        choices = np.array([[at[c] for c in p] for p in PARTS])
        corners = choices[part, :, np.arange(len(v))]
        ids = ids * 4 + part
    return ids


def mesh_id(ra: Column, decl: Column) -> Column:
    """The level-20 mesh id of a position in degrees; null unless both are finite."""

    @F.pandas_udf("long")
    def ids(east: pd.Series, north: pd.Series) -> pd.Series:
        known = np.isfinite(east.to_numpy(float)) & np.isfinite(north.to_numpy(float))
        out = pd.Series(np.zeros(len(east), np.int64)).astype("Int64")
        out[known] = mesh_ids(east.to_numpy(float)[known], north.to_numpy(float)[known])
        return out.where(known)

    return ids(ra, decl)
