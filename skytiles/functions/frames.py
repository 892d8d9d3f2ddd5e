"""Coordinate frames as column expressions.

Every frame turns a position column pair (ra, decl in degrees) into the two
partitioning axes x and y.  All three are built-in expressions, so they run
inside whole-stage codegen and Catalyst folds the obliquity constants.

* ``equatorial``: x = ra, y = decl.
* ``ecliptic``: true ecliptic longitude and latitude in degrees.
* ``legacy``: the historical transform used by the transformed and adaptive
  layouts.  It feeds degrees into radian trigonometry and divides both
  longitude terms by cos(ra); it is kept as is because saved layouts and
  their row counts depend on it, not because it is a sky frame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Obliquity of the ecliptic in degrees.
OBLIQUITY_DEG = 23.439281

FRAMES = ("equatorial", "ecliptic", "legacy")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that min, max and comparisons ignore it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def legacy_xy(ra, decl) -> tuple[Column, Column]:
    """The legacy transform; null where cos(ra) is 0 or asin leaves its domain."""
    ra, decl = _col(ra), _col(decl)
    e = F.lit(OBLIQUITY_DEG)
    cos_ra = F.cos(ra)
    x = F.when(cos_ra != 0, F.atan((F.sin(e) / cos_ra) * F.tan(decl) + (F.cos(e) / cos_ra) * F.tan(ra)))
    arg = F.cos(e) * F.sin(decl) - F.sin(e) * F.sin(ra) * F.cos(decl)
    y = F.when(F.abs(arg) <= 1, F.asin(arg))
    return nan_to_null(x), nan_to_null(y)


def ecliptic_xy(ra, decl) -> tuple[Column, Column]:
    """True ecliptic longitude in [0, 360) and latitude in [-90, 90], degrees."""
    r = F.radians(_col(ra))
    d = F.radians(_col(decl))
    e = math.radians(OBLIQUITY_DEG)
    sin_e, cos_e = math.sin(e), math.cos(e)
    lon = F.degrees(F.atan2(F.sin(r) * F.cos(d) * cos_e + F.sin(d) * sin_e, F.cos(r) * F.cos(d)))
    lon = F.pmod(lon, F.lit(360.0))
    arg = F.sin(d) * cos_e - F.cos(d) * sin_e * F.sin(r)
    lat = F.degrees(F.asin(F.least(F.greatest(arg, F.lit(-1.0)), F.lit(1.0))))
    return nan_to_null(lon), nan_to_null(lat)


def frame_xy(frame: str, ra, decl) -> tuple[Column, Column]:
    """(x, y) of a position in the named frame."""
    if frame == "equatorial":
        return nan_to_null(_col(ra)), nan_to_null(_col(decl))
    if frame == "ecliptic":
        return ecliptic_xy(ra, decl)
    if frame == "legacy":
        return legacy_xy(ra, decl)
    raise ValueError(f"unknown frame {frame!r}; expected one of {FRAMES}")


def with_frame(df, frame: str, ra: str = "ra", decl: str = "decl", x: str = "x", y: str = "y"):
    """Add the frame's x and y columns to ``df``."""
    cx, cy = frame_xy(frame, ra, decl)
    return df.withColumns({x: cx, y: cy})


def frame_of_run(run_name: str) -> str:
    """The frame a saved layout was fitted in, from the name of its run."""
    if "legacy" in run_name:
        return "legacy"
    if "ecliptic" in run_name:
        return "ecliptic"
    return "equatorial"
