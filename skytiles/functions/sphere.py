"""Great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def separation_deg(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Angular separation in degrees (haversine form, accurate at arcsecond scales).

    Differences are taken in degrees before conversion, so that two nearby
    positions far from ra 0 keep their full precision.
    """
    d1, d2 = F.radians(dec1), F.radians(dec2)
    h = (F.pow(F.sin(F.radians(dec2 - dec1) / 2), 2)
         + F.cos(d1) * F.cos(d2) * F.pow(F.sin(F.radians(ra2 - ra1) / 2), 2))
    return F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))))


def unit_vector(ra: Column, dec: Column) -> tuple[Column, Column, Column]:
    """Cartesian unit vector of a position: wraps at ra 0/360 and handles the poles."""
    r, d = F.radians(ra), F.radians(dec)
    return F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)


def chord(radius_deg: float) -> float:
    """Straight-line distance between two unit vectors ``radius_deg`` apart."""
    return 2.0 * math.sin(math.radians(radius_deg) / 2.0)


def ra_windows(ra0: float, dec0: float, radius: float) -> list[tuple[float, float]]:
    """ra intervals (within [0, 360]) holding every point within ``radius`` of (ra0, dec0).

    Used as a pre-filter the Parquet reader can apply from column statistics.
    """
    top = abs(dec0) + radius
    if top >= 90.0:
        return [(0.0, 360.0)]
    half = math.degrees(math.asin(min(1.0, math.sin(math.radians(radius)) / math.cos(math.radians(top)))))
    lo, hi = ra0 - half, ra0 + half
    if hi - lo >= 360.0:
        return [(0.0, 360.0)]
    out = []
    if lo < 0:
        out += [(lo + 360.0, 360.0), (0.0, hi)]
    elif hi >= 360.0:
        out += [(lo, 360.0), (0.0, hi - 360.0)]
    else:
        out.append((lo, hi))
    return out
