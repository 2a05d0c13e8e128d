"""Seeded random numbers as column expressions.

A draw is a hash of the seed and the parts that identify a cell (table, row, column,
trial), so it is the same on every run and under any partitioning, and no state moves
between rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, *parts) -> Column:
    """Uniform draw on the open interval (0, 1) from a 64-bit hash of seed and parts."""
    h = F.xxhash64(F.lit(int(seed)), *[F.lit(p) if isinstance(p, (str, int, float)) else p
                                      for p in parts])
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / _TWO_53


def standard_normal(seed: int, *parts) -> Column:
    """Standard normal draw by the Box-Muller transform of two independent uniforms."""
    u1 = uniform(seed, "normal-radius", *parts)
    u2 = uniform(seed, "normal-angle", *parts)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
