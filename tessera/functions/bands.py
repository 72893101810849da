"""Equal-width rating bands.

A layout of ``n`` bands over ``[lo, hi]`` has bounds ``b_i = lo + i * (hi - lo) / n``
with ``b_0 = lo`` and ``b_n = hi`` pinned exactly (so no value is lost at the top to
rounding). Band 0 holds ``[b_0, b_1]``; band ``i > 0`` holds ``(b_i, b_{i+1}]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_bounds(n: int, lo: float = 0.0, hi: float = 5.0) -> list[float]:
    """The ``n + 1`` band bounds over ``[lo, hi]``."""
    check_fragment_count(n)
    lo, hi = float(lo), float(hi)
    if hi < lo:
        raise ValueError(f"empty domain [{lo}, {hi}]")
    bounds = [lo + i * (hi - lo) / n for i in range(n + 1)]
    bounds[0], bounds[-1] = lo, hi
    return bounds


def check_fragment_count(n) -> int:
    """Fragment counts must be positive integers."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"the number of fragments must be a positive integer, got {n!r}")
    return n


def band_of(value: Column, bounds: list[float]) -> Column:
    """The band holding ``value``; null for a null value or one outside the bounds."""
    lo, hi = bounds[0], bounds[-1]
    expr = F.when(value.isNull() | (value < F.lit(lo)) | (value > F.lit(hi)), F.lit(None))
    for i in range(len(bounds) - 2, 0, -1):
        expr = expr.when(value > F.lit(bounds[i]), F.lit(i))
    return expr.otherwise(F.lit(0)).cast("int")


def bands_touching(bounds: list[float], lo: float, hi: float) -> list[int]:
    """Bands that can hold a value in ``[lo, hi]``: the partition-pruning list."""
    out = []
    for i in range(len(bounds) - 1):
        left, right = bounds[i], bounds[i + 1]
        low_ok = hi >= left if i == 0 else hi > left
        if low_ok and lo <= right:
            out.append(i)
    return out
