"""Space-time cells and the Getis-Ord Gi* statistic.

A pickup at (lon, lat) on day ``d`` of its month falls in cell
``(floor(lon / step), floor(lat / step), d)``. The division is an IEEE double
division by the step, then rounded down (not truncated), so longitudes west of
Greenwich give negative cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell size in degrees for both spatial axes.
CELL_STEP = 0.01


@dataclass(frozen=True)
class Grid:
    """Inclusive bounds on cell numbers. The default covers New York City for 31 days."""

    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31

    @property
    def cells(self) -> int:
        return ((self.max_x - self.min_x + 1) * (self.max_y - self.min_y + 1)
                * (self.max_z - self.min_z + 1))

    def contains(self, x: Column, y: Column, z: Column) -> Column:
        return (x.between(self.min_x, self.max_x) & y.between(self.min_y, self.max_y)
                & z.between(self.min_z, self.max_z))


def cell_index(coordinate: Column, step: float = CELL_STEP) -> Column:
    """floor(coordinate / step) as a bigint, in double arithmetic; far-off coordinates fit."""
    return F.floor(coordinate / F.lit(float(step)))


def _axis_span(v: Column, lo: int, hi: int) -> Column:
    return F.least(v + 1, F.lit(hi)) - F.greatest(v - 1, F.lit(lo)) + 1


def neighbourhood_weight(x: Column, y: Column, z: Column, grid: Grid,
                         include_self: bool = True) -> Column:
    """Number of grid cells within one step on every axis: 27, 18, 12 or 8 inside,
    on a face, an edge or a corner. With ``include_self=False`` the cell itself is
    left out (26, 17, 11, 7)."""
    w = (_axis_span(x, grid.min_x, grid.max_x) * _axis_span(y, grid.min_y, grid.max_y)
         * _axis_span(z, grid.min_z, grid.max_z))
    if not include_self:
        w = w - 1
    return w.cast("int")


def gi_star(local_sum: Column, weight: Column, mean: Column, stddev: Column,
            cells: int) -> Column:
    """Getis-Ord Gi* with binary weights:

        (L - mean * W) / (S * sqrt(W * (n - W) / (n - 1)))

    null when S = 0 or the denominator vanishes.
    """
    w = weight.cast("double")
    n = float(cells)
    denom = stddev * F.sqrt(w * (F.lit(n) - w) / F.lit(n - 1.0))
    return F.when(denom > 0, (local_sum.cast("double") - mean * w) / denom)


NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
