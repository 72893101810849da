"""How the heat of a place develops over the days of a month.

Works on the cell counts of ``tessera.operators.hotspots``, which are bounded by the grid:
a location is one row with at most one entry per day, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.cells import NEIGHBOUR_OFFSETS, Grid, gi_star, neighbourhood_weight
from tessera.functions.text import computed_once
from tessera.operators.hotspots import DEFAULT_GRID, with_moments

HOT_SCORE = 1.96  # the two-sided 5% point of the normal distribution


def _daily_sums(counts: DataFrame, grid: Grid) -> DataFrame:
    """``x, y, sums, _mean, _stddev`` per location with pickups; ``sums`` maps a day to the
    pickups in the neighbourhood of that day's cell."""
    offsets = F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y"),
                                 (F.col("z") + dz).alias("z"), F.lit(dx == dy == 0).alias("own"))
                        for dx, dy, dz in NEIGHBOUR_OFFSETS])
    per_day = (with_moments(counts, grid).select("n", "_mean", "_stddev", F.explode(offsets).alias("t"))
               .groupBy("t.x", "t.y", "t.z")
               .agg(F.sum("n").alias("n"), F.max("t.own").alias("own"),
                    F.max("_mean").alias("_mean"), F.max("_stddev").alias("_stddev")))
    return (per_day.groupBy("x", "y")
            .agg(F.map_from_entries(F.collect_list(F.struct("z", "n"))).alias("sums"),
                 F.max("own").alias("own"), F.max("_mean").alias("_mean"), F.max("_stddev").alias("_stddev"))
            .where("own").drop("own"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def emerging_hot_spots(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``x, y, hot_days, trend, trend_z`` of every location with pickups.

    All days are scored, those without pickups included. ``trend`` is the Mann-Kendall
    statistic of the daily scores: later days with a higher score minus those with a lower
    one. ``trend_z`` is its standard score, corrected for days with equal scores.
    """
    days = F.sequence(F.lit(grid.min_z), F.lit(grid.max_z))
    score = F.transform(days, lambda z: F.coalesce(gi_star(
        F.coalesce(F.element_at("sums", z), F.lit(0)), neighbourhood_weight(F.col("x"), F.col("y"), z, grid),
        F.col("_mean"), F.col("_stddev"), grid.cells), F.lit(0.0)))
    scored = computed_once(_daily_sums(counts, grid), ["x", "y"], {"scores": score})
    scores, n = F.col("scores"), grid.max_z - grid.min_z + 1

    rises = F.transform(scores, lambda a, i: _total(F.transform(
        F.slice(scores, i + 2, F.lit(n)), lambda b: F.when(b > a, 1).when(b < a, -1).otherwise(0))))
    # A group of t equal days counts t(t-1)(2t+5), which is (t-1)(2t+5) for each of its days.
    ties = F.transform(scores, lambda a: F.size(F.filter(scores, lambda b: a == b)))
    tied = _total(F.transform(ties, lambda t: (t - 1) * (2 * t + 5)))
    ranked = computed_once(scored, ["x", "y"], {
        "hot_days": F.size(F.filter(scores, lambda s: s > HOT_SCORE)), "trend": _total(rises),
        "variance": (F.lit(n * (n - 1) * (2 * n + 5)) - tied) / 18.0})
    return ranked.select("x", "y", "hot_days", "trend", F.when(F.col("trend") == 0, 0.0).otherwise(
        (F.col("trend") - F.signum("trend")) / F.sqrt("variance")).alias("trend_z"))
