"""Space-time hot spots of taxi pickups (Getis-Ord Gi*).

Plan shape, chosen for very large trip tables:

1. Parse and bin every pickup (narrow), keep in-grid cells, and count per cell.
   The count is a hash aggregate with map-side partial aggregation, so a hot
   taxi stand collapses to one row per task before the shuffle, and the result
   is bounded by the grid size (102,951 cells by default), not by the data.
2. Everything after that runs on the bounded cell table. The grid moments are
   window sums over that table (per month for monthly scores), so they ride along
   with each cell row: the trips are read once, with no join and no subquery.
3. Neighbourhood sums scatter each occupied cell's count to its 27 neighbours and
   aggregate by target, which is linear in occupied cells (no band self-join).
4. The top cells come from ``orderBy(...).limit(k)``, planned as a per-partition
   top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cells import (CELL_STEP, NEIGHBOUR_OFFSETS, Grid, cell_index, gi_star,
                                     neighbourhood_weight)

DEFAULT_GRID = Grid()
TOP_CELLS = 50


def with_cells(pickups: DataFrame, step: float = CELL_STEP) -> DataFrame:
    """Add the cell ``x, y, z`` of each parsed pickup; z is the day of month."""
    return (pickups.withColumn("x", cell_index(F.col("lon"), step))
            .withColumn("y", cell_index(F.col("lat"), step))
            .withColumn("z", F.dayofmonth("pickup_ts").cast("int")))


def clip_to_grid(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep rows whose cell numbers lie inside the grid's inclusive bounds."""
    kept = cells.where(grid.contains(F.col("x"), F.col("y"), F.col("z")))
    return kept.withColumns({axis: F.col(axis).cast("int") for axis in ("x", "y", "z")})


def trip_cells(pickups: DataFrame, step: float = CELL_STEP) -> DataFrame:
    """``trip_id, x, y, z`` for parsed pickups; z is the day of month. No bounds, but a cell
    number beyond the range of an int is null."""
    return with_cells(pickups, step).select(
        "trip_id", F.col("x").try_cast("int").alias("x"), F.col("y").try_cast("int").alias("y"), "z")


def cell_counts(pickups: DataFrame, grid: Grid = DEFAULT_GRID, step: float = CELL_STEP,
                extra_keys: list[str] | None = None) -> DataFrame:
    """``[extra_keys...], x, y, z, n``: pickups per occupied in-grid cell."""
    keys = list(extra_keys or [])
    cells = with_cells(pickups.select(*keys, "lon", "lat", "pickup_ts"), step)
    return (clip_to_grid(cells, grid)
            .groupBy(*keys, "x", "y", "z").agg(F.count(F.lit(1)).alias("n")))


def with_neighbour_counts(cells: DataFrame, grid: Grid = DEFAULT_GRID,
                          include_self: bool = True) -> DataFrame:
    """Add ``weight``: the number of grid cells in each cell's 3x3x3 neighbourhood."""
    return cells.withColumn("weight", neighbourhood_weight(F.col("x"), F.col("y"), F.col("z"),
                                                           grid, include_self))


def _square(column: str) -> Column:
    """The square as a double: that of a large count does not fit a bigint."""
    return F.col(column).cast("double") * F.col(column).cast("double")


def grid_moments(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row: ``cells, points, mean, stddev`` over all grid cells, empty ones as 0.

    ``stddev`` is the population deviation, clamped at 0 against rounding.
    """
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("points"),
                      F.coalesce(F.sum(_square("n")), F.lit(0.0)).alias("squares"))
    n = float(grid.cells)
    mean = F.col("points") / F.lit(n)
    return sums.select(
        F.lit(grid.cells).cast("bigint").alias("cells"), "points",
        mean.alias("mean"),
        F.sqrt(F.greatest(F.col("squares") / F.lit(n) - mean * mean, F.lit(0.0))).alias("stddev"))


def with_moments(counts: DataFrame, grid: Grid = DEFAULT_GRID,
                 keys: list[str] | None = None) -> DataFrame:
    """Add ``_mean`` and ``_stddev`` of the counts over the whole grid (per ``keys``).

    The window holds one row per occupied cell of one grid, so its partition is
    bounded by the grid size whatever the number of trips.
    """
    w = Window.partitionBy(*(keys or []))
    n = float(grid.cells)
    mean = F.sum("n").over(w).cast("double") / F.lit(n)
    squares = F.sum(_square("n")).over(w) / F.lit(n)
    return (counts.withColumn("_mean", mean)
            .withColumn("_stddev", F.sqrt(F.greatest(squares - F.col("_mean") * F.col("_mean"),
                                                     F.lit(0.0)))))


def cell_neighbourhoods(counts: DataFrame, grid: Grid = DEFAULT_GRID,
                        extra_keys: list[str] | None = None,
                        include_self_in_weight: bool = True,
                        carry: list[str] | None = None) -> DataFrame:
    """``x, y, z, n, local_sum, occupied, weight`` per occupied cell.

    Each occupied cell sends its count to the 27 cells around it (itself
    included); grouping by target gives the neighbourhood sum and the number of
    occupied neighbours, and targets that are not occupied are dropped. Columns
    in ``carry`` are kept from the cell's own row.
    """
    keys = list(extra_keys or [])
    carry = list(carry or [])
    sends = F.explode(F.array(*[
        F.struct((F.col("x") + dx).alias("tx"), (F.col("y") + dy).alias("ty"),
                 (F.col("z") + dz).alias("tz"),
                 F.lit(dx == 0 and dy == 0 and dz == 0).alias("self"))
        for dx, dy, dz in NEIGHBOUR_OFFSETS]))
    scattered = counts.select(*keys, "n", *carry, sends.alias("t"))
    received = (scattered.groupBy(*keys, F.col("t.tx").alias("x"), F.col("t.ty").alias("y"),
                                  F.col("t.tz").alias("z"))
                .agg(F.sum("n").cast("bigint").alias("local_sum"),
                     F.count(F.lit(1)).cast("int").alias("occupied"),
                     F.max(F.when(F.col("t.self"), F.col("n"))).alias("n"),
                     *[F.max(F.when(F.col("t.self"), F.col(c))).alias(c) for c in carry]))
    return (received.where(F.col("n").isNotNull())
            .select(*keys, "x", "y", "z", F.col("n").cast("bigint").alias("n"), "local_sum",
                    "occupied",
                    neighbourhood_weight(F.col("x"), F.col("y"), F.col("z"), grid,
                                         include_self_in_weight).alias("weight"),
                    *carry))


def scored_cells(counts: DataFrame, grid: Grid = DEFAULT_GRID,
                 include_self_in_weight: bool = True,
                 keys: list[str] | None = None) -> DataFrame:
    """``[keys...], x, y, z, gi_star`` for every occupied cell."""
    keys = list(keys or [])
    hoods = cell_neighbourhoods(with_moments(counts, grid, keys), grid, keys,
                                include_self_in_weight, carry=["_mean", "_stddev"])
    return hoods.select(*keys, "x", "y", "z",
                        gi_star(F.col("local_sum"), F.col("weight"), F.col("_mean"),
                                F.col("_stddev"), grid.cells).alias("gi_star"))


def gi_star_scores(counts: DataFrame, grid: Grid = DEFAULT_GRID,
                   include_self_in_weight: bool = True) -> DataFrame:
    """``x, y, z, gi_star`` for every occupied cell (null when the deviation is 0)."""
    return scored_cells(counts, grid, include_self_in_weight)


def _hot_order() -> list[Column]:
    return [F.col("gi_star").desc_nulls_last(), F.col("x").asc(), F.col("y").asc(),
            F.col("z").asc()]


def top_cells(scores: DataFrame, k: int = TOP_CELLS) -> DataFrame:
    """``rank, x, y, z`` of the ``k`` highest scores; ties broken by x, y, z."""
    top = scores.orderBy(*_hot_order()).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*_hot_order())).cast("int").alias("rank"),
                      "x", "y", "z")


def hot_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS,
              include_self_in_weight: bool = True) -> DataFrame:
    """The ``k`` hottest occupied cells of parsed pickups: ``rank, x, y, z``."""
    counts = cell_counts(pickups, grid)
    return top_cells(gi_star_scores(counts, grid, include_self_in_weight), k)


def monthly_hot_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID,
                      k: int = TOP_CELLS) -> DataFrame:
    """``month, rank, x, y, z``: each calendar month (``yyyy-MM``) scored on its own."""
    with_month = pickups.withColumn("month", F.date_format("pickup_ts", "yyyy-MM"))
    counts = cell_counts(with_month, grid, extra_keys=["month"])
    scored = scored_cells(counts, grid, keys=["month"])
    # Each month's window holds at most one row per grid cell.
    w = Window.partitionBy("month").orderBy(*_hot_order())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "rank", "x", "y", "z"))
