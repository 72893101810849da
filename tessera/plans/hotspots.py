"""Taxi hot-spot jobs: parsing, cells, Gi* scores and hot cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cells import Grid
from tessera.operators import hotspots as hs
from tessera.operators import trends
from tessera.session import join_path, new_run_dir
from tessera.sources.sinks import write_ranked_csv
from tessera.sources.tables import read_table
from tessera.sources.trips import parse_trips as parse_trip_rows
from tessera.sources.trips import trip_rejects as trip_reject_rows

GRID = Grid()


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trip_rows(read_table(spark, data_dir, "trips", spread=True))


def parse_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed pickups: trip_id, pickup_ts, lon, lat, day_of_month, day_of_year.

    Trips that do not parse are written, with the reason, to ``_quarantine`` in the output folder.
    """
    out = out_dir or new_run_dir(spark, "trip-load")
    trip_rejects(spark, data_dir).write.parquet(join_path(out, "_quarantine"))
    return _pickups(spark, data_dir)


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup time or point does not parse, with the reason."""
    return trip_reject_rows(read_table(spark, data_dir, "trips", spread=True))


def trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed pickup with its space-time cell, no grid bounds."""
    return hs.trip_cells(_pickups(spark, data_dir))


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per occupied cell of the fixed grid."""
    return hs.cell_counts(_pickups(spark, data_dir), GRID)


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of cell counts over the whole grid."""
    return hs.grid_moments(hs.cell_counts(_pickups(spark, data_dir), GRID), GRID)


def cell_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood sum, occupied neighbours and in-grid weight per occupied cell."""
    return hs.cell_neighbourhoods(hs.cell_counts(_pickups(spark, data_dir), GRID), GRID)


def gi_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* of every occupied cell."""
    return hs.gi_star_scores(hs.cell_counts(_pickups(spark, data_dir), GRID), GRID)


def hot_cells_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells with the weight that leaves the cell itself out (older results)."""
    return hs.hot_cells(_pickups(spark, data_dir), GRID, include_self_in_weight=False)


def monthly_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 cells of each calendar month, each month scored on its own."""
    return hs.monthly_hot_cells(_pickups(spark, data_dir), GRID)


def emerging_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot days of every location with pickups, and whether it heats up or cools down."""
    return trends.emerging_hot_spots(hs.cell_counts(_pickups(spark, data_dir), GRID), GRID)


def run_hot_cell_analysis(spark: SparkSession, trips: DataFrame, out_path: str,
                          k: int = hs.TOP_CELLS) -> DataFrame:
    """Score the cells of raw ``trips``, write the top ``k`` as headerless CSV
    ``x,y,z`` in rank order (overwriting ``out_path``), and return ``rank, x, y, z``
    read back from the written file."""
    top = hs.hot_cells(parse_trip_rows(trips), GRID, k)
    write_ranked_csv(top.select("rank", "x", "y", "z"), out_path, order_by=["rank"],
                     single_file=True, drop_sort_columns=True)
    written = (spark.read.schema("x int, y int, z int").csv(out_path)
               .select(F.monotonically_increasing_id().alias("_o"), "x", "y", "z"))
    # The file holds at most k rows, in rank order.
    return written.select(F.row_number().over(Window.orderBy("_o")).cast("int").alias("rank"),
                          "x", "y", "z")


def hot_cell_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 hottest cells (rank, x, y, z); also written as headerless CSV x,y,z."""
    out = out_dir or new_run_dir(spark, "hot-cells")
    return run_hot_cell_analysis(spark, read_table(spark, data_dir, "trips", spread=True), out)
