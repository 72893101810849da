"""Taxi hot-zone jobs: zone parsing, the spatial range join and zone counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import zones as zn
from tessera.session import join_path, new_run_dir
from tessera.sources.sinks import write_ranked_csv
from tessera.sources.tables import read_table
from tessera.sources.trips import parse_trips, valid_points
from tessera.sources.zones import zone_bounds as parse_zone_bounds
from tessera.sources.zones import zone_rejects


def zone_bounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored corners and normalised bounds of every parsing zone row.

    Malformed rectangles are written to ``_quarantine`` in the output folder.
    """
    zones = read_table(spark, data_dir, "zones")
    zone_rejects(zones).write.parquet(join_path(out_dir or new_run_dir(spark, "zone-load"), "_quarantine"))
    return parse_zone_bounds(zones)


def points_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (zone row, trip row) pair whose pickup point lies in the zone."""
    return zn.points_in_zones(valid_points(read_table(spark, data_dir, "trips", spread=True)),
                              read_table(spark, data_dir, "zones"))


def hot_zones_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct zone with its pickup count, zones without pickups included."""
    return zn.zone_point_counts(valid_points(read_table(spark, data_dir, "trips", spread=True)),
                                read_table(spark, data_dir, "zones"),
                                per_zone_row=False, include_empty=True)


def zone_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups inside each distinct zone per day of month."""
    pickups = parse_trips(read_table(spark, data_dir, "trips", spread=True))
    return zn.zone_point_counts(pickups, read_table(spark, data_dir, "zones"),
                                per_zone_row=False, extra_keys=["day_of_month"]) \
        .select("rectangle", "day_of_month", "point_count")


def zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups inside each distinct zone per hour of day (0-23), whatever the date:
    when each zone is busy. Trips must have a valid time and point."""
    pickups = parse_trips(read_table(spark, data_dir, "trips", spread=True)).withColumn(
        "hour", F.hour("pickup_ts"))
    return zn.zone_point_counts(pickups, read_table(spark, data_dir, "zones"),
                                per_zone_row=False, extra_keys=["hour"]) \
        .select("rectangle", "hour", "point_count")


def hot_zone_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Hit zones and their pair counts (a rectangle listed twice counts twice)."""
    return zn.zone_point_counts(valid_points(trips), zones, per_zone_row=True)


def hot_zones_by_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-zone result ordered by stored corners, descending, with positions."""
    return zn.by_corners(hot_zone_counts(read_table(spark, data_dir, "trips", spread=True),
                                         read_table(spark, data_dir, "zones")))


def run_hot_zone_analysis(spark: SparkSession, trips: DataFrame, zones: DataFrame,
                          out_path: str) -> DataFrame:
    """Count pickups per zone, write headerless CSV ``"rectangle",count`` sorted by
    rectangle text (overwriting ``out_path``), and return the written rows."""
    counts = hot_zone_counts(trips, zones)
    write_ranked_csv(counts, out_path, order_by=["rectangle"], single_file=True)
    return spark.read.schema("rectangle string, point_count bigint").csv(out_path)


def hot_zone_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hit zones with their pickup counts, sorted by rectangle; also written as CSV."""
    out = out_dir or new_run_dir(spark, "hot-zones")
    return run_hot_zone_analysis(spark, read_table(spark, data_dir, "trips", spread=True),
                                 read_table(spark, data_dir, "zones"), out)
