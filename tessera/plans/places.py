"""Business search jobs over the ``businesses`` documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import competitors, skyline
from tessera.operators import places as pl
from tessera.session import join_path, new_run_dir
from tessera.sources.sinks import write_csv, write_lines
from tessera.sources.tables import read_table

# Parameters of the stored searches.
CITY = "Calvera"
CATEGORIES = ["Restaurants", "Pizza"]
LATITUDE, LONGITUDE = 38.0, -100.0
RADIUS_MILES = 600.0


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def search_city(spark: SparkSession, businesses: DataFrame, city: str, out_path: str) -> DataFrame:
    """Businesses of one city; also written as ``name$full_address$city$state`` lines."""
    found = pl.businesses_in_city(businesses, city)
    write_lines(found, out_path, sep="$")
    return found


def business_city_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Businesses whose city is exactly 'Calvera', written as dollar-separated lines."""
    out = out_dir or new_run_dir(spark, "city-search")
    return search_city(spark, _businesses(spark, data_dir), CITY, join_path(out, "output_city"))


def businesses_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses carrying both Restaurants and Pizza."""
    return pl.businesses_with_categories(_businesses(spark, data_dir), CATEGORIES)


def business_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine miles from (38, -100) to every business with coordinates."""
    return pl.business_distances(_businesses(spark, data_dir), LATITUDE, LONGITUDE)


def business_distances_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles from (38, -100) by the older formula, for comparison with old results."""
    return pl.business_distances(_businesses(spark, data_dir), LATITUDE, LONGITUDE, legacy=True)


def search_location(spark: SparkSession, businesses: DataFrame, categories: list[str],
                    lat: float, lon: float, radius: float, out_path: str) -> DataFrame:
    """Names within the radius carrying every category; also written one per line."""
    found = pl.businesses_near(businesses, categories, lat, lon, radius, match="all")
    write_lines(found, out_path)
    return found


def business_location_search(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Restaurants serving pizza within 600 miles of (38, -100)."""
    out = out_dir or new_run_dir(spark, "location-search")
    return search_location(spark, _businesses(spark, data_dir), CATEGORIES, LATITUDE, LONGITUDE,
                           RADIUS_MILES, join_path(out, "output_loc"))


def businesses_near_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with either category within 600 miles of (38, -100)."""
    return pl.businesses_near(_businesses(spark, data_dir), CATEGORIES, LATITUDE, LONGITUDE,
                              RADIUS_MILES, match="any")


def export_businesses(spark: SparkSession, businesses: DataFrame, out_path: str,
                      single_file: bool = False) -> DataFrame:
    """Write the documents as a CSV table with a header and return the table.

    By default every task writes its own part file, each starting with the header
    line, so the export scales with the cluster; ``single_file=True`` writes one
    file through one task, for small tables that must be a single file.
    """
    table = pl.tabulate(businesses)
    write_csv(table, out_path, header=True, single_file=single_file)
    return table


def business_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The business documents as a flat table, exported as CSV with a header."""
    out = out_dir or new_run_dir(spark, "export")
    return export_businesses(spark, _businesses(spark, data_dir), join_path(out, "data.csv"))


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other businesses that share a category, for every business."""
    return competitors.nearest_competitors(_businesses(spark, data_dir))


def unbeaten_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The businesses of every category worth considering from (38, -100)."""
    return skyline.unbeaten_businesses(_businesses(spark, data_dir), LATITUDE, LONGITUDE)
