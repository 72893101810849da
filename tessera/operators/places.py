"""Business search: by city, by category and by distance from a location.

Category tests are array expressions on the stored list (no explode, no UDF).
Radius searches first apply a latitude band, a plain range predicate on a stored
column that Parquet statistics can use to skip row groups, and only then compute
great-circle distances on the survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_miles, latitude_band, legacy_distance_miles


def businesses_in_city(businesses: DataFrame, city: str) -> DataFrame:
    """``name, full_address, city, state`` of rows whose city equals ``city`` exactly."""
    return (businesses.where(F.col("city") == F.lit(city))
            .select("name", "full_address", "city", "state"))


def _wanted(categories: list[str]) -> Column:
    return F.array(*[F.lit(c) for c in categories]).cast("array<string>")


def has_all_categories(categories: list[str]) -> Column:
    """True when the row's categories contain every requested one (null counts as
    empty; an empty request matches every row)."""
    if not categories:
        return F.lit(True)
    stored = F.coalesce(F.col("categories"), F.array().cast("array<string>"))
    return F.size(F.array_except(_wanted(categories), stored)) == 0


def has_any_category(categories: list[str]) -> Column:
    """True when the row's categories share at least one element with the request."""
    if not categories:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(F.col("categories"), _wanted(categories)), F.lit(False))


def businesses_with_categories(businesses: DataFrame, categories: list[str]) -> DataFrame:
    """``business_id, name`` of rows carrying every requested category."""
    return businesses.where(has_all_categories(categories)).select("business_id", "name")


def with_distance(businesses: DataFrame, lat: float, lon: float, legacy: bool = False) -> DataFrame:
    """Rows with both coordinates, plus ``distance_miles`` from (lat, lon)."""
    formula = legacy_distance_miles if legacy else haversine_miles
    located = businesses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.withColumn("distance_miles", formula(
        F.lit(float(lat)), F.lit(float(lon)), F.col("latitude"), F.col("longitude")))


def business_distances(businesses: DataFrame, lat: float, lon: float,
                       legacy: bool = False) -> DataFrame:
    """``business_id, name, distance_miles`` for every row with coordinates."""
    return with_distance(businesses, lat, lon, legacy).select("business_id", "name",
                                                              "distance_miles")


def businesses_near(businesses: DataFrame, categories: list[str], lat: float, lon: float,
                    radius_miles: float, match: str = "all") -> DataFrame:
    """``name`` of rows matching the categories (``match='all'`` or ``'any'``) whose
    great-circle distance from (lat, lon) is at most ``radius_miles``."""
    if match == "all":
        category_ok = has_all_categories(categories)
    elif match == "any":
        category_ok = has_any_category(categories)
    else:
        raise ValueError("match must be 'all' or 'any'")
    candidates = businesses.where(latitude_band(F.col("latitude"), lat, radius_miles)
                                  & category_ok)
    return (with_distance(candidates, lat, lon)
            .where(F.col("distance_miles") <= F.lit(float(radius_miles)))
            .select("name"))


def tabulate(businesses: DataFrame) -> DataFrame:
    """The documents as a flat table: categories become JSON array text, the other
    fields keep their values and order."""
    cols = [F.to_json(F.col(c)).alias(c) if c == "categories" else F.col(c)
            for c in businesses.columns]
    return businesses.select(*cols)
