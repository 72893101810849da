"""Raw taxi trip records: pickup time and pickup point parsing.

Valid time: exactly ``yyyy-MM-dd HH:mm:ss`` with two-digit 24-hour fields naming a
real calendar time. It is read as wall-clock time (``timestamp_ntz``), so the
session time zone never shifts it.

Valid point: after removing every '(' and ')', exactly two comma-separated fields,
each a decimal number once surrounding spaces are trimmed; longitude first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import DECIMAL_BODY, computed_once

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# Two decimal numbers separated by one comma, spaces around each allowed; it is
# matched after every '(' and ')' has been removed.
POINT_PATTERN = rf"^ *{DECIMAL_BODY} *, *{DECIMAL_BODY} *\z"


def trips_from_lines(lines: DataFrame) -> DataFrame:
    """``trip_id, pickup_time, pickup_point`` of ';'-separated text lines (``line_id, line``).

    Fields are not quoted; one carriage return at the end is dropped, and a missing field is null.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ";", -1)
    return lines.select(F.col("line_id").alias("trip_id"), F.get(fields, F.lit(1)).alias("pickup_time"),
                        F.get(fields, F.lit(5)).alias("pickup_point"))


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; null for any other text or an
    impossible date or time (month 13, 30 February, hour 24)."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _located(trips: DataFrame, keep: list[str], point_col: str = "pickup_point",
             more: dict[str, Column] | None = None) -> DataFrame:
    """``keep``, the expressions in ``more``, and ``lon, lat`` of the ``(lon,lat)`` text in
    ``point_col`` (both null unless it is valid).

    The text without brackets is a column of its own, and so is the valid text: each row is
    stripped and matched once, and the numbers are the parts before and after its only comma.
    """
    bare, point = F.col("_bare"), F.col("_point")
    matched = (trips.withColumn("_bare", F.replace(F.replace(point_col, F.lit("(")), F.lit(")")))
               .withColumn("_point", F.when(bare.rlike(POINT_PATTERN), bare)))
    return computed_once(matched, keep, {
        **(more or {}), "lon": F.substring_index(point, ",", 1).try_cast("double"),
        "lat": F.substring_index(point, ",", -1).try_cast("double")})


def with_parsed_pickup(trips: DataFrame) -> DataFrame:
    """``trip_id, pickup_ts, lon, lat`` for each trip row (null where invalid)."""
    return _located(trips, ["trip_id"], more={"pickup_ts": parse_wall_clock(F.col("pickup_time"))})


def with_coordinates(df: DataFrame, point_col: str = "pickup_point") -> DataFrame:
    """Add ``lon, lat`` parsed from ``(lon,lat)`` text (null where invalid)."""
    return _located(df, df.columns, point_col)


def with_calendar(df: DataFrame, ts_col: str = "pickup_ts") -> DataFrame:
    """Add ``day_of_month`` and ``day_of_year`` of a timestamp column."""
    return df.withColumn("day_of_month", F.dayofmonth(ts_col)) \
        .withColumn("day_of_year", F.dayofyear(ts_col))


def parse_trips(trips: DataFrame) -> DataFrame:
    """Rows with a valid pickup time and point: ``trip_id, pickup_ts, lon, lat,
    day_of_month, day_of_year``. Repeated rows stay repeated."""
    valid = (with_parsed_pickup(trips)
             .where(F.col("pickup_ts").isNotNull() & F.col("lon").isNotNull()))
    return with_calendar(valid).select("trip_id", "pickup_ts", "lon", "lat", "day_of_month",
                                       "day_of_year")


def trip_rejects(trips: DataFrame) -> DataFrame:
    """``trip_id, reason`` for rows with an invalid time ('time'), point ('point') or
    both ('both'). Together with ``parse_trips`` every row is accounted for once."""
    parsed = with_parsed_pickup(trips)
    bad_time = F.col("pickup_ts").isNull()
    bad_point = F.col("lon").isNull()
    return (parsed.where(bad_time | bad_point)
            .select("trip_id",
                    F.when(bad_time & bad_point, F.lit("both"))
                    .when(bad_time, F.lit("time"))
                    .otherwise(F.lit("point")).alias("reason")))


def valid_points(trips: DataFrame) -> DataFrame:
    """``trip_id, lon, lat`` of every row with a valid pickup point (time ignored)."""
    return _located(trips, ["trip_id"]).where(F.col("lon").isNotNull())
