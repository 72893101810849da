"""Zone rectangles given as text ``x1,y1,x2,y2``: any two opposite corners.

The text is the zone's identity and is kept byte for byte. A rectangle parses when
it is exactly four comma-separated decimal numbers, spaces around them allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strict_double, trim_spaces


def with_parsed_rectangle(zones: DataFrame, rect_col: str = "rectangle") -> DataFrame:
    parts = F.split(F.col(rect_col), ",", -1)
    four = F.size(parts) == 4
    corners = [strict_double(trim_spaces(F.element_at(parts, i))) for i in range(1, 5)]
    ok = four
    for c in corners:
        ok = ok & c.isNotNull()
    names = ["x1", "y1", "x2", "y2"]
    return zones.select("*", *[F.when(ok, c).alias(n) for c, n in zip(corners, names)],
                        F.coalesce(ok, F.lit(False)).alias("parses"))


def zone_bounds(zones: DataFrame) -> DataFrame:
    """One row per parsing zone row, repeats kept: the stored corners and the
    normalised bounds ``min_lon, max_lon, min_lat, max_lat``."""
    parsed = with_parsed_rectangle(zones).where(F.col("parses"))
    return parsed.select(
        "rectangle", "x1", "y1", "x2", "y2",
        F.least("x1", "x2").alias("min_lon"), F.greatest("x1", "x2").alias("max_lon"),
        F.least("y1", "y2").alias("min_lat"), F.greatest("y1", "y2").alias("max_lat"))


def zone_rejects(zones: DataFrame) -> DataFrame:
    """Zone rows whose rectangle does not parse (the quarantine)."""
    return with_parsed_rectangle(zones).where(~F.col("parses")).select("rectangle")
