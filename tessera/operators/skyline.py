"""Businesses that no other of their category beats on distance, stars and reviews together."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.places import with_distance


def unbeaten(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of each category that no other row of it beats.

    Rows go from near to far, better ones first, so only earlier rows can beat a later one. Of
    these, a short staircase is kept: the more stars, the fewer reviews.
    """
    rows = rows.sort_values(["category", "distance_miles", "stars", "review_count"], ascending=[True, True, False, False])
    keep, before, category = [], None, None
    for row in zip(rows["category"], rows["distance_miles"], rows["stars"], rows["review_count"]):
        if row == before:
            keep.append(keep[-1])
            continue
        if row[0] != category:
            category, stars, reviews = row[0], [], []
        before = row
        at = bisect_left(stars, row[2])
        good = at == len(stars) or reviews[at] < row[3]
        keep.append(good)
        if good:
            end = at + (at < len(stars) and stars[at] == row[2])
            begin = at
            while begin and reviews[begin - 1] <= row[3]:
                begin -= 1
            stars[begin:end], reviews[begin:end] = [row[2]], [row[3]]
    return rows[keep]


def unbeaten_businesses(businesses: DataFrame, lat: float, lon: float) -> DataFrame:
    """``category, business_id, distance_miles, stars, review_count`` of every unbeaten business.

    One business beats another if it is no farther from (lat, lon), has no fewer stars and no
    fewer reviews, and is better in one of these. Repeated documents are one business; those
    without coordinates and null categories are left out. Each task first drops what its own rows
    beat, so the busiest category arrives at its last task as a few rows from each.
    """
    known = businesses.dropDuplicates(["business_id"])
    offered = (with_distance(known, lat, lon)
               .select(F.explode(F.array_distinct("categories")).alias("category"), "business_id", "distance_miles", "stars", "review_count")
               .where("category IS NOT NULL"))

    def local(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(unbeaten, frames)

    return offered.mapInPandas(local, offered.schema).groupBy("category").applyInPandas(unbeaten, offered.schema)
