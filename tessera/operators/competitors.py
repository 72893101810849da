"""The nearest other businesses that share a category: a nearest-neighbour join.

Places are points on the unit sphere in space, so neither the date line nor the poles need
care, and straight distances order them as great-circle ones do. The businesses of each
category are sorted along a curve that keeps near places together, and cut into pieces. Those
next to a business on the curve bound how far its search must go, so it visits its own piece
and only those others that come within that bound. A task compares the visitors of a piece
with its businesses, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_miles
from tessera.session import written_once

PIECE_BITS = 15  # a piece has up to 2 ** PIECE_BITS rows
COMPARED = 32  # rows of a block, compared at once
MARGIN = 1e-12  # for rounding, as a share of the sphere's radius
AXES = ["x", "y", "z"]


def _spread_bits(number: Column) -> Column:
    """The 20 bits of a number, two zeros before each."""
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F),
                        (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def _offered(businesses: DataFrame, k: int) -> DataFrame:
    """One row for each category of a business, with its place in space and on the curve.

    ``spare`` marks those after the first ``k + 1`` at their spot: they can't be among the ``k``
    nearest of any business, and their own nearest are at the same spot.
    """
    known = (businesses.where("latitude IS NOT NULL AND longitude IS NOT NULL")
             .select("business_id", "latitude", "longitude", "categories").dropDuplicates(["business_id"]))
    here = Window.partitionBy("category", "latitude", "longitude").orderBy("business_id")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    numbers = [F.least(F.floor((F.col(a) + 1) * 2 ** 19), F.lit(2 ** 20 - 1)).cast("bigint") for a in AXES]
    codes = [F.shiftleft(_spread_bits(number), i) for i, number in enumerate(numbers)]
    return (known.select("business_id", "latitude", "longitude", F.explode(F.array_distinct("categories")).alias("category"))
            .where("category IS NOT NULL").withColumn("spare", F.row_number().over(here) > k + 1)
            .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
            .withColumn("curve", codes[0].bitwiseOR(codes[1]).bitwiseOR(codes[2])))


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else iter(())


def reaches(categories: np.ndarray, spots: np.ndarray, k: int) -> np.ndarray:
    """A distance from each row within which ``k + 1`` rows of its category lie, itself included.

    Rows are sorted by category and along the curve, and compared in blocks. 4 (more than the
    sphere's diameter) stands for too few rows.
    """
    reach = np.full(len(spots), 4.0)
    for start, end in _runs(categories):
        if (size := min(2 * max(COMPARED, k + 1), end - start)) > k:
            rows = np.minimum(np.arange(start, end, size), end - size)[:, None] + np.arange(size)
            block = spots[rows]
            squares = sum((block[:, :, None, a] - block[:, None, :, a]) ** 2 for a in range(3))
            reach[rows] = np.sqrt(np.partition(squares, k, axis=2)[:, :, k])
    return reach


def _pieces(offered: DataFrame, k: int) -> DataFrame:
    """``offered`` in pieces, each row with its number ``at`` on the curve and its ``reach``."""
    def with_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = reaches(pd.factorize(rows["category"])[0], rows[AXES].to_numpy(), k)
            yield rows.assign(reach=np.where(rows["spare"], 0.0, found + MARGIN))

    order = ["category", "curve", "latitude", "longitude", "business_id"]
    placed = (offered.repartitionByRange(*order).sortWithinPartitions(*order).drop("curve"))
    return written_once(placed.mapInPandas(with_reach, placed.withColumn("reach", F.lit(0.0)).schema)
                        .withColumn("at", F.monotonically_increasing_id())
                        .withColumn("piece", F.shiftright("at", PIECE_BITS)), "pieces")


def _visitors(pieces: DataFrame) -> DataFrame:
    """Each row once for every piece with businesses of its category within its reach: ``visited``."""
    boxes = (pieces.where("NOT spare").groupBy("category", F.col("piece").alias("visited"))
             .agg(*[f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))]))
    searched = (pieces.groupBy("category", "piece")
                .agg(*[F.min(F.col(a) - F.col("reach")).alias(f"from_{a}") for a in AXES],
                     *[F.max(F.col(a) + F.col("reach")).alias(f"to_{a}") for a in AXES]))
    near = (searched.join(boxes, "category").where(" AND ".join(f"from_{a} <= high_{a} AND to_{a} >= low_{a}" for a in AXES))
            .select("category", "piece", *boxes.columns[1:]))
    gaps = [F.pow(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)), 2) for a in AXES]
    return (pieces.join(near, ["category", "piece"]).where(F.sqrt(gaps[0] + gaps[1] + gaps[2]) <= F.col("reach"))
            .select("visited", "at", "category", "business_id", "latitude", "longitude", *AXES, "reach"))


def nearest_rows(spots: np.ndarray, visitors: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a visitor and a spot that is within its reach and among its ``k + 1`` nearest, ties included.

    Both are sorted along the curve, so the rows of a block lie close together.
    """
    starts = np.arange(0, len(spots), COMPARED)
    low, high = np.minimum.reduceat(spots, starts), np.maximum.reduceat(spots, starts)
    found = []
    for first in range(0, len(visitors), COMPARED):
        block, limit = visitors[first:first + COMPARED], reach[first:first + COMPARED]
        gap = np.maximum(np.maximum(low - block.max(axis=0), block.min(axis=0) - high), 0)
        near = starts[(gap * gap).sum(axis=1) <= limit.max() ** 2]
        rows = (near[:, None] + np.arange(COMPARED)).ravel()
        rows = rows[rows < len(spots)]
        there = spots[rows]
        distance = np.sqrt(sum((block[:, a, None] - there[:, a]) ** 2 for a in range(3)))
        if len(rows) > k:
            limit = np.minimum(limit, np.partition(distance, k, axis=1)[:, k] + MARGIN)
        visitor, row = np.nonzero(distance <= limit[:, None])
        found.append((visitor + first, rows[row]))
    return np.concatenate([v for v, _ in found]), np.concatenate([r for _, r in found])


def _compared(visitors: DataFrame, pieces: DataFrame, k: int) -> DataFrame:
    """``business_id, latitude, longitude, competitor_id, there_latitude, there_longitude`` of near businesses."""
    def compare(here: pa.Table, there: pa.Table) -> pa.Table:
        here, there = here.sort_by("at"), there.sort_by("at")
        spots, visits = (np.column_stack([t[a].to_numpy() for a in AXES]) for t in (there, here))
        reach, offers = here["reach"].to_numpy(), {}
        names = there["category"].to_numpy()
        for start, end in _runs(names):
            offers[names[start]] = start, end
        names, pairs = here["category"].to_numpy(), [(np.zeros(0, int), np.zeros(0, int))]
        for start, end in _runs(names):
            if names[start] in offers:
                first, last = offers[names[start]]
                visitor, row = nearest_rows(spots[first:last], visits[start:end], reach[start:end], k)
                pairs.append((visitor + start, row + first))
        visitor, row = (np.concatenate(side) for side in zip(*pairs))
        ours, theirs = (t.select(["business_id", "latitude", "longitude"]).take(pa.array(i)) for t, i in ((here, visitor), (there, row)))
        return pa.table([*ours.columns, *theirs.columns], names=[*ours.column_names, "competitor_id", "there_latitude", "there_longitude"])

    columns = ["piece", "at", "category", "business_id", "latitude", "longitude", *AXES]
    there = pieces.where("NOT spare").select(columns).toDF(*columns)  # new columns: both sides come from one table
    return visitors.groupBy("visited").cogroup(there.groupBy("piece")).applyInArrow(
        compare, "business_id string, latitude double, longitude double, competitor_id string, there_latitude double, there_longitude double")


def nearest_competitors(businesses: DataFrame, k: int = 5) -> DataFrame:
    """``business_id, rank, competitor_id, distance_miles``: the ``k`` nearest that share a category.

    Repeated documents of a business are one; those without coordinates are left out, and so
    are null categories. Competitors at one spot go by business_id. A business with fewer
    competitors has fewer rows.
    """
    pieces = _pieces(_offered(businesses, k), k)
    distance = haversine_miles(*map(F.col, ("latitude", "longitude", "there_latitude", "there_longitude")))
    rivals = (_compared(_visitors(pieces), pieces, k).where("competitor_id != business_id")
              .select("business_id", "competitor_id", distance.alias("distance_miles")))
    # A rival found in several categories has the same distance in each, and so one rank.
    order = Window.partitionBy("business_id").orderBy("distance_miles", "competitor_id")
    return (rivals.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
            .dropDuplicates(["business_id", "rank"]).select("business_id", "rank", "competitor_id", "distance_miles"))
