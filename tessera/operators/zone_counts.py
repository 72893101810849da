"""Points inside rectangles, counted without making the pairs.

Where zones overlap, points lie in many of them, and the pairs grow with the product of both
tables. Here the points are cut into pieces by longitude and, once more, into strips by latitude.
The pieces and strips that hold a zone's edges are searched point by point; between them lie
whole ones, which are counted by their numbers alone. So a zone is counted in five places at
most, however many points there are, and the work grows about as the points and the zones do.

In each place every zone covers a run of the points sorted by longitude, and blocks of 1, 2, 4,
8 ... of these points, sorted by latitude in each, give the count of any run by a few binary
searches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written_once

PIECE_BITS = 18  # a piece or strip has up to 2 ** PIECE_BITS locations
ZONES = 50_000  # about as many zones are counted in a place at once
PIECE, STRIP, GRID = 0, 1, 2  # kinds of places


def counts_inside(points: pd.DataFrame, zones: pd.DataFrame, group: np.ndarray, groups: int) -> np.ndarray:
    """The weight ``n`` of the points inside each zone (rows) by group of points (columns)."""
    order = np.argsort(points["lon"].to_numpy(), kind="stable")
    lon, lat, weight, group = points["lon"].to_numpy()[order], points["lat"].to_numpy()[order], points["n"].to_numpy()[order], group[order]
    start, end = np.searchsorted(lon, zones["min_lon"], "left"), np.searchsorted(lon, zones["max_lon"], "right")
    lats = np.sort(lat)
    rank = np.searchsorted(lats, lat)
    low, high = np.searchsorted(lats, zones["min_lat"], "left"), np.searchsorted(lats, zones["max_lat"], "right")
    width, block, every = len(lat) + 1, np.arange(len(lat)), np.arange(groups)
    found = np.zeros((len(zones), groups), dtype=np.int64)
    while (left := start < end).any():
        # A run that starts or ends within a pair of blocks takes the single block there.
        first, last = np.flatnonzero(left & (start % 2 == 1)), np.flatnonzero(left & (end % 2 == 1))
        if len(first) or len(last):
            place = (block * groups + group) * width + rank
            by_place = np.argsort(place)
            place, total = place[by_place], np.concatenate([[0], np.cumsum(weight[by_place])])
            for rows, taken in ((first, start[first]), (last, end[last] - 1)):
                base = (taken[:, None] * groups + every) * width
                found[rows] += total[np.searchsorted(place, base + high[rows, None])] - total[np.searchsorted(place, base + low[rows, None])]
        start, end, block = (start + 1) // 2, end // 2, block // 2
    return found


def located_points(points: DataFrame, keys: list[str]) -> DataFrame:
    """``lon, lat, [keys...], n, piece, strip``: points by location, cut by longitude and by latitude."""
    located = points.where("lon IS NOT NULL AND lat IS NOT NULL").groupBy("lon", "lat", *keys).agg(F.count(F.lit(1)).alias("n"))
    for name, order in (("piece", ["lon", "lat"]), ("strip", ["lat", "lon"])):
        located = written_once(located.repartitionByRange(*order).sortWithinPartitions(*order)
                               .withColumn(name, F.shiftright(F.monotonically_increasing_id(), PIECE_BITS)), f"{name}s")
    return located


def _cuts(located: DataFrame, name: str, axis: str) -> np.ndarray:
    """Number, first and last coordinate of every piece or strip: a short list, one for each ``2 ** PIECE_BITS`` locations."""
    found = located.groupBy(name).agg(F.min(axis), F.max(axis)).collect()
    return np.array(sorted(map(tuple, found)), dtype=float).reshape(-1, 3).T


def places_to_count(zones: pd.DataFrame, pieces: np.ndarray, strips: np.ndarray, slices: int) -> pd.DataFrame:
    """``kind, place`` and the outline to count there, for each zone in up to five places.

    Between the pieces with a zone's west and east edges, an outline has numbers of pieces for
    longitudes; in the grid it has numbers of strips for latitudes, too.
    """
    west, east = np.searchsorted(pieces[2], zones["min_lon"], "left"), np.searchsorted(pieces[1], zones["max_lon"], "right") - 1
    south, north = np.searchsorted(strips[2], zones["min_lat"], "left"), np.searchsorted(strips[1], zones["max_lat"], "right") - 1
    met = (west <= east) & (south <= north)
    zones, west, east, south, north = zones[met], west[met], east[met], south[met], north[met]
    inner = zones.assign(min_lon=pieces[0][west] + 1, max_lon=pieces[0][east] - 1)
    whole = inner.assign(min_lat=strips[0][south] + 1, max_lat=strips[0][north] - 1)
    wide, high = east > west + 1, north > south + 1
    found = [zones.assign(kind=PIECE, place=pieces[0][west]), zones.assign(kind=PIECE, place=pieces[0][east])[east > west],
             inner.assign(kind=STRIP, place=strips[0][south])[wide], inner.assign(kind=STRIP, place=strips[0][north])[wide & (north > south)],
             *[whole.assign(kind=GRID, place=i)[wide & high] for i in range(slices)]]
    return pd.concat(found).astype({"place": "int64"})


def count_by_zone(points: DataFrame, zones: DataFrame, keys: list[str]) -> DataFrame:
    """``zone, [keys...], n`` for every zone and keys with a point inside.

    ``zones`` has ``zone`` (a number), ``min_lon, max_lon, min_lat, max_lat``.
    """
    located = located_points(points, keys)
    cells = written_once(located.groupBy("piece", "strip", *keys).agg(F.sum("n").alias("n")), "grid")
    slices = (cells.count() >> PIECE_BITS) + 1
    pieces, strips = _cuts(located, "piece", "lon"), _cuts(located, "strip", "lat")

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield places_to_count(batch, pieces, strips, slices)

    outline = ["min_lon", "max_lon", "min_lat", "max_lat"]
    wanted = written_once(zones.select("zone", *outline).mapInPandas(
        placed, "zone bigint, min_lon double, max_lon double, min_lat double, max_lat double, kind int, place bigint"), "places")
    # Places with very many zones are shared by several tasks; those without are left out.
    loads = wanted.groupBy("kind", "place").agg((F.floor(F.count(F.lit(1)) / ZONES) + 1).cast("int").alias("parts"))

    def there(rows: DataFrame, kind: int, place: str, lon: str, lat: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.expr(place).cast("bigint").alias("place"),
                           F.col(lon).cast("double").alias("lon"), F.col(lat).cast("double").alias("lat"), *keys, "n")

    counted = (there(located, PIECE, "piece", "lon", "lat").unionByName(there(located, STRIP, "strip", "piece", "lat"))
               .unionByName(there(cells, GRID, f"pmod(xxhash64({', '.join(keys or ['piece'])}), {slices})", "piece", "strip")))
    dealt = counted.join(loads, ["kind", "place"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    asked = wanted.join(loads, ["kind", "place"]).withColumn("part", F.pmod(F.xxhash64("zone"), F.col("parts")).cast("int")).drop("parts")
    schema = located.select(F.lit(0).cast("bigint").alias("zone"), *keys, "n").schema

    def count(here: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        if here.empty or over.empty:
            return pd.DataFrame(columns=schema.names)
        group = here.groupby(keys, sort=False, dropna=False).ngroup().to_numpy() if keys else np.zeros(len(here), dtype=np.int64)
        labels = here[keys].drop_duplicates()
        found = counts_inside(here, over, group, len(labels) if keys else 1)
        zone, at = np.nonzero(found)
        return pd.DataFrame({"zone": over["zone"].to_numpy()[zone], **{k: labels[k].to_numpy()[at] for k in keys}, "n": found[zone, at]})

    place = ["kind", "place", "part"]
    return (dealt.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(count, schema)
            .groupBy("zone", *keys).agg(F.sum("n").alias("n")))
