"""Spatial range join of pickup points with zone rectangles, and zone counts.

Plan: a binned equi-join instead of a nested loop.

* Every zone gets a level ``L`` so that it covers at most ``max_bins`` (at least
  9) square bins of side ``base_step * 2**L``; it is exploded over exactly those
  bins.
* The zones of a bin are packed into lists of at most ``2 ** LIST_BITS``, so a point
  looks its bin up once and not once for each zone there.
* Every point gets one bin per level in use (the levels are a short list read
  from the zones), and the two sides are equi-joined on ``(level, bx, by)``.
* The exact inclusive containment test runs on the joined pairs. A zone lives at
  one level and a point has one bin per level, so no pair is found twice.

The exploded zone table is broadcast only after counting it against
``broadcast_rows``; beyond that the join is a shuffle join (adaptive execution
splits skewed bins). With a broadcast zone side the points are never shuffled.

Counts per zone don't need the pairs: ``tessera.operators.zone_counts`` makes them
without.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import contains
from tessera.operators.ordering import with_positions
from tessera.operators.zone_counts import count_by_zone
from tessera.session import written_once
from tessera.sources.zones import with_parsed_rectangle, zone_bounds

BASE_STEP = 0.01
MAX_BINS = 64
MAX_LEVEL = 1000
BROADCAST_ROWS = 2_000_000
LIST_BITS = 12  # a list has up to 2 ** LIST_BITS zones of a bin


def _bin(v: Column, level: Column | int, base_step: float) -> Column:
    size = F.lit(base_step) * F.pow(F.lit(2.0), level if isinstance(level, Column) else F.lit(level))
    return F.floor(v / size).cast("long")


def zone_level(max_bins: int = MAX_BINS, base_step: float = BASE_STEP) -> Column:
    """The smallest level whose bins are at least 1/(k-2) of the zone's larger side,
    k = floor(sqrt(max_bins)). A side of width w then spans at most w/s + 2 <= k bins,
    so a zone covers at most k*k bins whatever its size or alignment."""
    per_axis = max(3, int(max_bins ** 0.5))
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    raw = F.ceil(F.log2(extent / F.lit(base_step * (per_axis - 2))))
    return F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(MAX_LEVEL)).cast("int")


def zone_bins(bounds: DataFrame, base_step: float = BASE_STEP,
              max_bins: int = MAX_BINS) -> DataFrame:
    """Explode each zone row over the bins of its level: adds ``level, bx, by``."""
    leveled = bounds.withColumn("level", zone_level(max_bins, base_step))
    xs = F.sequence(_bin(F.col("min_lon"), F.col("level"), base_step),
                    _bin(F.col("max_lon"), F.col("level"), base_step))
    ys = F.sequence(_bin(F.col("min_lat"), F.col("level"), base_step),
                    _bin(F.col("max_lat"), F.col("level"), base_step))
    cells = F.flatten(F.transform(xs, lambda bx: F.transform(ys, lambda by: F.struct(
        bx.alias("bx"), by.alias("by")))))
    return (leveled.select("*", F.explode(cells).alias("_b"))
            .select(*bounds.columns, "level", F.col("_b.bx").alias("bx"),
                    F.col("_b.by").alias("by")))


def _point_bins(points: DataFrame, levels: list[int], base_step: float) -> DataFrame:
    per_level = F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), _bin(F.col("lon"), lv, base_step).alias("bx"),
                 _bin(F.col("lat"), lv, base_step).alias("by")) for lv in levels]))
    return (points.select("*", per_level.alias("_b"))
            .select(*points.columns, F.col("_b.level").alias("level"),
                    F.col("_b.bx").alias("bx"), F.col("_b.by").alias("by")))


@dataclass
class ZoneSide:
    """The zones listed by bin (``level, bx, by, zones``), the bin levels in use, and whether
    the lists are broadcast."""

    bins: DataFrame
    levels: list[int]
    broadcast: bool


def zone_side(bounds: DataFrame, base_step: float = BASE_STEP, max_bins: int = MAX_BINS,
              broadcast_rows: int = BROADCAST_ROWS) -> ZoneSide:
    """List the zones of every bin and decide, by counting the bin rows, whether they are
    small enough to broadcast."""
    # Zones numbered alike in their upper bits share lists, which bounds the length of a list;
    # in order, a zone has the same number when a task runs again.
    part = F.shiftright(F.monotonically_increasing_id(), LIST_BITS)
    numbered = bounds.sortWithinPartitions(*bounds.columns).withColumn("_part", part)
    lists = written_once(
        zone_bins(numbered, base_step, max_bins).groupBy("level", "bx", "by", "_part")
        .agg(F.collect_list(F.struct(*bounds.columns)).alias("zones")).drop("_part"), "zone-lists")
    # The level list is tiny: one value per size class of zone in use.
    levels = sorted(r.level for r in lists.select("level").distinct().collect())
    small = bool(levels) and lists.agg(F.sum(F.size("zones"))).first()[0] <= broadcast_rows
    return ZoneSide(F.broadcast(lists) if small else lists, levels, small)


def range_join(points: DataFrame, bounds: DataFrame, base_step: float = BASE_STEP,
               max_bins: int = MAX_BINS, broadcast_rows: int = BROADCAST_ROWS,
               side: ZoneSide | None = None) -> DataFrame:
    """Every (zone row, point row) pair with the point inside the zone.

    ``points`` needs ``lon, lat``; ``bounds`` needs ``min_lon, max_lon, min_lat,
    max_lat``. Output: all columns of both sides.
    """
    side = side or zone_side(bounds, base_step, max_bins, broadcast_rows)
    if not side.levels:
        # no zone to hit: an empty result that is a stream if the points are one
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in bounds.schema.fields]
        return points.where(F.lit(False)).select("*", *nulls)
    pts = _point_bins(points, side.levels, base_step)
    joined = pts.join(side.bins, ["level", "bx", "by"]).select(*points.columns, F.inline("zones"))
    return joined.where(contains(F.col("min_lon"), F.col("max_lon"), F.col("min_lat"),
                                 F.col("max_lat"), F.col("lon"), F.col("lat")))


def points_in_zones(points: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """``rectangle, trip_id, lon, lat`` for every zone row and point row it contains."""
    bounds = zone_bounds(zones).select("rectangle", "min_lon", "max_lon", "min_lat", "max_lat")
    return range_join(points, bounds, **kw).select("rectangle", "trip_id", "lon", "lat")


def zone_point_counts(points: DataFrame, zones: DataFrame, per_zone_row: bool = True,
                      include_empty: bool = False, extra_keys: list[str] | None = None,
                      broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Points inside each distinct rectangle text: ``rectangle, [keys...], point_count``.

    ``per_zone_row=True`` counts (zone row, point) pairs, so a rectangle listed twice
    counts twice; ``False`` counts points once per distinct rectangle.
    ``include_empty`` keeps rectangles with no point (count 0). The distinct rectangles
    are broadcast to their counts if they are at most ``broadcast_rows``.
    """
    keys = list(extra_keys or [])
    if include_empty and keys:
        raise ValueError("include_empty needs a count per rectangle only")
    bounds = zone_bounds(zones)
    distinct = written_once(
        bounds.groupBy("rectangle", "min_lon", "max_lon", "min_lat", "max_lat")
        .agg(F.count(F.lit(1)).alias("_copies")).withColumn("zone", F.monotonically_increasing_id()),
        "distinct-zones")
    counts = count_by_zone(points, distinct.drop("rectangle", "_copies"), keys)
    weight = F.col("_copies") if per_zone_row else F.lit(1)
    if not include_empty and distinct.count() <= broadcast_rows:
        distinct = F.broadcast(distinct)
    return (distinct.join(counts, "zone", "left" if include_empty else "inner")
            .select("rectangle", *keys,
                    F.coalesce(F.col("n") * weight, F.lit(0)).cast("bigint").alias("point_count")))


def by_corners(counts: DataFrame) -> DataFrame:
    """``position, rectangle, point_count`` ordered by the stored corners x1, y1, x2,
    y2 descending, ties by rectangle text."""
    rows = with_parsed_rectangle(counts).where("parses").drop("parses")
    order = [F.col("x1").desc(), F.col("y1").desc(), F.col("x2").desc(), F.col("y2").desc(),
             F.col("rectangle").asc()]
    numbered = with_positions(rows, order).rows
    return numbered.select((F.col("position") + 1).cast("int").alias("position"), "rectangle",
                           "point_count")


def distinct_zones(zones: DataFrame) -> DataFrame:
    """One row per parsing rectangle text with its stored corners."""
    return (zone_bounds(zones).select("rectangle", "x1", "y1", "x2", "y2")
            .dropDuplicates(["rectangle"]))


def hot_zones(points: DataFrame, zones: DataFrame, order: str = "rectangle",
              dedupe_zones: bool = False, include_empty: bool = False) -> DataFrame:
    """Zone counts, ordered.

    ``order='rectangle'`` sorts by rectangle text and returns ``rectangle,
    point_count``; ``order='corners'`` numbers rows by the stored corners,
    descending, and returns ``position, rectangle, point_count``. By default a
    rectangle listed twice counts twice and zones without points are left out;
    ``dedupe_zones`` and ``include_empty`` change that.
    """
    counts = zone_point_counts(points, zones, per_zone_row=not dedupe_zones,
                               include_empty=include_empty)
    if order == "rectangle":
        return counts.orderBy("rectangle")
    if order == "corners":
        return by_corners(counts)
    raise ValueError("order must be 'rectangle' or 'corners'")
