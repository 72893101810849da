"""Hot-zone jobs against the reference SQL and hand-built edge cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import zone_counts
from tessera.operators import zones as zn
from tessera.plans import zones as plans
from tessera.plans import zones_sql as sql
from tessera.sources.trips import parse_trips
from tessera.sources.zones import zone_bounds
from tests.oracle import assert_same_rows

CASES = [
    ("zone_bounds", sql.ZONE_BOUNDS_SQL),
    ("points_in_zones", sql.POINTS_IN_ZONES_SQL),
    ("hot_zones_all", sql.HOT_ZONES_ALL_SQL),
    ("hot_zones_by_corners", sql.HOT_ZONES_BY_CORNERS_SQL),
    ("zone_daily_counts", sql.ZONE_DAILY_COUNTS_SQL),
    ("zone_hourly_counts", sql.ZONE_HOURLY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, statement):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, data), data, statement)


def test_hot_zone_analysis_writes_sorted_quoted_csv(spark, sf_dir, out_dir):
    df = plans.hot_zone_analysis(spark, sf_dir, out_dir=out_dir)
    assert_same_rows(df, sf_dir, sql.HOT_ZONE_ANALYSIS_SQL)
    lines = [r.value for r in spark.read.text(out_dir).collect()]
    rects = [line.rsplit(",", 1)[0] for line in lines]
    assert all(r.startswith('"') and r.endswith('"') for r in rects)
    assert rects == sorted(rects)


def test_edges_corners_flips_and_duplicates(spark):
    points = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 0.5, 1.0), (4, 1.0000001, 0.5), (5, 0.5, 0.5),
         (6, 0.5, 0.5), (7, 50.0, 50.0)],
        "trip_id long, lon double, lat double")
    zones = spark.createDataFrame(
        [("0,0,1,1",), ("1,1,0,0",), ("0,0,1,1",), ("0.5,0,0.5,2",), ("-80,-80,80,80",),
         ("1,2,3",), (" 0 , 0 , 1 , 1 ",)], "rectangle string")
    pairs = zn.points_in_zones(points, zones, broadcast_rows=0).collect()
    got = sorted((r.rectangle, r.trip_id) for r in pairs)
    expected = []
    for rect, (x1, y1, x2, y2) in [("0,0,1,1", (0, 0, 1, 1)), ("1,1,0,0", (1, 1, 0, 0)),
                                   ("0,0,1,1", (0, 0, 1, 1)), ("0.5,0,0.5,2", (0.5, 0, 0.5, 2)),
                                   ("-80,-80,80,80", (-80, -80, 80, 80)),
                                   (" 0 , 0 , 1 , 1 ", (0, 0, 1, 1))]:
        for tid, lon, lat in [(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 0.5, 1.0), (4, 1.0000001, 0.5),
                              (5, 0.5, 0.5), (6, 0.5, 0.5), (7, 50.0, 50.0)]:
            if min(x1, x2) <= lon <= max(x1, x2) and min(y1, y2) <= lat <= max(y1, y2):
                expected.append((rect, tid))
    assert got == sorted(expected)
    counts = {r.rectangle: r.point_count
              for r in zn.zone_point_counts(points, zones, per_zone_row=True).collect()}
    assert counts["0,0,1,1"] == 2 * 5
    shuffled = {r.rectangle: r.point_count for r in zn.zone_point_counts(
        points, zones, per_zone_row=True, broadcast_rows=0).collect()}
    assert shuffled == counts
    distinct = {r.rectangle: r.point_count for r in zn.zone_point_counts(
        points, zones, per_zone_row=False, include_empty=True).collect()}
    assert distinct["0,0,1,1"] == 5 and "1,2,3" not in distinct
    assert zone_bounds(zones).count() == 6


def test_large_zones_use_coarser_bins(spark):
    zones = spark.createDataFrame([("-170,-80,170,80",), ("0,0,0.005,0.005",)], "rectangle string")
    bins = zn.zone_bins(zone_bounds(zones))
    per_zone = {r.rectangle: r.n for r in bins.groupBy("rectangle").count()
                .withColumnRenamed("count", "n").collect()}
    assert all(n <= zn.MAX_BINS for n in per_zone.values())


@pytest.mark.parametrize("broadcast_rows", [0, zn.BROADCAST_ROWS])
def test_points_look_up_lists_of_zones(spark, monkeypatch, broadcast_rows):
    """A point meets a list of zones in its bin, not each zone by itself; long lists are split."""
    monkeypatch.setattr(zn, "LIST_BITS", 3)
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 9.5, 9.5)], "trip_id long, lon double, lat double")
    zones = spark.createDataFrame([(f"0,0,1,1.{i % 10}",) for i in range(40)], "rectangle string").coalesce(1)
    lists = zn.zone_side(zone_bounds(zones), broadcast_rows=broadcast_rows).bins
    sizes = [r.n for r in lists.where("bx = 0 and by = 0").select(F.size("zones").alias("n")).collect()]
    assert sum(sizes) == 40 and max(sizes) <= 8 and len(sizes) < 40
    pairs = zn.points_in_zones(points, zones, broadcast_rows=broadcast_rows).collect()
    assert Counter((r.rectangle, r.trip_id) for r in pairs) == {(f"0,0,1,1.{i}", 1): 4 for i in range(10)}


def test_written_rectangles_keep_surrounding_spaces(spark, out_dir):
    trips = spark.createDataFrame([(1, "(0.5,0.5)")], "trip_id long, pickup_point string")
    zones = spark.createDataFrame([("0,0,1,1 ",), (" 0,0,1,1",)], "rectangle string")
    got = plans.run_hot_zone_analysis(spark, trips, zones, out_dir).collect()
    assert sorted(r.rectangle for r in got) == [" 0,0,1,1", "0,0,1,1 "]


def test_hot_zones_orders_and_options(spark):
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.5, 2.5)], "trip_id long, lon double, lat double")
    zones = spark.createDataFrame([("0,0,1,1",), ("0,0,1,1",), ("2,2,3,3",), ("5,5,6,6",)],
                                  "rectangle string")
    by_text = [(r.rectangle, r.point_count) for r in zn.hot_zones(points, zones).collect()]
    assert by_text == [("0,0,1,1", 2), ("2,2,3,3", 1)]
    corners = [(r.position, r.rectangle) for r in zn.hot_zones(points, zones, order="corners")
               .orderBy("position").collect()]
    assert corners == [(1, "2,2,3,3"), (2, "0,0,1,1")]
    every = {r.rectangle: r.point_count for r in zn.hot_zones(
        points, zones, dedupe_zones=True, include_empty=True).collect()}
    assert every == {"0,0,1,1": 1, "2,2,3,3": 1, "5,5,6,6": 0}
    assert zn.distinct_zones(zones).count() == 3


def _overlapping(spark):
    """Made-up pickups and overlapping zones, with shared longitudes, edges on points and one far-off zone."""
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.integers(0, 40, (700, 2)) / 8, rng.normal(2, .3, (500, 2)), np.full((60, 2), 2.0)])
    corners = np.concatenate([rng.integers(0, 40, (60, 4)) / 8, [[-170, -80, 170, 80], [50, 50, 51, 51]]])
    trips = spark.createDataFrame([(i, f"2015-01-{i % 7 + 1:02} {i % 5:02}:00:00", f"({x!r},{y!r})") for i, (x, y) in enumerate(points.tolist())],
                                  "trip_id long, pickup_time string, pickup_point string")
    zones = spark.createDataFrame([(",".join(map(str, c)),) for c in corners.tolist()], "rectangle string")
    inside = {",".join(map(str, c)): [i for i, (x, y) in enumerate(points.tolist())
                                      if min(c[0], c[2]) <= x <= max(c[0], c[2]) and min(c[1], c[3]) <= y <= max(c[1], c[3])]
              for c in corners.tolist()}
    return trips, zones, inside


@pytest.fixture()
def no_pairs(monkeypatch):
    """Small pieces, and no join that makes a row for each zone and point."""
    def fail(*args, **kwargs):
        raise AssertionError("pairs of zones and points were made")

    monkeypatch.setattr(zn, "range_join", fail)
    monkeypatch.setattr(zone_counts, "PIECE_BITS", 6)
    monkeypatch.setattr(zone_counts, "ZONES", 25)


def test_zones_by_corners_are_counted_without_pairs(spark, no_pairs):
    trips, zones, inside = _overlapping(spark)
    rows = zn.by_corners(plans.hot_zone_counts(trips, zones)).orderBy("position").collect()
    expected = sorted((r for r in inside if inside[r]), key=lambda r: [-float(v) for v in r.split(",")])
    assert [tuple(r) for r in rows] == [(i, r, len(inside[r])) for i, r in enumerate(expected, 1)]


def test_daily_counts_are_made_without_pairs(spark, no_pairs):
    trips, zones, inside = _overlapping(spark)
    rows = zn.zone_point_counts(parse_trips(trips), zones, per_zone_row=False, extra_keys=["day_of_month"]).collect()
    assert {(r.rectangle, r.day_of_month): r.point_count for r in rows} == Counter((z, i % 7 + 1) for z in inside for i in inside[z])
    assert len(rows) == len({(r.rectangle, r.day_of_month) for r in rows})


def test_hourly_counts_are_made_without_pairs(spark, no_pairs):
    trips, zones, inside = _overlapping(spark)
    pickups = parse_trips(trips).withColumn("hour", F.hour("pickup_ts"))
    rows = zn.zone_point_counts(pickups, zones, per_zone_row=False, extra_keys=["hour", "day_of_month"]).collect()
    assert {(r.rectangle, r.hour, r.day_of_month): r.point_count for r in rows} == Counter((z, i % 5, i % 7 + 1) for z in inside for i in inside[z])


def test_written_counts_are_made_without_pairs(spark, no_pairs, out_dir):
    trips, zones, inside = _overlapping(spark)
    rows = plans.run_hot_zone_analysis(spark, trips, zones.unionByName(zones), out_dir).collect()
    assert [tuple(r) for r in rows] == [(z, 2 * len(inside[z])) for z in sorted(inside) if inside[z]]


def test_zones_are_counted_in_few_places():
    """However many pieces a zone spans, only those with its edges are searched point by point."""
    cuts = np.array([[i, i, i + .9] for i in range(1000)]).T
    zones = pd.DataFrame([(1, .5, 998.5, .5, 998.5), (2, 3.1, 3.2, 0, 999), (3, 5.95, 5.97, 0, 9), (4, 2, 3, 7, 8)],
                         columns=["zone", "min_lon", "max_lon", "min_lat", "max_lat"])
    places = zone_counts.places_to_count(zones, cuts, cuts, 1)
    assert places.groupby("zone").size().to_dict() == {1: 5, 2: 1, 4: 2}
