"""Trip, feed and rectangle parsing rules, and row positions under any partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.bands import band_bounds
from tessera.operators import hotspots as hs
from tessera.operators.fragments import range_assign
from tessera.operators.ordering import with_positions
from tessera.sources import rating_feed
from tessera.sources.trips import POINT_PATTERN, parse_trips, trip_rejects, valid_points
from tessera.sources.zones import zone_bounds


def test_trip_time_and_point_rules(spark):
    rows = [
        (1, "2011-05-02 00:00:00", "(-73.9,40.7)"),
        (2, "2011-05-02 12:30:00", "( -73.9 , 40.7 )"),
        (3, "2011-05-02 23:59:59", "(-73.9,40.7)"),
        (4, "2011-05-02 24:00:00", "(-73.9,40.7)"),
        (5, "2011-05-02T10:00:00", "(-73.9,40.7)"),
        (6, "0000-00-00 00:00:00", "(-73.9,40.7)"),
        (7, "", "(-73.9,40.7)"),
        (8, None, None),
        (9, "2011-02-30 10:00:00", "(,)"),
        (10, "2011-05-02 10:00:00", "(-73.9 40.7)"),
        (11, "2011-05-02 10:00:00", "(-73.9,40.7,1)"),
        (12, "2011-05-02 10:00:00", "(1e5,40.7)"),
        (13, "2011-05-02 10:00:00", "(-73.9,40.7)\n"),
    ]
    df = spark.createDataFrame(rows, "trip_id long, pickup_time string, pickup_point string")
    ok = {r.trip_id: r for r in parse_trips(df).collect()}
    assert sorted(ok) == [1, 2, 3]
    assert ok[1].pickup_ts == dt.datetime(2011, 5, 2, 0, 0, 0)
    assert ok[3].pickup_ts == dt.datetime(2011, 5, 2, 23, 59, 59)
    assert (ok[2].lon, ok[2].lat, ok[2].day_of_month, ok[2].day_of_year) == (-73.9, 40.7, 2, 122)
    reasons = {r.trip_id: r.reason for r in trip_rejects(df).collect()}
    assert reasons == {4: "time", 5: "time", 6: "time", 7: "time", 8: "both", 9: "both",
                       10: "point", 11: "point", 12: "point", 13: "point"}


def test_feed_line_rules(spark):
    # Made-up feed lines covering each rule.
    lines = ["1::2::4.5::100\r", " 3 :: 4 :: 2 :: 100 ", "1::2::3", "1:2:3:4", "1::2::four::9",
             "", "1::2::5.5::7", "1::2::4.::7", "1::2::.5::7", "99999999999999999999::1::1::1",
             "1::2::+4::-7", "1::2::4.5.1::7"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    loaded = {r.line_id: (r.userid, r.movieid, r.rating)
              for r in rating_feed.load_rating_lines(df).collect()}
    assert loaded == {0: (1, 2, 4.5), 1: (3, 4, 2.0), 6: (1, 2, 5.5), 7: (1, 2, 4.0),
                      8: (1, 2, 0.5), 10: (1, 2, 4.0)}
    rejects = sorted(r.line_id for r in rating_feed.rating_line_rejects(df).collect())
    assert rejects == [2, 3, 4, 5, 9, 11]
    assert sorted(r.line_id for r in rating_feed.kept_ratings(df).collect()) == [0, 1, 7, 8, 10]


def test_rectangle_rules(spark):
    df = spark.createDataFrame([("1,2,3,4",), (" 1 , 2 , 3 , 4 ",), ("1,2,3",), ("1,2,3,4,5",),
                                ("a,2,3,4",), ("3,4,1,2",)], "rectangle string")
    got = {r.rectangle: (r.min_lon, r.max_lon, r.min_lat, r.max_lat)
           for r in zone_bounds(df).collect()}
    assert got == {"1,2,3,4": (1, 3, 2, 4), " 1 , 2 , 3 , 4 ": (1, 3, 2, 4),
                   "3,4,1,2": (1, 3, 2, 4)}


def test_empty_input_and_ties_at_rank_k(spark):
    empty = spark.createDataFrame([], "trip_id long, pickup_ts timestamp_ntz, lon double, lat double")
    assert hs.hot_cells(empty).count() == 0
    assert hs.grid_moments(hs.cell_counts(empty)).first().points == 0
    rows = [(i, dt.datetime(2011, 5, 10, 12, 0, 0), -73.955 + 0.03 * i, 40.755) for i in range(5)]
    tied = spark.createDataFrame(rows, "trip_id long, pickup_ts timestamp_ntz, lon double, lat double")
    top = hs.hot_cells(tied, k=3).orderBy("rank").collect()
    assert [r.x for r in top] == sorted(r.x for r in top) and len(top) == 3


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300,
                unique=True),
       st.integers(min_value=1, max_value=9), st.integers(min_value=1, max_value=50))
def test_positions_do_not_depend_on_partitioning(spark, keys, parts, ranges):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r.k: r.position for r in with_positions(df, ["k"], partitions=ranges).rows.collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=1, max_value=40),
       st.lists(st.integers(min_value=0, max_value=10), min_size=1, max_size=20))
def test_band_of_matches_definition(spark, n, halves):
    bounds = band_bounds(n)
    values = [h / 2 for h in halves]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    got = [r.fragment for r in range_assign(df, bounds).collect()]
    for v, f in zip(values, got):
        if f == 0:
            assert bounds[0] <= v <= bounds[1]
        else:
            assert bounds[f] < v <= bounds[f + 1]


def test_positions_with_many_partitions(spark):
    keys = [(i * 7919) % 100003 for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r.k: r.position for r in with_positions(df, ["k"], partitions=200).rows.collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_points_are_matched_once(spark):
    """A match only tells whether a text is a point; its numbers are cut out without another, with the signs, spaces and bare dots that are allowed."""
    table = spark.createDataFrame([(1, "( -73.5 , +40. )"), (2, "(.5,1)"), (3, "(1,2,3)"), (4, "(1e3,2)"), (5, "(,)")], "trip_id long, pickup_point string")
    points = valid_points(table)
    assert [tuple(r) for r in points.orderBy("trip_id").collect()] == [(1, -73.5, 40.0), (2, 0.5, 1.0)]
    assert "regexp_extract" not in points._jdf.queryExecution().optimizedPlan().toString()


def test_point_texts_are_stripped_and_matched_once(spark):
    """Each row's point is matched once, whether its time is read as well or not."""
    table = spark.createDataFrame([(1, "2011-05-02 10:00:00", "((-73.5,40))"), (2, "2011-05-02 10:00:00", None)],
                                  "trip_id long, pickup_time string, pickup_point string")
    for points in (valid_points(table), parse_trips(table)):
        assert [(r.trip_id, r.lon, r.lat) for r in points.collect()] == [(1, -73.5, 40.0)]
        plan = points._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(POINT_PATTERN) == 1 and plan.count("pickup_point#") == 2  # where it is stripped, and in the table
