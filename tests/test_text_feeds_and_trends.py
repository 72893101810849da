"""Trends over days, tag profiles, and loads from text lines."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators.trends import emerging_hot_spots
from tessera.plans import fragmentation, hotspot_jobs, hotspots, hotspots_sql, movies, movies_sql
from tessera.sources.files import load_trips
from tessera.sources.movie_text import parse_movie_lines
from tessera.sources.trips import trips_from_lines
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same_rows(movies.movie_tag_profiles(spark, data), data, movies_sql.MOVIE_TAG_PROFILES_SQL)
    assert assert_same_rows(hotspots.emerging_hot_spots(spark, data), data, hotspots_sql.EMERGING_HOT_SPOTS_SQL)


def test_a_place_that_only_heats_up(spark):
    counts = spark.createDataFrame([(-7400, 4070, z, z * z) for z in range(1, 32)], "x int, y int, z int, n bigint")
    (row,) = emerging_hot_spots(counts).collect()
    # The last day has fewer neighbours, but each of them counts more than any before.
    assert (row.x, row.y) == (-7400, 4070) and row.trend > 400 and row.trend_z > 5 and row.hot_days > 10


def test_movie_lines(spark):
    # Made-up lines: quoted fields, nulls, a wrong separator, a field too many, a number too large.
    lines = ['1%Plain (2000)\r', '2%"50%% ""off"" (2001)"', '3%', '4%""', '5;No (1999)', '6%a%b', '7x%c', '%d',
             '99999999999999999999%e', '8%half "quoted"', '9%"open']
    rows = parse_movie_lines(spark.createDataFrame([(v,) for v in lines], "line string"), "movies").collect()
    good = [(r.movieid, r.title) for r in rows if r.good]
    assert good == [(1, "Plain (2000)"), (2, '50%% "off" (2001)'), (3, None), (4, ""), (None, "d")]
    assert len(rows) == len(lines)


def test_movie_text_load_writes_only_sound_tables(spark, small_dir, out_dir):
    result = {r.table_name: r for r in movies.movie_text_load(spark, small_dir, out_dir).collect()}
    assert len(result) == 7 and any(r.loaded for r in result.values()) and result["tags"].bad_lines > 0
    for name, row in result.items():
        assert row.loaded == (row.bad_lines == 0 and row.violations == 0)
        assert os.path.exists(os.path.join(out_dir, name)) == row.loaded
        if row.loaded:
            assert spark.read.parquet(os.path.join(out_dir, name)).count() == row.lines_read


def test_ratings_in_text_are_checked_as_written(spark, out_dir):
    # Made-up lines: one rating too large for the column, one that rounding would bring into range.
    lines = [("movies", "1%A"), ("users", "1%B"), ("ratings", "1%1%1000000%5"), ("ratings", "1%1%5.00004%6"), ("ratings", "1%1%" + "8" * 60 + "%7")]
    result = {r.table_name: r for r in movies.load_movie_text(spark, spark.createDataFrame(lines, "source string, line string"), out_dir).collect()}
    assert (result["ratings"].bad_lines, result["ratings"].violations, result["ratings"].loaded) == (0, 3, False)


def test_trip_file_whose_first_line_is_short(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text("CMT;2011-05-01 10:00:00\nCMT;2011-05-02 10:00:00;;;;(-73.9,40.7);;;CASH;5\r\n")
    assert sorted((r.pickup_time, r.pickup_point) for r in load_trips(spark, str(path)).collect()) == [
        ("2011-05-01 10:00:00", None), ("2011-05-02 10:00:00", "(-73.9,40.7)")]


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    feed = fragmentation.kept_rows(spark, small_dir).where("line_id < 10")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(line_id,10\)", feed)
    cells = hotspots.cell_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "trip_id" not in re.search(r"ReadSchema: \S+", cells).group()


def test_typed_trips_and_text_lines_give_the_same_output(spark, small_dir, tmp_path):
    trips = spark.read.parquet(os.path.join(small_dir, "trips.parquet"))
    fields = [F.coalesce(c, F.lit("")) for c in (F.lit("v"), F.col("pickup_time"), F.lit(""), F.lit("1"), F.lit("2.5"),
                                                 F.col("pickup_point"))]
    text = trips.select(F.col("trip_id").alias("line_id"), F.concat(F.concat_ws(";", *fields), F.lit(";;;CASH;9\r")).alias("line"))
    data = tmp_path / "tables"
    text.write.parquet(str(data / "trip_lines.parquet"))
    spark.read.parquet(os.path.join(small_dir, "zones.parquet")).write.parquet(str(data / "zones.parquet"))
    lines = hotspot_jobs.hotspot_entry_text_sources(spark, str(data), str(tmp_path / "out")).orderBy("position").collect()
    hotspot_jobs.hotspot_entry(spark, small_dir, str(tmp_path / "typed"))
    for task in (0, 1):
        written = [r.value for r in spark.read.text(str(tmp_path / "typed" / f"output{task}")).collect()]
        assert written and [r.line for r in lines if r.task_index == task] == written
        assert [r.position for r in lines if r.task_index == task] == list(range(1, len(written) + 1))


def test_trip_lines_that_end_early(spark):
    lines = spark.createDataFrame([(1, ""), (2, "a;2011-05-01 10:00:00\r")], "line_id long, line string")
    assert [tuple(r) for r in trips_from_lines(lines).collect()] == [(1, None, None), (2, "2011-05-01 10:00:00", None)]
