"""Delimited readers and writers (round trips) and the hot-spot task runner."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tessera.plans import cli
from tessera.plans import hotspot_jobs, hotspot_jobs_sql, hotspots_sql, zones_sql
from tessera.sources import files, rating_feed, sinks
from tests.oracle import assert_same_rows, duckdb_rows


def test_delimited_movie_table_round_trip(spark, out_dir):
    path = os.path.join(out_dir, "ratings.csv")
    with open(path, "w") as fh:
        fh.write("1%10%4.5%1200000000\n2%11%3.0000%1200000001\n3%12%%1200000002")
    df = files.load_delimited(spark, path, "ratings")
    rows = sorted(df.collect())
    assert rows[0].rating == Decimal("4.5000") and rows[2].rating is None
    out = os.path.join(out_dir, "copy")
    sinks.write_lines(df, out, sep="%")
    again = files.load_delimited(spark, out, "ratings")
    assert sorted(again.collect()) == rows


def test_header_and_malformed_lines(spark, out_dir):
    path = os.path.join(out_dir, "genres.csv")
    with open(path, "w") as fh:
        fh.write("genreid%name\n1%Action\n2%Adventure\n")
    assert files.load_delimited(spark, path, "genres", header=True).count() == 2
    with pytest.raises(Exception):
        files.load_delimited(spark, path, "genres").collect()
    # count() alone would skip parsing, so count the parsed rows.
    assert len(files.load_delimited(spark, path, "genres", mode="DROPMALFORMED").collect()) == 2


def test_rating_file_lines_keep_their_order(spark, out_dir):
    # Made-up feed lines, including a CRLF line, a three-field line and a word rating.
    lines = ["70001::90011::5::1100000001\r", "70001::90012::4.5::1100000002", "bad line",
             "70001::90013::good::1100000003", "70002::90014::3.5::1100000004\r", "70002::90015::3", ""]
    path = os.path.join(out_dir, "feed.txt")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines))
    read = files.read_lines(spark, path)
    got = [r.line for r in read.orderBy("line_id").collect()]
    assert got == lines[:len(got)] and len(got) >= 6  # a last empty line may be left out
    loaded = rating_feed.load_rating_lines(read).orderBy("line_id").collect()
    assert [(r.movieid, r.rating) for r in loaded] == [(90011, 5.0), (90012, 4.5), (90014, 3.5)]


def test_trip_and_zone_text_sources(spark, out_dir):
    trips = os.path.join(out_dir, "trips.csv")
    with open(trips, "w") as fh:
        fh.write("V1;2011-05-02 20:46:25;x;1;2;(-73.9,40.7);y\n"
                 "V2;2011-05-02 24:00:00;x;1;2;(-73.9,40.7);y\n")
    zones = os.path.join(out_dir, "zones.txt")
    with open(zones, "w") as fh:
        fh.write("-74,40.6,-73.8,40.8\n")
    t = files.load_trips(spark, trips)
    assert [r.pickup_time for r in t.orderBy("trip_id").collect()] == [
        "2011-05-02 20:46:25", "2011-05-02 24:00:00"]
    assert [r.rectangle for r in files.load_zones(spark, zones).collect()] == ["-74,40.6,-73.8,40.8"]


def test_task_parsing_rules():
    out, tasks = cli.parse_tasks(["out/", "HotZoneAnalysis", "a", "b", "hotcellanalysis", "a"])
    assert out == "out/" and [(t.index, t.name, t.params) for t in tasks] == [
        (0, "HotZoneAnalysis", ["a", "b"]), (1, "hotcellanalysis", ["a"])]


def test_runner_writes_each_task_and_fails_late(spark, sf_dir, out_dir):
    trips = os.path.join(sf_dir, "trips.parquet")
    zones = os.path.join(sf_dir, "zones.parquet")
    out = os.path.join(out_dir, "result")
    summary = cli.run_tasks(spark, [out, "hotzoneanalysis", trips, zones, "hotcellanalysis", trips])
    rows = {r.task_index: r for r in summary.collect()}
    _c, zone_rows = duckdb_rows(sf_dir, zones_sql.HOT_ZONE_ANALYSIS_SQL)
    assert rows[0].rows_written == len(zone_rows) and rows[1].rows_written == 50
    _c, top = duckdb_rows(sf_dir, hotspots_sql.HOT_CELL_ANALYSIS_SQL)
    lines = [r.value for r in spark.read.text(out + "1").collect()]
    assert lines == [f"{x},{y},{z}" for _rank, x, y, z in sorted(top)]
    bad = os.path.join(out_dir, "bad")
    with pytest.raises(cli.TaskError):
        cli.run_tasks(spark, [bad, "hotcellanalysis", trips, "hotzoneanalysis", trips])
    assert os.path.exists(bad + "0") and not os.path.exists(bad + "1")
    with pytest.raises(cli.TaskError):
        cli.run_tasks(spark, [bad, "coldanalysis", trips])


def test_load_ratings_from_a_feed_file(spark, out_dir):
    path = os.path.join(out_dir, "feed.txt")
    with open(path, "w", newline="") as fh:
        fh.write("70001::90011::5::1100000001\r\n70001::90012::4.5::1100000002\r\nnot a rating line")
    rows = files.load_ratings(spark, path).orderBy("line_id").collect()
    assert [(r.line_id, r.movieid, r.rating) for r in rows] == [(0, 90011, 5.0), (1, 90012, 4.5)]


def test_hotspot_entry_runs_in_a_folder_named_like_a_task(spark, small_dir, out_dir):
    data = os.path.join(out_dir, "my-analysis")
    os.mkdir(data)
    for name in ("trips", "zones"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    rows = hotspot_jobs.hotspot_entry(spark, data, os.path.join(out_dir, "out")).collect()
    assert [r.task_name for r in rows] == ["hotzoneanalysis", "hotcellanalysis"]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_hotspot_entry_matches_reference_sql(spark, request, folder, out_dir):
    data = request.getfixturevalue(folder)
    assert_same_rows(hotspot_jobs.hotspot_entry(spark, data, out_dir), data,
                     hotspot_jobs_sql.HOTSPOT_ENTRY_SQL)
