"""Streaming jobs: equal to the batch jobs, whatever the batching, with restarts."""

from __future__ import annotations

import os

from tessera.plans import fragmentation_sql, hotspots_sql, streams, zones_sql
from tessera.streaming import counts, rating_fragments
from tessera.streaming.sources import stream_table
from tests.oracle import assert_same_rows, duckdb_rows


def test_stream_jobs_match_batch_results(spark, sf_dir, out_dir):
    assert_same_rows(streams.stream_zone_counts(spark, sf_dir, os.path.join(out_dir, "z")),
                     sf_dir, zones_sql.HOT_ZONES_ALL_SQL)
    assert_same_rows(streams.stream_cell_counts(spark, sf_dir, os.path.join(out_dir, "c")),
                     sf_dir, hotspots_sql.CELL_COUNTS_SQL)
    got = streams.stream_rating_fragments(spark, sf_dir, os.path.join(out_dir, "r"))
    sql = f"""WITH {fragmentation_sql.PARSED_LINES}
    SELECT line_id, range_fragment, rr_fragment AS roundrobin_fragment FROM layouts"""
    assert_same_rows(got, sf_dir, sql)


def _split_into_files(spark, data_dir, table, folder, parts, order_col):
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    rows = df.orderBy(order_col).collect()
    step = -(-len(rows) // parts)
    chunks = [rows[i:i + step] for i in range(0, len(rows), step)]
    return df.schema, chunks


def _write_chunk(spark, schema, rows, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"chunk={i:03d}"))


def test_restarts_and_batching_do_not_change_results(spark, small_dir, out_dir):
    """The feed arrives in several files; the stream stops after some of them and is
    restarted from its checkpoint when more have arrived."""
    schema, chunks = _split_into_files(spark, small_dir, "rating_lines", out_dir, 4, "line_id")
    src = os.path.join(out_dir, "src")
    out = os.path.join(out_dir, "out")
    for i, chunk in enumerate(chunks[:2]):
        _write_chunk(spark, schema, chunk, src, i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    query, paths = rating_fragments.start(spark, stream, out)
    query.awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        _write_chunk(spark, schema, chunk, src, i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    query, paths = rating_fragments.start(spark, stream, out)
    query.awaitTermination()
    got = rating_fragments.fragments_by_line(spark, paths)
    sql = f"""WITH {fragmentation_sql.PARSED_LINES}
    SELECT line_id, range_fragment, rr_fragment AS roundrobin_fragment FROM layouts"""
    assert_same_rows(got, small_dir, sql)


def test_late_trips_and_restart_keep_cell_and_zone_counts(spark, small_dir, out_dir):
    schema, chunks = _split_into_files(spark, small_dir, "trips", out_dir, 3, "received_at")
    src = os.path.join(out_dir, "src")
    out = os.path.join(out_dir, "out")
    zones = spark.read.parquet(os.path.join(small_dir, "zones.parquet"))
    _write_chunk(spark, schema, chunks[0], src, 0)

    def run():
        stream = spark.readStream.schema(schema).parquet(src + "/*")
        counts.start_cell_counts(spark, stream, out).awaitTermination()
        stream = spark.readStream.schema(schema).parquet(src + "/*")
        counts.start_zone_counts(spark, stream, zones, out).awaitTermination()

    run()
    for i, chunk in enumerate(chunks[1:], start=1):
        _write_chunk(spark, schema, chunk, src, i)
    run()
    run()
    assert_same_rows(counts.cell_counts_result(spark, out), small_dir, hotspots_sql.CELL_COUNTS_SQL)
    assert_same_rows(counts.zone_counts_result(spark, zones, out), small_dir,
                     zones_sql.HOT_ZONES_ALL_SQL)
    _cols, rejects = duckdb_rows(small_dir, hotspots_sql.TRIP_REJECTS_SQL)
    stored = spark.read.parquet(os.path.join(out, "_quarantine")).count()
    assert stored == len(rejects)


def test_zones_with_the_same_bounds_are_matched_once(spark, monkeypatch, out_dir):
    """Texts that name the same bounds share one search and keep a count each, over odd rows and a restart."""
    searched, range_join = [], counts.zn.range_join
    monkeypatch.setattr(counts.zn, "range_join", lambda points, bounds: searched.append(bounds.count()) or range_join(points, bounds))
    same = ["0,0,1,1", "0,0,1,1", "1,1,0,0", " 0 , 0 , 1 , 1 ", "-0,0,1,1"]
    zones = spark.createDataFrame([(z,) for z in [*same, "5,5,6,6", "1,2,3", None]], "rectangle string")
    schema, src = "trip_id long, pickup_point string", os.path.join(out_dir, "src")
    for i, rows in enumerate([[(1, "(0.5,0.5)"), (1, "(0.5,0.5)"), (3, None)], [(2, "(1,1)"), (None, "(0.2,0)"), (4, "?")]]):
        _write_chunk(spark, schema, rows, src, i)
        counts.start_zone_counts(spark, spark.readStream.schema(schema).parquet(src + "/*"), zones, out_dir).awaitTermination()
    assert searched == [2, 2]
    rows = [tuple(r) for r in counts.zone_counts_result(spark, zones, out_dir).collect()]
    assert sorted(rows) == sorted([*((z, 4) for z in set(same)), ("5,5,6,6", 0)])


def test_replayed_batches_do_not_count_twice(spark, small_dir, out_dir):
    """A micro-batch retried after a failure runs again with the same id; the stored
    results must be the same as after one run."""
    from tessera.functions.cells import Grid
    trips = spark.read.parquet(os.path.join(small_dir, "trips.parquet"))
    first, second = trips.randomSplit([0.5, 0.5], seed=7)
    cells_out = os.path.join(out_dir, "cells")
    for batch_id, part in [(0, first), (1, second), (1, second)]:
        counts.merge_cell_batch(part, batch_id, cells_out, Grid())
    assert_same_rows(counts.cell_counts_result(spark, cells_out), small_dir,
                     hotspots_sql.CELL_COUNTS_SQL)

    lines = spark.read.parquet(os.path.join(small_dir, "rating_lines.parquet"))
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    early, late = lines.where(lines.line_id <= cut), lines.where(lines.line_id > cut)
    feed_out = os.path.join(out_dir, "feed")
    paths = rating_fragments.prepare_layouts(spark, feed_out)
    quarantine = os.path.join(feed_out, "_quarantine")
    for batch_id, part in [(0, early), (0, early), (1, late), (1, late)]:
        rating_fragments.append_feed_batch(part, batch_id, paths, quarantine)
    sql = f"""WITH {fragmentation_sql.PARSED_LINES}
    SELECT line_id, range_fragment, rr_fragment AS roundrobin_fragment FROM layouts"""
    assert_same_rows(rating_fragments.fragments_by_line(spark, paths), small_dir, sql)


def test_a_stored_folder_replays_in_several_batches(spark, small_dir, tmp_path):
    """Five batches of one file each leave the right counts and only the last two snapshots."""
    trips = spark.read.parquet(os.path.join(small_dir, "trips.parquet"))
    trips.repartition(5).write.parquet(str(tmp_path / "trips.parquet"))
    out = str(tmp_path / "out")
    query = counts.start_cell_counts(spark, stream_table(spark, str(tmp_path), "trips", files_per_batch=1), out)
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 5
    assert_same_rows(counts.cell_counts_result(spark, out), small_dir, hotspots_sql.CELL_COUNTS_SQL)
    stored = spark.read.parquet(os.path.join(out, "cell_counts"))
    assert sorted(r.snapshot for r in stored.select("snapshot").distinct().collect()) == [3, 4]
