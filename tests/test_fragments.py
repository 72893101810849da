"""Rating-feed jobs: reference SQL at scale, small layouts with known answers and layout invariants."""

from __future__ import annotations

import pathlib
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.bands import band_bounds, bands_touching, check_fragment_count
from tessera.operators import fragments as fr
from tessera.operators.ordering import slice_rows, with_positions
from tessera.plans import fragmentation as plans
from tessera.plans import fragmentation_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("load_rating_lines", sql.LOAD_RATING_LINES_SQL),
    ("rating_line_rejects", sql.RATING_LINE_REJECTS_SQL),
    ("rating_extent", sql.RATING_EXTENT_SQL),
    ("rating_positions", sql.RATING_POSITIONS_SQL),
    ("rating_slice", sql.RATING_SLICE_SQL),
    ("range_fragments", sql.RANGE_FRAGMENTS_SQL),
    ("block_fragments", sql.BLOCK_FRAGMENTS_SQL),
    ("round_robin_fragments", sql.ROUND_ROBIN_FRAGMENTS_SQL),
    ("range_fragments_observed", sql.RANGE_FRAGMENTS_OBSERVED_SQL),
    ("range_append", sql.RANGE_APPEND_SQL),
    ("round_robin_append", sql.ROUND_ROBIN_APPEND_SQL),
    ("fragment_sizes", sql.FRAGMENT_SIZES_SQL),
    ("reconstruct_fragments", sql.RECONSTRUCT_FRAGMENTS_SQL),
    ("audit_fragments", sql.AUDIT_FRAGMENTS_SQL),
    ("fragment_range_query", sql.FRAGMENT_RANGE_QUERY_SQL),
    ("fragment_point_query", sql.FRAGMENT_POINT_QUERY_SQL),
    ("fragment_queries_run", sql.FRAGMENT_QUERIES_RUN_SQL),
    ("ratings_fragmentation", sql.RATINGS_FRAGMENTATION_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, statement):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, data), data, statement)


# Made-up rows of one user, one for each half star, in order, and a second 5.
RATINGS = [0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5, 5]


def _small(spark):
    return spark.createDataFrame([(i, 7, 9000 + i, float(r)) for i, r in enumerate(RATINGS)], fr.ROW_SCHEMA)


def _frags(spark, path):
    return [r.fragment for r in fr.read_layout(spark, path).orderBy("line_id").collect()]


def test_small_layouts_and_queries(spark, out_dir):
    rows = _small(spark)
    rpath, bpath, mpath = (f"{out_dir}/range", f"{out_dir}/block", f"{out_dir}/rr")
    fr.write_range_layout(spark, rows, rpath, 5)
    numbered = fr.positioned(rows)
    fr.write_positional_layout(spark, numbered.rows, numbered.total, bpath, "block", 5)
    fr.write_positional_layout(spark, numbered.rows, numbered.total, mpath, "roundrobin", 5)
    in_range, in_block = [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 4], [0, 0, 0, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    assert _frags(spark, rpath) == in_range
    assert _frags(spark, bpath) == in_block
    assert _frags(spark, mpath) == [i % 5 for i in range(12)]
    sizes = [r.rows for r in fr.fragment_sizes(spark, rpath, "range").orderBy("fragment").collect()]
    assert sizes == [3, 2, 2, 2, 3]
    expected = sorted(label for i, r in enumerate(RATINGS) if 1.5 <= r <= 3.5 for label in (
        (f"rangeratingspart{in_range[i]}", 9000 + i), (f"roundrobinratingspart{in_block[i]}", 9000 + i)))
    for paired in (True, False):
        found = fr.fragment_query(spark, rpath, bpath, 1.5, 3.5, paired=paired).collect()
        assert sorted((r.label, r.movieid) for r in found) == expected
    point = sorted((r.label, r.movieid) for r in fr.fragment_query(spark, rpath, bpath, 4.5, 4.5).collect())
    assert point == [("rangeratingspart4", 9009), ("roundrobinratingspart3", 9009)]


def test_a_used_folder_is_refused(spark, out_dir):
    fr.write_range_layout(spark, _small(spark), f"{out_dir}/range", 5)
    with pytest.raises(FileExistsError):
        fr.write_range_layout(spark, _small(spark).limit(2), f"{out_dir}/range", 5)
    assert fr.read_layout(spark, f"{out_dir}/range").count() == 12


def test_audit_reports_planted_faults(spark, out_dir):
    path, rows = f"{out_dir}/range", _small(spark)
    expected = fr.range_assign(rows, band_bounds(5))
    stray = spark.createDataFrame([(99, 7, 1, 1.0)], fr.ROW_SCHEMA)
    stored = (expected.where("line_id > 0").unionByName(fr.range_assign(stray, band_bounds(5)))
              .withColumn("fragment", F.when(F.col("line_id") == 5, 0).otherwise(F.col("fragment"))))
    fr.create_layout(spark, path, fr.Manifest("range", 5, fr.RANGE_PREFIX, band_bounds(5), 0, 5))
    fr.write_routed(stored, path, 0)
    row = fr.audit(spark, path, "range", expected).first()
    assert (row.missing, row.extra, row.misrouted) == (1, 1, 1)


def test_query_run_leaves_no_base_rows(spark, small_dir, out_dir):
    plans.fragment_queries_run(spark, small_dir, out_dir).collect()
    assert not (pathlib.Path(out_dir) / "_positions").exists()


def test_appends_route_and_continue_the_turn(spark, out_dir):
    rpath, mpath = f"{out_dir}/range", f"{out_dir}/rr"
    fr.create_layout(spark, rpath, fr.Manifest("range", 5, fr.RANGE_PREFIX, band_bounds(5), 0, 5))
    fr.create_layout(spark, mpath, fr.Manifest("roundrobin", 5, fr.ROUND_ROBIN_PREFIX))
    one = spark.createDataFrame([(100, 1, 1, 3.0), (101, 1, 2, 0.0), (102, 1, 3, 5.5)],
                                fr.ROW_SCHEMA)
    fr.range_append(spark, rpath, one)
    got = {r.line_id: r.fragment for r in fr.read_layout(spark, rpath).collect()}
    assert got == {100: 2, 101: 0}
    assert spark.read.parquet(f"{rpath}/_rejects").count() == 1
    for i in range(3):
        fr.round_robin_append(spark, mpath, spark.createDataFrame([(200 + i, 1, i, 1.0)],
                                                                  fr.ROW_SCHEMA))
    assert _frags(spark, mpath) == [0, 1, 2]
    # A retried batch replaces its own earlier attempt instead of adding to it.
    fr.round_robin_append(spark, mpath, spark.createDataFrame([(202, 1, 2, 1.0)], fr.ROW_SCHEMA),
                          batch=2)
    assert _frags(spark, mpath) == [0, 1, 2]


@pytest.mark.parametrize("n", [1, 3, 4, 77])
def test_band_edges_and_counts(spark, n):
    bounds = band_bounds(n)
    assert bounds[0] == 0.0 and bounds[-1] == 5.0 and len(bounds) == n + 1
    df = spark.createDataFrame([(float(v),) for v in [0, 0.5, 1, 2.5, 4.999, 5]] + [(None,)],
                               "rating double")
    got = [r.fragment for r in fr.range_assign(df, bounds).collect()]
    assert got[-1] is None and all(0 <= f < n for f in got[:-1])
    assert got[-2] == n - 1 and got[0] == 0


@pytest.mark.parametrize("bad", [0, -1, 2.5, True])
def test_fragment_count_must_be_positive_integer(bad):
    with pytest.raises(ValueError):
        check_fragment_count(bad)


def test_bands_touching_prunes():
    bounds = band_bounds(5)
    assert bands_touching(bounds, 1.5, 3.5) == [1, 2, 3]
    assert bands_touching(bounds, 4.5, 4.5) == [4]
    assert bands_touching(bounds, 1.0, 1.0) == [0]
    assert bands_touching(bounds, 0.0, 0.0) == [0]


@pytest.mark.parametrize("total,n", [(10, 3), (10, 4), (7, 5), (3, 5)])
def test_positional_sizes_differ_by_at_most_one(spark, total, n):
    rows = spark.createDataFrame([(i * 7 + 3, 1, i, 1.0) for i in range(total)], fr.ROW_SCHEMA)
    numbered = fr.positioned(rows)
    for assign in (fr.block_assign(numbered.rows, numbered.total, n),
                   fr.round_robin_assign(numbered.rows, n)):
        counts = {r.fragment: r["count"] for r in assign.groupBy("fragment").count().collect()}
        sizes = [counts.get(i, 0) for i in range(n)]
        assert sum(sizes) == total and max(sizes) - min(sizes) <= 1


def test_positions_across_many_buckets_match_a_global_numbering(spark):
    ids = [((i * 7919) % 10007) * 3 for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in ids], "k long").repartition(7)
    got = {r.k: r.position for r in with_positions(df, ["k"], partitions=17).rows.collect()}
    expected = {k: i for i, k in enumerate(sorted(ids))}
    assert got == expected
    part = slice_rows(df, ["k"], 1234, 100, partitions=17).collect()
    assert sorted(r.position for r in part) == list(range(1234, 1334))
    assert all(expected[r.k] == r.position for r in part)


def test_plan_prunes_range_fragments(spark, out_dir):
    rows = _small(spark)
    fr.write_range_layout(spark, rows, f"{out_dir}/range", 5)
    numbered = fr.positioned(rows)
    fr.write_positional_layout(spark, numbered.rows, numbered.total, f"{out_dir}/block", "block", 5)
    df = fr.fragment_query(spark, f"{out_dir}/range", f"{out_dir}/block", 4.5, 4.5)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*fragment#\d+ (= 4|IN \(4\))", plan)
