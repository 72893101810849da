"""Hot-cell jobs against the reference SQL and against small hand-built grids."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.functions.cells import Grid
from tessera.operators import hotspots as hs
from tessera.plans import hotspots as plans
from tessera.plans import hotspots_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("parse_trips", sql.PARSE_TRIPS_SQL),
    ("trip_rejects", sql.TRIP_REJECTS_SQL),
    ("trip_cells", sql.TRIP_CELLS_SQL),
    ("cell_counts", sql.CELL_COUNTS_SQL),
    ("grid_moments", sql.GRID_MOMENTS_SQL),
    ("cell_neighbourhoods", sql.CELL_NEIGHBOURHOODS_SQL),
    ("gi_star_scores", sql.GI_STAR_SCORES_SQL),
    ("hot_cells_legacy", sql.HOT_CELLS_LEGACY_SQL),
    ("monthly_hot_cells", sql.MONTHLY_HOT_CELLS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
def test_matches_reference_sql(spark, sf_dir, name, statement):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, sf_dir, statement)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_hot_cell_analysis_matches_and_writes(spark, request, folder, out_dir):
    data = request.getfixturevalue(folder)
    df = plans.hot_cell_analysis(spark, data, out_dir=out_dir)
    assert_same_rows(df, data, sql.HOT_CELL_ANALYSIS_SQL, ordered=False)
    lines = [r.value for r in spark.read.text(out_dir).collect()]
    ranked = df.orderBy("rank").collect()
    assert lines == [f"{r.x},{r.y},{r.z}" for r in ranked]


def _pickups(spark, cells):
    rows = []
    for i, (x, y, z, count) in enumerate(cells):
        for j in range(count):
            rows.append((i * 100 + j, dt.datetime(2024, 1, z, 12, 0, 0),
                         (x + 0.5) * 0.01, (y + 0.5) * 0.01))
    return spark.createDataFrame(rows, "trip_id long, pickup_ts timestamp_ntz, lon double, lat double")


def test_gi_star_small_grid(spark):
    grid = Grid(0, 3, 0, 3, 1, 4)
    cells = [(0, 0, 1, 4), (1, 1, 2, 10), (2, 1, 2, 6), (3, 0, 2, 3), (0, 2, 3, 2), (3, 3, 4, 1)]
    counts = hs.cell_counts(_pickups(spark, cells), grid)
    hoods = {(r.x, r.y, r.z): (r.local_sum, r.weight)
             for r in hs.cell_neighbourhoods(counts, grid).collect()}
    assert hoods[(0, 0, 1)] == (14, 8)
    assert hoods[(1, 1, 2)] == (22, 27)
    assert hoods[(3, 0, 2)] == (9, 12)
    assert hoods[(0, 2, 3)] == (12, 18)
    m = hs.grid_moments(counts, grid).first()
    assert m.cells == 64 and m.points == 26
    assert m.mean == pytest.approx(0.40625)
    assert m.stddev == pytest.approx(1.558432, abs=1e-6)
    scores = {(r.x, r.y, r.z): r.gi_star for r in hs.gi_star_scores(counts, grid).collect()}
    assert scores[(0, 0, 1)] == pytest.approx(2.586734, abs=1e-6)
    assert scores[(1, 1, 2)] == pytest.approx(1.777560, abs=1e-6)
    assert scores[(3, 3, 4)] == pytest.approx(-0.541409, abs=1e-6)
    legacy = {(r.x, r.y, r.z): r.gi_star
              for r in hs.gi_star_scores(counts, grid, include_self_in_weight=False).collect()}
    assert legacy[(0, 0, 1)] == pytest.approx(2.844554, abs=1e-6)
    assert legacy[(3, 0, 2)] == pytest.approx(0.955798, abs=1e-6)


def test_uniform_grid_has_null_scores_and_ties_break_by_cell(spark):
    grid = Grid(0, 1, 0, 1, 1, 1)
    counts = hs.cell_counts(_pickups(spark, [(0, 0, 1, 1), (0, 1, 1, 1), (1, 0, 1, 1),
                                              (1, 1, 1, 1)]), grid)
    scores = hs.gi_star_scores(counts, grid).collect()
    assert all(r.gi_star is None for r in scores)
    top = hs.top_cells(hs.gi_star_scores(counts, grid), 3).orderBy("rank").collect()
    assert [(r.x, r.y) for r in top] == [(0, 0), (0, 1), (1, 0)]


def test_latitude_edge_and_negative_longitude(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2011, 5, 3, 0, 0, 0), -73.9999999, 40.51)],
        "trip_id long, pickup_ts timestamp_ntz, lon double, lat double")
    row = hs.trip_cells(df).first()
    assert (row.x, row.y, row.z) == (-7400, 4050, 3)


def test_hot_cells_plan_has_no_python_or_cartesian(spark, sf_dir):
    df = plans.gi_star_scores(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_large_counts_do_not_overflow(spark):
    grid = Grid()
    cells = spark.createDataFrame([(-7400, 4070, 3, 4_000_000_000), (-7399, 4070, 3, 1)], "x int, y int, z int, n bigint")
    assert hs.grid_moments(cells, grid).first().stddev > 1e7
    assert hs.gi_star_scores(cells, grid).where("gi_star > 0").count() == 2


def test_far_off_points_and_leap_seconds(spark):
    # Made-up trips: one far outside any int cell, one in second 60.
    trips = spark.createDataFrame(
        [(1, "2011-05-02 10:00:00", "(99999999999,40.75)"), (2, "2011-05-02 23:59:60", "(-73.99,40.75)"),
         (3, "2011-05-02 23:59:59", "(-73.99,40.75)")], "trip_id bigint, pickup_time string, pickup_point string")
    pickups = plans.parse_trip_rows(trips)
    assert [(r.z, r.n) for r in hs.cell_counts(pickups, Grid()).collect()] == [(2, 1)]
    assert {r.trip_id: r.x for r in hs.trip_cells(pickups).collect()} == {1: None, 3: -7399}
    assert [r.trip_id for r in plans.trip_reject_rows(trips).collect()] == [2]


def test_rejected_trips_are_quarantined(spark, small_dir, out_dir):
    plans.parse_trips(spark, small_dir, out_dir)
    assert spark.read.parquet(f"{out_dir}/_quarantine").count() == plans.trip_rejects(spark, small_dir).count()
