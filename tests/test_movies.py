"""Movie-schema jobs against the reference SQL, plus planted edge cases."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tessera.operators import integrity as ig
from tessera.operators import ratings as rt
from tessera.plans import movies as plans
from tessera.plans import movies_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    ("user_ratings", sql.USER_RATINGS_SQL),
    ("movies_in_genre", sql.MOVIES_IN_GENRE_SQL),
    ("genre_movie_counts", sql.GENRE_MOVIE_COUNTS_SQL),
    ("genre_avg_ratings", sql.GENRE_AVG_RATINGS_SQL),
    ("frequently_rated_titles", sql.FREQUENTLY_RATED_TITLES_SQL),
    ("title_avg_ratings", sql.TITLE_AVG_RATINGS_SQL),
    ("avg_rating_in_genre", sql.AVG_RATING_IN_GENRE_SQL),
    ("avg_rating_in_all_genres", sql.AVG_RATING_IN_ALL_GENRES_SQL),
    ("avg_rating_excluding_genre", sql.AVG_RATING_EXCLUDING_GENRE_SQL),
    ("genre_pair_avg_ratings", sql.GENRE_PAIR_AVG_RATINGS_SQL),
    ("latest_ratings", sql.LATEST_RATINGS_SQL),
    ("key_violations", sql.KEY_VIOLATIONS_SQL),
    ("orphan_rows", sql.ORPHAN_ROWS_SQL),
    ("check_violations", sql.CHECK_VIOLATIONS_SQL),
    ("validation_report", sql.VALIDATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, statement):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, data), data, statement)


def _frames(spark):
    D = Decimal
    return {
        "movies": spark.createDataFrame([(1, "A (2000)"), (2, "A (2000)"), (3, "B (2001)"),
                                         (4, "C (1999)")], "movieid long, title string"),
        "genres": spark.createDataFrame([(5, "Comedy"), (14, "Romance"), (7, "Drama")],
                                        "genreid long, name string"),
        "hasagenre": spark.createDataFrame(
            [(1, 5), (1, 14), (2, 5), (2, 5), (3, 14), (3, 7), (4, 14), (4, 14), (9, 5), (1, 99),
             (2, None)], "movieid long, genreid long"),
        "ratings": spark.createDataFrame(
            [(10, 1, D("4.0"), 1), (11, 1, D("2.0"), 2), (10, 2, D("5.0"), 3), (10, 3, D("3.0"), 4),
             (12, 3, None, 5), (13, 4, D("1.0"), 6)],
            "userid long, movieid long, rating decimal(10,4), timestamp long"),
    }


def test_genre_division_edge_cases(spark):
    t = _frames(spark)
    args = (t["movies"], t["hasagenre"], t["genres"], t["ratings"])
    # Movie 1 is Comedy+Romance, movie 2 Comedy twice, movie 4 Romance twice: each has
    # exactly two link rows among the two genres, so all three qualify.
    both = rt.avg_rating_in_all_genres(*args, ["Comedy", "Romance"]).first().average
    assert both == pytest.approx((4 + 2 + 5 + 1) / 4)
    # Only movie 3 (Romance + Drama) qualifies; movie 4 has Romance twice.
    only = rt.avg_rating_excluding_genre(*args, "Romance", "Comedy").first().average
    assert only == pytest.approx(3.0)
    # Movie 2 is linked to Comedy twice, so its rating weighs twice.
    comedy = rt.avg_rating_in_genre(*args, "Comedy").first().average
    assert comedy == pytest.approx((4 + 2 + 5 + 5) / 4)
    none = rt.avg_rating_in_genre(*args, "Horror").collect()
    assert len(none) == 1 and none[0].average is None
    titles = {r.title: r.countofratings
              for r in rt.frequently_rated_titles(t["movies"], t["ratings"], threshold=3).collect()}
    assert titles == {"A (2000)": 3}


def test_planted_violations(spark):
    t = _frames(spark)
    t["users"] = spark.createDataFrame([(10, "x"), (11, "y"), (11, "y2"), (None, "z")],
                                       "userid long, name string")
    t["taginfo"] = spark.createDataFrame([(1, "a")], "tagid long, content string")
    t["tags"] = spark.createDataFrame([(10, 1, 1, 0), (10, 1, 7, 0)],
                                      "userid long, movieid long, tagid long, timestamp long")
    keys = {(r.table_name, r.key_text): r.rows for r in ig.key_violations(t).collect()}
    assert keys == {("users", "11"): 2, ("users", "NULL"): 1}
    orphans = {(r.table_name, r.column_name, r.value): r.rows for r in ig.orphan_rows(t).collect()}
    assert orphans[("ratings", "userid", 12)] == 1
    assert orphans[("hasagenre", "movieid", 9)] == 1
    assert orphans[("hasagenre", "genreid", 99)] == 1
    assert orphans[("tags", "tagid", 7)] == 1
    assert ("hasagenre", "genreid", None) not in orphans
    report = {(r.table_name, r.rule): r.violations for r in ig.validation_report(t).collect()}
    assert len(report) == 13
    assert report[("users", "primary_key")] == 3
    assert report[("genres", "primary_key")] == 0


def test_check_bounds(spark):
    D = Decimal
    df = spark.createDataFrame([(1, 1, D(v) if v is not None else None, 0)
                                for v in ["-0.5", "0", "5", "5.5", None]],
                               "userid long, movieid long, rating decimal(10,4), timestamp long")
    assert sorted(float(r.rating) for r in ig.check_violations(df).collect()) == [-0.5, 5.5]


def test_movie_tables_load_writes_only_clean_tables(spark, odd_dir, out_dir):
    result = {r.table_name: r for r in plans.movie_tables_load(spark, odd_dir, out_dir).collect()}
    assert len(result) == 7
    for name, row in result.items():
        assert row.loaded == (row.violations == 0)
        assert os.path.exists(os.path.join(out_dir, name)) == row.loaded
        if row.loaded:
            assert spark.read.parquet(os.path.join(out_dir, name)).count() == row.rows_read
    assert result["genres"].loaded


def test_rating_queries_run_saves_nine_tables(spark, small_dir, out_dir):
    summary = {r.table_name: r.rows for r in plans.rating_queries_run(spark, small_dir, out_dir).collect()}
    assert sorted(summary) == [f"query{i}" for i in range(1, 10)]
    assert summary["query6"] == 1


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_movie_tables_load_matches_reference_sql(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    assert_same_rows(plans.movie_tables_load(spark, data, str(tmp_path)), data,
                     sql.MOVIE_TABLES_LOAD_SQL)


def test_strict_validation_raises(spark):
    t = _frames(spark)
    t["users"] = spark.createDataFrame([(10, "x"), (11, "y"), (13, "z"), (12, "w")],
                                       "userid long, name string")
    t["taginfo"] = spark.createDataFrame([(1, "a")], "tagid long, content string")
    t["tags"] = spark.createDataFrame([], "userid long, movieid long, tagid long, timestamp long")
    with pytest.raises(ig.ConstraintViolation):
        ig.validate_tables(t, strict=True)
    assert ig.validate_tables(t).count() == 13
