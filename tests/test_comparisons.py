"""Ratings as of a tag, unbeaten businesses, and scores corrected for strict raters."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from tessera.operators import fair_scores, tagging
from tessera.operators.recommendations import usable_ratings
from tessera.operators.skyline import unbeaten
from tessera.plans import movies, movies_sql, places, places_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same_rows(movies.rating_when_tagged(spark, data), data, movies_sql.RATING_WHEN_TAGGED_SQL)
    assert assert_same_rows(places.unbeaten_businesses(spark, data), data, places_sql.UNBEATEN_BUSINESSES_SQL)


def test_ratings_around_a_tag(spark):
    # Made-up rows: rated before, at the same time twice, only later, without a value, and another user's.
    ratings = spark.createDataFrame([(1, 1, 2.0, 10), (1, 1, 3.0, 20), (1, 1, 4.0, 20), (1, 1, 1.0, 21), (1, 2, 5.0, 30), (1, 1, None, 20),
                                     (2, 2, 5.0, 1), (1, None, 5.0, 1)], "userid long, movieid long, rating double, timestamp long")
    tags = spark.createDataFrame([(1, 1, 7, 20), (1, 1, 7, 20), (1, 1, 8, 19), (1, 1, 8, 9), (1, 2, 7, 29)],
                                 "userid long, movieid long, tagid long, timestamp long")
    found = sorted((r.movieid, r.tagged_at, r.rating and float(r.rating), r.rated_at) for r in tagging.rating_when_tagged(tags, ratings).collect())
    assert found == [(1, 9, None, None), (1, 19, 2.0, 10), (1, 20, 4.0, 20), (2, 29, None, None)]


def test_unbeaten_rows_with_many_ties():
    rng = random.Random(1)
    for _ in range(300):
        rows = pd.DataFrame([(rng.choice("ab"), rng.randrange(5), rng.randrange(4), rng.randrange(4)) for _ in range(rng.randrange(1, 30))],
                            columns=["category", "distance_miles", "stars", "review_count"])
        values = list(rows.itertuples(index=False, name=None))
        expected = [i for i, a in enumerate(values) if not any(
            b != a and b[0] == a[0] and b[1] <= a[1] and b[2] >= a[2] and b[3] >= a[3] for b in values)]
        assert sorted(unbeaten(rows).index) == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fair_scores_solve_the_equations(spark, request, folder):
    ratings = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "ratings.parquet"))
    rows = usable_ratings(ratings).collect()
    films, users = sorted({r.movieid for r in rows}), sorted({r.userid for r in rows})
    design = np.zeros((len(rows), len(films) + len(users)))
    for i, r in enumerate(rows):
        design[i, films.index(r.movieid)] = design[i, len(films) + users.index(r.userid)] = 1
    values = np.array([r.rating for r in rows])
    offsets = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (values - values.mean()))
    found = {r.movieid: r for r in fair_scores.fair_movie_scores(ratings).collect()}
    assert sorted(found) == films
    assert [found[m].fair_score for m in films] == pytest.approx(values.mean() + offsets[:len(films)], rel=1e-5)
    assert sum(r.ratings for r in found.values()) == len(rows)
    assert fair_scores.fair_movie_scores(ratings.where("false")).count() == 0
