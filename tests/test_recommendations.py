"""Recommendations, movies liked together, and competitors nearby."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import competitors, recommendations, similarity
from tessera.plans import movies, movies_sql, places
from tests.oracle import assert_same_rows


def test_predictions_of_ratings_not_learned_from(spark, sf_dir):
    rated = recommendations.usable_ratings(spark.read.parquet(os.path.join(sf_dir, "panel_ratings.parquet")))
    tastes = recommendations.learn_tastes(rated.where("timestamp % 10 != 0"))
    error, spread = tastes.predict(rated.where("timestamp % 10 = 0")).agg(
        F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2)),
        F.sqrt(F.avg((F.col("rating") - tastes.mean) ** 2))).first()
    assert error < 0.5 * spread


@pytest.mark.parametrize("block", [2048, 7])
def test_best_unseen_movies(spark, monkeypatch, block):
    """Many small blocks give what one block gives, and users who saw nearly all get what is left."""
    monkeypatch.setattr(recommendations, "BLOCK", block)
    rng = np.random.default_rng(3)
    users, films = rng.normal(size=(30, 8)).astype(np.float32), rng.normal(size=(25, 8)).astype(np.float32)
    films[4] = films[3]
    users[5] = 0
    seen = {(u, m) for u in range(30) for m in range(25) if (u == 0 and m > 2) or u == 1 or rng.random() < 0.3}

    def side(rows, name, number, step):
        return spark.createDataFrame([(i * step, i, r.tolist()) for i, r in enumerate(rows)], f"{name} bigint, {number} bigint, factors array<float>")

    tastes = recommendations.Tastes(3.0, side(users, "userid", "u", 10 ** 12), side(films, "movieid", "m", 10 ** 11))
    pairs = spark.createDataFrame([(u * 10 ** 12, m * 10 ** 11) for u, m in seen], "userid bigint, movieid bigint")
    found = defaultdict(list)
    for r in recommendations.recommend(tastes, pairs).orderBy("userid", "rank").collect():
        found[r.userid // 10 ** 12].append((r.rank, r.movieid // 10 ** 11, r.predicted_rating))
    scores = np.round(users.astype(float) @ films.astype(float).T + 3, 6)
    for u in range(30):
        left = sorted((m for m in range(25) if (u, m) not in seen), key=lambda m: (-scores[u, m], m))[:10]
        assert [(r, m) for r, m, _ in found[u]] == list(enumerate(left, 1))
        assert [p for *_, p in found[u]] == pytest.approx([scores[u, m] for m in left])


def test_every_user_gets_recommendations(spark, odd_dir):
    rated = recommendations.usable_ratings(spark.read.parquet(os.path.join(odd_dir, "panel_ratings.parquet")))
    result = movies.movie_recommendations(spark, odd_dir)
    films = rated.select("movieid").distinct().count()
    left = rated.groupBy("userid").agg(F.least(F.lit(10), films - F.count("*")).alias("n")).where("n > 0")
    assert {tuple(r) for r in result.groupBy("userid").count().collect()} == {tuple(r) for r in left.collect()}
    assert result.join(rated, ["userid", "movieid"]).isEmpty() and result.where("isnan(predicted_rating)").isEmpty()
    assert recommendations.movie_recommendations(rated.where("false")).isEmpty()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_similar_movies(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same_rows(movies.similar_movies(spark, data), data, movies_sql.SIMILAR_MOVIES_SQL)


def test_a_user_who_likes_everything(spark, tmp_path):
    """Made-up ratings; small parts split this user's movies over many rows."""
    rng = random.Random(1)
    rows = {(1, m): 5 for m in range(90)} | {(rng.randrange(2, 40), rng.randrange(90)): rng.choice([2, 4, 5]) for _ in range(600)}
    table = spark.createDataFrame([(*k, v, 7) for k, v in rows.items()], "userid bigint, movieid bigint, rating int, timestamp bigint")
    table.coalesce(1).write.parquet(str(tmp_path / "ratings"))
    os.rename(next((tmp_path / "ratings").glob("*.parquet")), tmp_path / "ratings.parquet")
    assert_same_rows(similarity.similar_movies(table, part=8), str(tmp_path), movies_sql.SIMILAR_MOVIES_SQL)


def test_pairs_of_the_keenest_user_alone_are_not_made(spark, monkeypatch):
    """Made-up ratings: one user likes 400 movies, three others like the first five."""
    made, common_users = [], similarity.common_users

    def counted(*args):
        made.append(common_users(*args))
        return made[-1]

    monkeypatch.setattr(similarity, "common_users", counted)
    rows = [(1, m, 5, 7) for m in range(400)] + [(u, m, 4, 7) for u in (2, 3, 4) for m in range(5)] + [(9 + m, m, 5, 7) for m in range(400)]
    table = spark.createDataFrame(rows, "userid bigint, movieid bigint, rating int, timestamp bigint")
    found = similarity.similar_movies(table).collect()
    assert {(r.movieid, r.similar_movieid, r.common_users, r.similarity) for r in found} == {(a, b, 4, 4 / 6) for a in range(5) for b in range(5) if a != b}
    assert made[0].count() == 10


def nearest(rows, k=5):
    """Competitors of every business by comparing it with all others."""
    known = {i: (lat, lon, {c for c in cats or [] if c is not None}) for i, lat, lon, cats in rows if lat is not None and lon is not None}
    members = defaultdict(set)
    for i, (*_, cats) in known.items():
        for c in cats:
            members[c].add(i)
    found = {}
    for i, (lat, lon, cats) in known.items():
        distances = []
        for j in set().union(*(members[c] for c in cats)) - {i}:
            p, q = math.radians(lat), math.radians(known[j][0])
            a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(known[j][1] - lon) / 2) ** 2
            distances.append((2 * 3959 * math.asin(min(1.0, math.sqrt(max(a, 0.0)))), j))
        if distances:
            found[i] = sorted(distances)[:k]
    return known, found


@pytest.mark.parametrize("compared", [200, 8])
def test_nearest_competitors(spark, monkeypatch, compared):
    """Made-up places: a dense city, far-off ones, both sides of the date line, a pole, and shared spots."""
    monkeypatch.setattr(competitors, "COMPARED", compared)
    rng, rows = random.Random(2), [("n", None, 3.0, ["A"])]
    for n in range(900):
        spot = [(rng.gauss(40, .01), rng.gauss(-74, .01)), (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                (rng.gauss(10, .3), rng.choice([-1, 1]) * (180 - abs(rng.gauss(0, .3)))), (90 - abs(rng.gauss(0, .5)), rng.uniform(-180, 180)),
                (0.0, 0.0), (33.5, -112.0 + rng.randrange(3) * 1e-4)][rng.randrange(6)]
        rows.append((f"b{n}", *spot, rng.choice([["A"], ["A", "A", "B"], ["A", None, "a"], [f"C{rng.randrange(300)}"], None, []])))
    table = spark.createDataFrame(rows + rows[:50], "business_id string, latitude double, longitude double, categories array<string>")
    found = defaultdict(list)
    for r in competitors.nearest_competitors(table).orderBy("business_id", "rank").collect():
        found[r.business_id].append((r.rank, r.distance_miles, r.competitor_id))
    known, expected = nearest(rows)
    assert found.keys() == expected.keys()
    for i, others in expected.items():
        assert [r for r, *_ in found[i]] == list(range(1, len(others) + 1))
        assert [d for _, d, _ in found[i]] == pytest.approx([d for d, _ in others], abs=1e-4)
        for (_, _, got), (_, other) in zip(found[i], others):
            assert got == other or known[got][:2] != known[other][:2]


def test_search_visits_few_pieces(spark, monkeypatch):
    """Made-up places of one category in many pieces: each is compared with those of near pieces only."""
    monkeypatch.setattr(competitors, "PIECE_BITS", 6)
    rng = random.Random(3)
    rows = [(f"b{n:04}", rng.uniform(30, 45), rng.uniform(-120, -80), ["A"]) for n in range(3000)]
    table = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, categories array<string>")
    pieces = competitors._pieces(competitors._offered(table, 5), 5)
    assert pieces.select("piece").distinct().count() > 40
    assert 3000 <= competitors._visitors(pieces).count() < 5 * 3000
    found = {(r.business_id, r.rank): r.distance_miles for r in competitors.nearest_competitors(table).collect()}
    _, expected = nearest(rows)
    assert found == pytest.approx({(i, n): d for i, others in expected.items() for n, (d, _) in enumerate(others, 1)}, abs=1e-4)


def test_nearest_competitors_of_stored_businesses(spark, odd_dir):
    result = places.nearest_competitors(spark, odd_dir)
    assert result.count() > 0 and result.where("business_id = competitor_id").isEmpty()
    assert competitors.nearest_competitors(spark.read.parquet(os.path.join(odd_dir, "businesses.parquet")).where("false")).isEmpty()
