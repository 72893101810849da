"""Movies to recommend: ratings predicted from tastes that users and movies share.

Alternating least squares finds a short list of factors for every user and movie. Their
products are taken block by block: a task holds one block of users and one of movies, leaves
out what the users have seen, and keeps only the best of each user, so the predictions of all
pairs are never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_positions
from tessera.operators.ratings import latest_ratings
from tessera.session import written_once

FACTORS = 8
ROUNDS = 10
REGULARIZATION = 0.08
BLOCK = 2048  # users and movies in a block
DIGITS = 6  # of a prediction; equal ones are ties
SEEN = -(1 << 62)  # below every prediction


@dataclass
class Tastes:
    """A trained model: users and movies by number, with their factors, around the mean rating."""

    mean: float
    users: DataFrame  # userid, u, factors
    movies: DataFrame  # movieid, m, factors

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (userid, movieid) with ``predicted_rating``, the mean if either is unknown."""
        product = F.aggregate(F.zip_with("_uf", "_mf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
        return (pairs.join(self.users.select("userid", F.col("factors").alias("_uf")), "userid", "left")
                .join(self.movies.select("movieid", F.col("factors").alias("_mf")), "movieid", "left")
                .withColumn("predicted_rating", self.mean + F.coalesce(product, F.lit(0.0))).drop("_uf", "_mf"))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """``userid, movieid, rating, timestamp``: the current rating of each key, if from 0 to 5."""
    return latest_ratings(ratings).where(F.col("rating").between(0, 5)).withColumn("rating", F.col("rating").cast("double"))


def learn_tastes(rated: DataFrame) -> Tastes:
    """Train on ``userid, movieid, rating``, one row per key and at least one row.

    Ids of any size are numbered first, since the factorisation takes small integers only.
    """
    mean = rated.agg(F.avg("rating")).first()[0]
    users, movies = (with_positions(rated.select(c).distinct(), [c], position_col=n).rows for c, n in (("userid", "u"), ("movieid", "m")))
    numbered = (rated.join(users, "userid").join(movies, "movieid")
                .select(F.col("u").cast("int").alias("u"), F.col("m").cast("int").alias("m"), (F.col("rating") - mean).alias("rating")))
    model = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=REGULARIZATION, seed=1, userCol="u", itemCol="m", ratingCol="rating").fit(numbered)
    return Tastes(mean, *[written_once(ids.join(factors.select(F.col("id").cast("bigint").alias(n), F.col("features").alias("factors")), n), "tastes")
                          for ids, n, factors in ((users, "u", model.userFactors), (movies, "m", model.itemFactors))])


def _blocks(side: DataFrame, number: str) -> DataFrame:
    """One row per block: its number, and the factors of its members in order."""
    member = F.struct(number, "factors")
    return (side.groupBy(F.floor(F.col(number) / BLOCK).alias(f"{number}_block")).agg(F.sort_array(F.collect_list(member)).alias("_members"))
            .select(f"{number}_block", F.flatten("_members.factors").alias(f"{number}_factors")))


def _numbers(end: int) -> Column:
    return F.sequence(*[F.lit(n).cast("bigint") for n in (0, max(end, 1) - 1)])


def _best_of_blocks(mean: float, k: int):
    """A function that turns pairs of blocks into each user's ``k`` best unseen movies of the block."""
    def run(batches):
        for batch in batches:
            for u_block, m_block, u_factors, m_factors, seen in zip(*batch.columns):
                users, movies = (np.asarray(f.values, dtype=float).reshape(-1, FACTORS) for f in (u_factors, m_factors))
                # Prediction and place in one number, so that of equal predictions the first movie wins.
                keys = np.rint((users @ movies.T + mean) * 10 ** DIGITS).astype(np.int64) * BLOCK + np.arange(BLOCK - 1, BLOCK - 1 - len(movies), -1)
                if seen.is_valid:
                    u, m = np.divmod(np.asarray(seen.values), BLOCK)
                    keys[u, m] = SEEN
                best = -np.partition(-keys, k - 1, axis=1)[:, :k] if len(movies) > k else keys
                user, _ = np.nonzero(best != SEEN)
                best = best[best != SEEN]
                yield pa.RecordBatch.from_arrays([
                    pa.array(user + u_block.as_py() * BLOCK), pa.array(BLOCK - 1 - best % BLOCK + m_block.as_py() * BLOCK),
                    pa.array(best // BLOCK / 10 ** DIGITS)], names=["u", "m", "predicted_rating"])
    return run


def recommend(tastes: Tastes, seen: DataFrame, k: int = 10) -> DataFrame:
    """``userid, rank, movieid, predicted_rating``: the ``k`` best movies of each user not in ``seen``.

    ``seen`` has userid and movieid. A user with fewer movies left gets all of these. Ties go
    to the smaller movieid.
    """
    users, movies = _blocks(tastes.users, "u"), _blocks(tastes.movies, "m")
    u_blocks, m_blocks = (side.agg(F.coalesce(F.max(c), F.lit(-1)) + 1).first()[0] for side, c in ((users, "u_block"), (movies, "m_block")))
    place = F.col("u") % BLOCK * BLOCK + F.col("m") % BLOCK
    known = (seen.select("userid", "movieid").join(tastes.users.select("userid", "u"), "userid").join(tastes.movies.select("movieid", "m"), "movieid")
             .groupBy(F.floor(F.col("u") / BLOCK).alias("u_block"), F.floor(F.col("m") / BLOCK).alias("m_block"))
             .agg(F.collect_set(place.cast("int")).alias("seen")))
    # Every pair of blocks has a key of its own, so no task gets more than its share.
    pairs = (users.withColumn("m_block", F.explode(_numbers(m_blocks)))
             .join(movies.withColumn("u_block", F.explode(_numbers(u_blocks))), ["u_block", "m_block"])
             .join(known, ["u_block", "m_block"], "left").select("u_block", "m_block", "u_factors", "m_factors", "seen"))
    best = pairs.mapInArrow(_best_of_blocks(tastes.mean, k), "u bigint, m bigint, predicted_rating double")
    order = Window.partitionBy("u").orderBy(F.desc("predicted_rating"), "m")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(tastes.users.select("userid", "u"), "u").join(tastes.movies.select("movieid", "m"), "m")
            .select("userid", "rank", "movieid", "predicted_rating"))


def movie_recommendations(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best unseen movies of every user, learned from all current ratings from 0 to 5.

    Only users and movies with such a rating take part; without any there are no rows.
    """
    rated = written_once(usable_ratings(ratings), "rated")
    if rated.isEmpty():
        return rated.select("userid", F.lit(0).alias("rank"), "movieid", F.lit(0.0).alias("predicted_rating"))
    return recommend(learn_tastes(rated), rated, k)
