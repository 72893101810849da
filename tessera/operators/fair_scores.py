"""Movie scores freed from how strict their raters are.

Each movie and each user gets an offset from the mean rating; together they fit the ratings by
least squares, with a penalty on large offsets. Leaving out the users gives equations for the
movies alone, which conjugate gradients solve: each step sends one number per movie to the
users who rated it and back, as two aggregations over the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.recommendations import usable_ratings
from tessera.session import written_once

PENALTY = 5.0
EXACT = 1e-7  # greatest step left, in stars
MOST_STEPS = 500


def _through_users(rated: DataFrame, users: DataFrame, values: DataFrame) -> DataFrame:
    """``movieid, back``: each movie's sum, over its raters, of their mean of ``values`` (movieid, value)."""
    means = (rated.join(values, "movieid").groupBy("userid").agg(F.sum("value").alias("total"))
             .join(users, "userid").select("userid", (F.col("total") / F.col("weight")).alias("mean")))
    return rated.join(means, "userid").groupBy("movieid").agg(F.sum("mean").alias("back"))


def fair_movie_scores(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``movieid, ratings, mean_rating, fair_score`` of every movie with a current rating from 0 to 5.

    ``fair_score`` is the mean of all ratings plus the movie's offset. Without ratings there are
    no rows.
    """
    kept = written_once(usable_ratings(ratings).select("userid", "movieid", "rating"), "fair-ratings")
    mean = kept.agg(F.avg("rating")).first()[0]
    off = F.col("rating") - F.lit(mean)
    users = written_once(kept.groupBy("userid").agg((F.count(F.lit(1)) + penalty).alias("weight"), F.sum(off).alias("off")), "fair-users")
    movies = written_once(kept.groupBy("movieid").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                                                      F.sum(off).alias("off")), "fair-movies")
    rated, weight = kept.select("userid", "movieid"), F.col("ratings") + penalty
    explained = (rated.join(users.select("userid", (F.col("off") / F.col("weight")).alias("mean")), "userid")
                 .groupBy("movieid").agg(F.sum("mean").alias("back")))
    state = (movies.join(explained, "movieid").select("movieid", "ratings", F.lit(0.0).alias("offset"), (F.col("off") - F.col("back")).alias("rest"))
             .withColumn("step", F.col("rest") / weight))
    for _ in range(MOST_STEPS):
        state = written_once(state, "fair-state")
        back = _through_users(rated, users, state.select("movieid", F.col("step").alias("value")))
        state = written_once(state.join(back, "movieid").withColumn("effect", F.col("step") * weight - F.col("back")), "fair-step")
        power, resisted = state.agg(F.sum(F.col("rest") ** 2 / weight), F.sum(F.col("step") * F.col("effect"))).first()
        if not power:
            break
        length = power / resisted
        rest = F.col("rest") - length * F.col("effect")
        left, most = state.agg(F.sum(rest ** 2 / weight), F.max(F.abs(rest) / weight)).first()
        state = state.select("movieid", "ratings", (F.col("offset") + length * F.col("step")).alias("offset"), rest.alias("rest"),
                             (rest / weight + left / power * F.col("step")).alias("step"))
        if most < EXACT:
            break
    return movies.join(state.select("movieid", "offset"), "movieid").select(
        "movieid", "ratings", "mean_rating", (F.col("offset") + F.lit(mean)).alias("fair_score"))
