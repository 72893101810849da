"""Movies liked by the same users: an exact set-similarity join over users' likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import latest_ratings
from tessera.session import written_once

# Likes of one user that one row holds. A user with k such parts is k * (k + 1) / 2 units of work.
PART = 200


def likes(ratings: DataFrame, least: float = 4.0, most: float = 5.0) -> DataFrame:
    """``userid, movieid`` of every current rating from ``least`` to ``most``."""
    return latest_ratings(ratings).where(F.col("rating").between(least, most)).select("userid", "movieid")


def common_users(liked: DataFrame, part: int = PART) -> DataFrame:
    """``a, b, common_users`` for every two movies (a < b) with a common user.

    ``liked`` has distinct ``userid, movieid`` and ``keen``, whether one more user, who has no
    rows there, likes the movie; that user counts where another one likes both. Each user's movies are dealt by hash into parts
    of about ``part``, and every two parts meet in a row of their own. So the pairs of a user who likes
    everything are made by many tasks, each of which adds them up before the shuffle.
    """
    sizes = liked.groupBy("userid").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).where("parts > 0")
    dealt = (liked.join(sizes, "userid")
             .groupBy("userid", "parts", F.pmod(F.xxhash64("movieid"), F.col("parts")).cast("int").alias("part"))
             .agg(F.collect_list(F.struct("movieid", "keen")).alias("movies")))
    # A part goes to the pairs (part, other) it leads and those (other, part) it follows in.
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    sides = (meets.groupBy("userid", *pair)
             .agg(F.max(F.when(F.col("part") <= F.col("other"), F.col("movies"))).alias("left"),
                  F.max(F.when(F.col("part") >= F.col("other"), F.col("movies"))).alias("right")))
    both = (sides.where("left is not null and right is not null").repartition("userid", "low", "high")
            .select("low", "high", F.explode("left").alias("m"), "right").select("low", "high", "m", F.explode("right").alias("n")))
    return (both.where("low < high or m.movieid < n.movieid")
            .groupBy(F.least("m.movieid", "n.movieid").alias("a"), F.greatest("m.movieid", "n.movieid").alias("b"))
            .agg((F.count(F.lit(1)) + F.max(F.expr("int(m.keen and n.keen)"))).alias("common_users")))


def without_keenest(liked: DataFrame) -> DataFrame:
    """``userid, movieid, keen`` without the user who likes most; ``keen`` tells what that user likes.

    Two movies with two common users have one besides any single user. So the pairs of the
    keenest, most of all pairs where one user likes a good part of the catalogue, aren't needed.
    """
    keenest = liked.groupBy("userid").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "userid").first()
    if keenest is None:
        return liked.withColumn("keen", F.lit(False))
    theirs = liked.where(F.col("userid") == keenest.userid).select("movieid", F.lit(True).alias("keen"))
    return (liked.where(F.col("userid") != keenest.userid).join(theirs, "movieid", "left")
            .select("userid", "movieid", F.coalesce("keen", F.lit(False)).alias("keen")))


def similar_movies(ratings: DataFrame, k: int = 10, least_common: int = 2, part: int = PART) -> DataFrame:
    """``movieid, rank, similar_movieid, common_users, similarity``: the ``k`` most similar movies of each.

    Similarity is the share of users who like both movies among those who like either. Pairs
    with fewer than ``least_common`` common users don't count; ties go to the smaller movieid.
    """
    liked = written_once(likes(ratings), "likes")
    fans = liked.groupBy("movieid").agg(F.count(F.lit(1)).alias("fans"))
    # A movie with fewer fans than that has no partner, and its likes needn't be paired.
    known = liked.join(fans.where(F.col("fans") >= least_common), "movieid", "left_semi")
    rest = without_keenest(known) if least_common > 1 else known.withColumn("keen", F.lit(False))
    pairs = common_users(rest, part).where(F.col("common_users") >= least_common)
    sized = (pairs.join(fans.withColumnsRenamed({"movieid": "a", "fans": "fans_a"}), "a")
             .join(fans.withColumnsRenamed({"movieid": "b", "fans": "fans_b"}), "b")
             .withColumn("similarity", F.col("common_users") / (F.col("fans_a") + F.col("fans_b") - F.col("common_users"))))
    both = sized.select(F.inline(F.array(F.struct(F.col("a").alias("movieid"), F.col("b").alias("similar_movieid")),
                                         F.struct(F.col("b").alias("movieid"), F.col("a").alias("similar_movieid")))),
                        "common_users", "similarity")
    order = Window.partitionBy("movieid").orderBy(F.desc("similarity"), "similar_movieid")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movieid", "rank", "similar_movieid", "common_users", "similarity"))
