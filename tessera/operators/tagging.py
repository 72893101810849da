"""What the tags that users give say about a movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written_once


def movie_tag_profiles(tags: DataFrame, taginfo: DataFrame, k: int = 5) -> DataFrame:
    """``movieid, rank, tag, users, score``: the ``k`` tags most characteristic of each movie.

    Tags with the same text, apart from case and outer spaces, are one tag. A tag scores by
    the users who gave it to the movie, times the log of how rare it is among tagged movies.
    Rows without a known, non-empty tag are left out. Ties go to the smaller text.
    """
    texts = (taginfo.select("tagid", F.lower(F.trim("content")).alias("tag"))
             .where("tag != ''").distinct())
    # Distinct users first: repeats and busy movies shrink before the join-free counts.
    given = tags.select("movieid", "userid", "tagid").distinct().join(texts, "tagid")
    users = written_once(given.select("movieid", "tag", "userid").distinct()
                         .groupBy("movieid", "tag").agg(F.count("userid").alias("users")), "tag-users")
    spread = users.groupBy("tag").agg(F.count(F.lit(1)).alias("movies"))
    tagged = users.select(F.count_distinct("movieid")).scalar()
    scored = users.join(spread, "tag").withColumn(
        "score", F.round(F.col("users") * F.ln(tagged / F.col("movies")), 9))
    order = Window.partitionBy("movieid").orderBy(F.desc("score"), "tag")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movieid", "rank", "tag", "users", "score"))


def rating_when_tagged(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """``userid, movieid, tagid, tagged_at, rating, rated_at``: each tag with its user's rating of the movie by then.

    One row per distinct tags row. The rating is the latest at or before the tag, the greatest of
    equally late ones; null ratings don't count, and without any both columns are null. Both
    tables go through one shuffle and are read in order of time: nothing is joined.
    """
    rated = (ratings.where("movieid IS NOT NULL AND rating IS NOT NULL").groupBy("userid", "movieid", "timestamp")
             .agg(F.max("rating").alias("rating"))
             .select("userid", "movieid", F.lit(None).cast("bigint").alias("tagid"), "timestamp", F.struct("rating", "timestamp").alias("given")))
    tagged = (tags.select("userid", "movieid", "tagid", "timestamp").distinct()
              .withColumn("given", F.lit(None).cast(rated.schema["given"].dataType)))
    # At one time, ratings come before tags.
    by_then = (Window.partitionBy("userid", "movieid").orderBy("timestamp", F.isnotnull("is_tag"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = rated.withColumn("is_tag", F.lit(None).cast("int")).unionByName(tagged.withColumn("is_tag", F.lit(1)))
    return (events.withColumn("given", F.last("given", ignorenulls=True).over(by_then)).where("is_tag = 1")
            .select("userid", "movieid", "tagid", F.col("timestamp").alias("tagged_at"), F.col("given.rating").alias("rating"),
                    F.col("given.timestamp").alias("rated_at")))
