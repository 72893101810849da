"""Rating and genre analytics over the movie schema.

All genre queries first reduce ``ratings`` to one row per movie (sum and count of
non-null ratings, number of rows). That aggregate is partial on the map side, so a
blockbuster film with millions of ratings becomes one row per task before the
shuffle, and every later join runs on movie-sized tables. Sums stay decimal, so
the means are exact up to the final division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_THRESHOLD = 10


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """``movieid, _sum, _cnt, _rows``: rating sum and count of non-null ratings, and
    the number of rows, per movie."""
    return ratings.groupBy("movieid").agg(F.sum("rating").alias("_sum"),
                                          F.count("rating").alias("_cnt"),
                                          F.count(F.lit(1)).alias("_rows"))


def _mean(sum_col: Column, cnt_col: Column) -> Column:
    return F.when(cnt_col > 0, sum_col.cast("double") / cnt_col)


def genre_links(hasagenre: DataFrame, genres: DataFrame, movies: DataFrame) -> DataFrame:
    """``movieid, genreid, name`` for each link whose movie and genre both exist
    (inner joins; a repeated link stays repeated)."""
    return (hasagenre.join(genres.select("genreid", "name"), "genreid")
            .join(movies.select("movieid"), "movieid")
            .select("movieid", "genreid", "name"))


def user_ratings(ratings: DataFrame, userid: int) -> DataFrame:
    """``movieid, rating`` of every ratings row of one user, as stored."""
    return ratings.where(F.col("userid") == F.lit(userid)).select("movieid", "rating")


def movies_in_genre(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                    genre: str) -> DataFrame:
    """``movieid, title`` of each movie with at least one link to genre ``genre``."""
    linked = hasagenre.join(genres.where(F.col("name") == F.lit(genre)).select("genreid"),
                            "genreid").select("movieid")
    return movies.join(linked, "movieid", "left_semi").select("movieid", "title")


def genre_movie_counts(genres: DataFrame, hasagenre: DataFrame, movies: DataFrame) -> DataFrame:
    """``name, moviecount``: joined links per genre name (not a distinct count)."""
    return (genre_links(hasagenre, genres, movies)
            .groupBy("name").agg(F.count(F.lit(1)).alias("moviecount")))


def genre_avg_ratings(genres: DataFrame, hasagenre: DataFrame, movies: DataFrame,
                      ratings: DataFrame) -> DataFrame:
    """``name, rating``: mean of all ratings joined to each genre name through its links."""
    joined = genre_links(hasagenre, genres, movies).join(movie_rating_stats(ratings), "movieid")
    return (joined.groupBy("name")
            .agg(F.sum("_sum").alias("_s"), F.sum("_cnt").alias("_c"))
            .select("name", _mean(F.col("_s"), F.col("_c")).alias("rating")))


def _title_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    return (movies.select("movieid", "title").join(movie_rating_stats(ratings), "movieid")
            .groupBy("title")
            .agg(F.sum("_sum").alias("_s"), F.sum("_cnt").alias("_c")))


def frequently_rated_titles(movies: DataFrame, ratings: DataFrame,
                            threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """``title, countofratings`` for titles with at least ``threshold`` non-null ratings;
    films sharing a title merge."""
    return (_title_stats(movies, ratings)
            .where(F.col("_c") >= threshold)
            .select("title", F.col("_c").cast("bigint").alias("countofratings")))


def title_avg_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``title, average`` for every title with at least one joined ratings row."""
    return _title_stats(movies, ratings).select(
        "title", _mean(F.col("_s"), F.col("_c")).alias("average"))


def _one_mean(stats: DataFrame, weight: Column | None = None) -> DataFrame:
    w = weight if weight is not None else F.lit(1)
    agg = stats.agg(F.sum(F.col("_sum") * w).alias("_s"), F.sum(F.col("_cnt") * w).alias("_c"))
    return agg.select(_mean(F.col("_s"), F.col("_c")).alias("average"))


def avg_rating_in_genre(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                        ratings: DataFrame, genre: str) -> DataFrame:
    """One row: mean rating over the joined rows of one genre (a movie linked twice
    weighs twice)."""
    links = (genre_links(hasagenre, genres.where(F.col("name") == F.lit(genre)), movies)
             .groupBy("movieid").agg(F.count(F.lit(1)).alias("_links")))
    return _one_mean(links.join(movie_rating_stats(ratings), "movieid"), F.col("_links"))


def _wanted_link_rows(movies, hasagenre, genres, names: list[str]) -> DataFrame:
    return genre_links(hasagenre, genres.where(F.col("name").isin(*names)), movies)


def avg_rating_in_all_genres(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                             ratings: DataFrame, wanted: list[str]) -> DataFrame:
    """One row: mean rating over movies whose link rows naming one of ``wanted``
    number exactly ``len(wanted)`` (relational division by counting)."""
    qualifying = (_wanted_link_rows(movies, hasagenre, genres, wanted)
                  .groupBy("movieid").agg(F.count(F.lit(1)).alias("_k"))
                  .where(F.col("_k") == len(wanted)).select("movieid"))
    return _one_mean(qualifying.join(movie_rating_stats(ratings), "movieid"))


def avg_rating_excluding_genre(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                               ratings: DataFrame, wanted: str, excluded: str) -> DataFrame:
    """One row: mean rating over movies whose only link row among the two genres is a
    single ``wanted`` link."""
    qualifying = (_wanted_link_rows(movies, hasagenre, genres, [wanted, excluded])
                  .groupBy("movieid").agg(F.count(F.lit(1)).alias("_k"),
                                          F.max("name").alias("_only"))
                  .where((F.col("_k") == 1) & (F.col("_only") == F.lit(wanted)))
                  .select("movieid"))
    return _one_mean(qualifying.join(movie_rating_stats(ratings), "movieid"))


def genre_pair_avg_ratings(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                           ratings: DataFrame) -> DataFrame:
    """``genre_a, genre_b, movies, ratings_count, average`` for every unordered pair of
    genre names carried together by at least one movie.

    Movies are grouped by their set of genre names first (a set is bounded by the
    number of genres), so pairs are generated once per distinct set, not per movie.
    """
    sets = (genre_links(hasagenre, genres, movies).select("movieid", "name").distinct()
            .groupBy("movieid").agg(F.array_sort(F.collect_set("name")).alias("_set")))
    with_stats = sets.join(movie_rating_stats(ratings), "movieid", "left")
    per_set = with_stats.groupBy("_set").agg(
        F.count(F.lit(1)).alias("_movies"),
        F.sum(F.coalesce("_sum", F.lit(0))).alias("_s"),
        F.sum(F.coalesce("_cnt", F.lit(0))).alias("_c"))
    pairs = F.flatten(F.transform(
        F.col("_set"),
        lambda a, i: F.transform(F.slice(F.col("_set"), i + 2, F.size("_set")),
                                 lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = per_set.where(F.size("_set") >= 2).select(F.explode(pairs).alias("_p"), "_movies",
                                                         "_s", "_c")
    return (exploded.groupBy(F.col("_p.genre_a").alias("genre_a"), F.col("_p.genre_b").alias("genre_b"))
            .agg(F.sum("_movies").cast("bigint").alias("movies"),
                 F.sum("_c").cast("bigint").alias("ratings_count"),
                 F.sum("_s").alias("_s"))
            .select("genre_a", "genre_b", "movies", "ratings_count",
                    _mean(F.col("_s"), F.col("ratings_count")).alias("average")))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userid, movieid): the row with the greatest timestamp; on a tie the
    greatest rating, a null rating ranking lowest. Null movie ids are dropped."""
    best = F.max(F.struct(F.col("timestamp"), F.col("rating").isNotNull().alias("_has"),
                          F.col("rating")))
    return (ratings.where(F.col("movieid").isNotNull())
            .groupBy("userid", "movieid").agg(best.alias("_b"))
            .select("userid", "movieid", F.col("_b.rating").alias("rating"),
                    F.col("_b.timestamp").alias("timestamp")))
