"""Movie-schema jobs: the stored rating queries, constraint checks and gated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import integrity as ig
from tessera.operators import ratings as rt
from tessera.operators import fair_scores, recommendations, similarity, tagging
from tessera.session import join_path, new_run_dir, reusable
from tessera.sources.files import MOVIE_SCHEMAS
from tessera.sources.movie_text import parse_movie_lines
from tessera.sources.sinks import materialize
from tessera.sources.tables import MOVIE_TABLES, movie_tables, read_table

# Parameters of the stored queries.
GENRE = "Comedy"
BOTH_GENRES = ["Comedy", "Romance"]
WANTED_GENRE, EXCLUDED_GENRE = "Romance", "Comedy"
USER = 42


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 9: movie and rating of every ratings row of user 42."""
    (ratings,) = _t(spark, data_dir, "ratings")
    return rt.user_ratings(ratings, USER)


def movies_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 4: each Comedy movie once, with its title."""
    return rt.movies_in_genre(*_t(spark, data_dir, "movies", "hasagenre", "genres"), GENRE)


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 1: movie links per genre name."""
    return rt.genre_movie_counts(*_t(spark, data_dir, "genres", "hasagenre", "movies"))


def genre_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 2: mean of all ratings per genre name."""
    return rt.genre_avg_ratings(*_t(spark, data_dir, "genres", "hasagenre", "movies", "ratings"))


def frequently_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 3: titles with at least ten ratings."""
    return rt.frequently_rated_titles(*_t(spark, data_dir, "movies", "ratings"))


def title_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 5: mean rating per title."""
    return rt.title_avg_ratings(*_t(spark, data_dir, "movies", "ratings"))


def avg_rating_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 6: one mean rating over the Comedy genre."""
    return rt.avg_rating_in_genre(*_t(spark, data_dir, "movies", "hasagenre", "genres", "ratings"),
                                  GENRE)


def avg_rating_in_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 7: mean rating over movies that are both Comedy and Romance."""
    return rt.avg_rating_in_all_genres(
        *_t(spark, data_dir, "movies", "hasagenre", "genres", "ratings"), BOTH_GENRES)


def avg_rating_excluding_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored query 8: mean rating over Romance movies that are not Comedy."""
    return rt.avg_rating_excluding_genre(
        *_t(spark, data_dir, "movies", "hasagenre", "genres", "ratings"),
        WANTED_GENRE, EXCLUDED_GENRE)


def genre_pair_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and mean rating for every pair of genres carried together."""
    return rt.genre_pair_avg_ratings(*_t(spark, data_dir, "movies", "hasagenre", "genres",
                                         "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and movie."""
    return rt.latest_ratings(read_table(spark, data_dir, "ratings"))


def movie_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tags most characteristic of every tagged movie."""
    return tagging.movie_tag_profiles(*_t(spark, data_dir, "tags", "taginfo"))


STORED_QUERIES = {
    "query1": genre_movie_counts,
    "query2": genre_avg_ratings,
    "query3": frequently_rated_titles,
    "query4": movies_in_genre,
    "query5": title_avg_ratings,
    "query6": avg_rating_in_genre,
    "query7": avg_rating_in_all_genres,
    "query8": avg_rating_excluding_genre,
    "query9": user_ratings,
}


def rating_queries_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the nine stored queries, save each as its own table ``query1`` ...
    ``query9`` under ``out_dir`` (refusing to replace one), and return
    ``table_name, rows`` counted from the saved tables."""
    out = out_dir or new_run_dir(spark, "rating-queries")
    summaries = []
    for name, job in STORED_QUERIES.items():
        path = join_path(out, name)
        materialize(job(spark, data_dir), path)
        summaries.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "rows"))
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated values of the five primary keys."""
    return ig.key_violations(movie_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values naming no parent, for the seven references."""
    return ig.orphan_rows(movie_tables(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows outside [0, 5]."""
    return ig.check_violations(read_table(spark, data_dir, "ratings"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each of the thirteen constraints, zeros included."""
    return ig.validation_report(movie_tables(spark, data_dir))


def load_movie_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Check every constraint and write each table that breaks none to
    ``<out_dir>/<table>``, all rows unchanged. Returns ``table_name, rows_read,
    violations, loaded`` and writes the per-rule report to ``<out_dir>/_report``."""
    report = ig.validation_report(tables)
    materialize(report, join_path(out_dir, "_report"), mode="overwrite")
    rows = []
    for name in MOVIE_TABLES:
        flagged = ig.flag_violating_rows(tables, name)
        stats = flagged.agg(F.count(F.lit(1)).alias("rows_read"),
                            F.count_if(F.col("_bad")).alias("violations")).first()
        loaded = stats.violations == 0
        if loaded:
            materialize(tables[name], join_path(out_dir, name))
        rows.append((name, int(stats.rows_read), int(stats.violations), loaded))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, violations bigint, loaded boolean")


def movie_tables_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven movie tables, writing only those without violations."""
    out = out_dir or new_run_dir(spark, "movie-load")
    return load_movie_tables(spark, movie_tables(spark, data_dir), out)


def load_movie_text(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the movie tables from text ``lines`` (``source, line``), where source names the table.

    A table is written to ``<out_dir>/<table>`` only if all its lines are good and no row
    breaks a constraint; the constraints see the good lines of all tables. Returns
    ``table_name, lines_read, bad_lines, violations, loaded``.
    """
    parsed = {name: reusable(parse_movie_lines(lines.where(F.col("source") == name), name)) for name in MOVIE_TABLES}
    tables = {name: df.where("good").drop("good") for name, df in parsed.items()}
    rows = []
    for name in MOVIE_TABLES:
        read = parsed[name].agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("good")).alias("bad")).first()
        violations = ig.flag_violating_rows(tables, name).where("_bad").count()
        loaded = read.bad == 0 and violations == 0
        if loaded:
            materialize(tables[name].to(StructType.fromDDL(MOVIE_SCHEMAS[name])), join_path(out_dir, name))
        rows.append((name, read.lines, read.bad, violations, loaded))
    return spark.createDataFrame(
        rows, "table_name string, lines_read bigint, bad_lines bigint, violations bigint, loaded boolean")


def movie_text_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven movie tables from their text lines, writing only the sound ones."""
    return load_movie_text(spark, read_table(spark, data_dir, "movie_lines"), out_dir or new_run_dir(spark, "movie-text"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most liked by the same users, for every movie."""
    return similarity.similar_movies(read_table(spark, data_dir, "ratings"))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unseen movies with the highest predicted rating, for every panel user."""
    return recommendations.movie_recommendations(read_table(spark, data_dir, "panel_ratings"))


def rating_when_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating that each tag's user had given the movie by then."""
    return tagging.rating_when_tagged(*_t(spark, data_dir, "tags", "ratings"))


def fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie scores as if all users were equally strict."""
    return fair_scores.fair_movie_scores(read_table(spark, data_dir, "ratings"))
