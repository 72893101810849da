"""Readers for the delimited text formats the data arrives in.

* Movie tables: '%'-separated CSV, one file per table, optional header line.
* Rating feed: ``userid::movieid::rating::timestamp`` text lines (CRLF allowed).
* Trips: ';'-separated records, no header; field 1 is the pickup time and
  field 5 the pickup point ``(lon,lat)``.
* Zones: one rectangle text per line.

Text lines are read with ``spark.read.text`` so that each file split is parsed
in parallel. The line position inside the feed is recovered from the file path
and byte offset, which orders lines across splits and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_positions
from tessera.sources.trips import trips_from_lines

# Declared column types of the seven movie tables.
MOVIE_SCHEMAS = {
    "users": "userid bigint, name string",
    "movies": "movieid bigint, title string",
    "taginfo": "tagid bigint, content string",
    "genres": "genreid bigint, name string",
    "ratings": "userid bigint, movieid bigint, rating decimal(10,4), timestamp bigint",
    "tags": "userid bigint, movieid bigint, tagid bigint, timestamp bigint",
    "hasagenre": "movieid bigint, genreid bigint",
}


def load_delimited(spark: SparkSession, path: str, table: str, header: bool = False,
                   sep: str = "%", mode: str = "FAILFAST") -> DataFrame:
    """Read one movie table from delimited text with its declared schema.

    ``mode='FAILFAST'`` rejects the load on the first malformed line, like a bulk
    copy into a typed table; ``'DROPMALFORMED'`` skips such lines instead.
    """
    return spark.read.csv(path, schema=MOVIE_SCHEMAS[table], sep=sep, header=header,
                          escape='"', mode=mode)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines as ``line_id, line``; ``line_id`` numbers the lines 0, 1, 2 ...
    in file order.

    The order comes from the file path, the byte offset of the line's split and the
    line's rank within its task, so lines are numbered in parallel (see
    ``tessera.operators.ordering``) instead of through one task. Lines split on
    '\n' only, so a carriage return before it stays part of the line text.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    files = raw.select("_file").distinct()
    ranked = files.select("_file", F.dense_rank().over(Window.orderBy("_file")).alias("_rank"))
    keyed = raw.join(F.broadcast(ranked), "_file")
    numbered = with_positions(keyed, ["_rank", "_block", "_seq"], position_col="line_id").rows
    return numbered.select("line_id", "line")


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows ``line_id, userid, movieid, rating`` of a ``::`` rating feed file;
    the timestamp is dropped and lines that do not parse are left out (see
    ``tessera.sources.rating_feed.rating_line_rejects`` for them)."""
    from tessera.sources.rating_feed import load_rating_lines
    return load_rating_lines(read_lines(spark, path))


def load_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read ';'-separated trip records as ``trip_id, pickup_time, pickup_point``.

    The records carry no id, so ``trip_id`` is a unique (not consecutive) number. Lines may
    end early; their missing fields are null.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return trips_from_lines(lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read one rectangle text per line into a ``rectangle`` column, text unchanged."""
    return spark.read.text(path).select(F.col("value").alias("rectangle"))
