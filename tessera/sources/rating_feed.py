"""The raw rating feed: ``userid::movieid::rating::timestamp`` lines.

A line loads when, after dropping one trailing carriage return and surrounding
white space, it splits on ``::`` into exactly four fields which, trimmed of spaces,
are an integer user, an integer movie, a decimal rating and an integer timestamp.
The timestamp is dropped. Lines that do not load are quarantined with their text.
Parsing is a narrow projection: no shuffle, and it runs on each file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import DECIMAL_BODY, INTEGER_BODY, computed_once, trim_whitespace

RATING_ROW_SCHEMA = "line_id bigint, userid bigint, movieid bigint, rating double"


# userid::movieid::rating::timestamp, spaces allowed around each field. Fields
# cannot hold ':', so matching the whole line is the same as splitting on '::'
# into exactly four fields and checking each one.
LINE_PATTERN = (rf"^ *({INTEGER_BODY}) *:: *({INTEGER_BODY}) *:: *({DECIMAL_BODY}) *:: *"
                rf"({INTEGER_BODY}) *\z")


def with_parsed_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``userid, movieid, rating`` and a boolean ``loads`` to each feed row.

    Trimming white space also drops a trailing carriage return. The trimmed text is
    materialised once; the fields are then extracted from it.
    """
    trimmed = computed_once(lines, lines.columns, {"_body": trim_whitespace(F.col(line_col))})
    body = F.col("_body")
    matched = body.rlike(LINE_PATTERN)

    def field(i: int, kind: str) -> Column:
        return F.when(matched, F.regexp_extract(body, LINE_PATTERN, i).try_cast(kind))

    parsed = computed_once(trimmed, lines.columns, {
        "userid": field(1, "bigint"), "movieid": field(2, "bigint"),
        "rating": field(3, "double")})
    loads = (F.col("userid").isNotNull() & F.col("movieid").isNotNull()
             & F.col("rating").isNotNull())
    return parsed.select(
        *lines.columns,
        F.when(loads, F.col("userid")).alias("userid"),
        F.when(loads, F.col("movieid")).alias("movieid"),
        F.when(loads, F.col("rating")).alias("rating"),
        F.coalesce(loads, F.lit(False)).alias("loads"),
    )


def load_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rows ``line_id, userid, movieid, rating`` of every line that loads.

    Ratings outside [0, 5] still load here; see ``kept_ratings`` for the domain filter.
    """
    return (with_parsed_line(lines)
            .where(F.col("loads"))
            .select("line_id", "userid", "movieid", "rating"))


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """``line_id, line`` of every line that does not load, text exactly as stored."""
    return with_parsed_line(lines).where(~F.col("loads")).select("line_id", "line")


def in_domain(rating: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    return rating.between(F.lit(lo), F.lit(hi))


def kept_ratings(lines: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Loaded rows whose rating lies in the domain ``[lo, hi]``."""
    return load_rating_lines(lines).where(in_domain(F.col("rating"), lo, hi))


def quarantined_lines(lines: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Lines that either do not load or carry a rating outside the domain, with the reason."""
    parsed = with_parsed_line(lines)
    return (parsed
            .where(~F.col("loads") | ~in_domain(F.col("rating"), lo, hi))
            .select("line_id", "line",
                    F.when(~F.col("loads"), F.lit("unparsable"))
                    .otherwise(F.lit("out_of_domain")).alias("reason")))
