"""Declared constraints of the movie schema, checked as data-quality jobs.

Parquet tables cannot enforce keys, references or checks, so each constraint
becomes a job that returns its offenders or counts them. Key and reference checks
aggregate first (map-side partial counts per key value) and join second, so a hot
key value costs one row per task in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import written_once


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str


# The five primary keys, seven references and one check the schema declares.
PRIMARY_KEYS = (
    PrimaryKey("users", ("userid",)),
    PrimaryKey("movies", ("movieid",)),
    PrimaryKey("taginfo", ("tagid",)),
    PrimaryKey("genres", ("genreid",)),
    PrimaryKey("ratings", ("userid", "movieid")),
)
FOREIGN_KEYS = (
    ForeignKey("ratings", "userid", "users", "userid"),
    ForeignKey("ratings", "movieid", "movies", "movieid"),
    ForeignKey("tags", "userid", "users", "userid"),
    ForeignKey("tags", "movieid", "movies", "movieid"),
    ForeignKey("tags", "tagid", "taginfo", "tagid"),
    ForeignKey("hasagenre", "movieid", "movies", "movieid"),
    ForeignKey("hasagenre", "genreid", "genres", "genreid"),
)
RATING_LOW, RATING_HIGH = 0, 5


def rating_out_of_range(rating: Column) -> Column:
    """True for a non-null rating outside [0, 5]; a null rating passes the check."""
    return rating.isNotNull() & ((rating < RATING_LOW) | (rating > RATING_HIGH))


def _any_null(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _key_groups(df: DataFrame, key: PrimaryKey) -> DataFrame:
    counts = df.groupBy(*key.columns).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | _any_null(key.columns))


def key_violations(tables: dict[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """``table_name, key_text, rows`` for every key value that has a null or is held by
    more than one row. ``key_text`` joins the values with ',' and writes 'NULL'."""
    parts = []
    for key in keys:
        text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                                 for c in key.columns])
        parts.append(_key_groups(tables[key.table], key).select(
            F.lit(key.table).alias("table_name"), text.alias("key_text"),
            F.col("rows").cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey, rows: Column | None = None) -> DataFrame:
    """Values without a parent and their child rows; ``rows`` counts these if the child is grouped."""
    values = (child.where(F.col(fk.column).isNotNull())
              .groupBy(F.col(fk.column).alias("value")).agg((F.count(F.lit(1)) if rows is None else rows).alias("rows")))
    parents = parent.select(F.col(fk.parent_column).alias("value"))
    return values.join(parents, "value", "left_anti")


def orphan_rows(tables: dict[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    """``table_name, column_name, value, rows`` for every non-null child value that no
    parent row holds, with the number of child rows holding it."""
    parts = [_orphans(tables[fk.table], tables[fk.parent], fk).select(
        F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"),
        F.col("value").cast("bigint").alias("value"), F.col("rows").cast("bigint").alias("rows"))
        for fk in refs]
    return reduce(DataFrame.unionByName, parts)


def check_violations(ratings: DataFrame) -> DataFrame:
    """Ratings rows whose rating is non-null and outside [0, 5], one row per copy."""
    return ratings.where(rating_out_of_range(F.col("rating"))).select(
        "userid", "movieid", "rating", "timestamp")


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, violations``: one row per declared constraint, zeros included.

    A key counts rows whose key has a null or is shared; a reference counts rows with
    a non-null value absent from the parent; the check counts out-of-range ratings.
    Ratings, the largest table, are read once: all their rules follow from counts by key.
    """
    ratings = written_once(tables["ratings"].groupBy("userid", "movieid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(rating_out_of_range(F.col("rating"))).alias("outside")), "rating-keys")
    parts = []
    for key in PRIMARY_KEYS:
        groups = (ratings.where((F.col("rows") > 1) | _any_null(key.columns)) if key.table == "ratings"
                  else _key_groups(tables[key.table], key))
        parts.append(groups.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
                     .select(F.lit(key.table).alias("table_name"),
                             F.lit("primary_key").alias("rule"), "violations"))
    for fk in FOREIGN_KEYS:
        orphans = (_orphans(ratings, tables[fk.parent], fk, F.sum("rows")) if fk.table == "ratings"
                   else _orphans(tables[fk.table], tables[fk.parent], fk))
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
                     .select(F.lit(fk.table).alias("table_name"),
                             F.lit(f"foreign_key:{fk.column}").alias("rule"), "violations"))
    parts.append(ratings.agg(F.coalesce(F.sum("outside"), F.lit(0)).alias("violations"))
        .select(F.lit("ratings").alias("table_name"), F.lit("check:rating").alias("rule"),
                "violations"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def flag_violating_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """All rows of ``table`` with a boolean ``_bad``: the row breaks at least one of
    the table's constraints."""
    df = tables[table]
    bad = F.lit(False)
    cols = df.columns
    for key in PRIMARY_KEYS:
        if key.table != table:
            continue
        shared = (df.groupBy(*key.columns).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select(*key.columns, F.lit(True).alias("_shared")))
        df = df.join(shared, list(key.columns), "left")
        bad = bad | _any_null(key.columns) | F.coalesce(F.col("_shared"), F.lit(False))
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.table == table):
        flag = f"_orphan{i}"
        orphans = _orphans(tables[fk.table], tables[fk.parent], fk).select(
            F.col("value").alias(fk.column), F.lit(True).alias(flag))
        df = df.join(orphans, fk.column, "left")
        bad = bad | F.coalesce(F.col(flag), F.lit(False))
    if table == "ratings":
        bad = bad | rating_out_of_range(F.col("rating"))
    return df.select(*cols, bad.alias("_bad"))


class ConstraintViolation(ValueError):
    """Raised by a strict validation when any declared constraint is broken."""


def validate_tables(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """The thirteen-rule report; with ``strict=True`` raise if any rule is broken,
    so that a caller can refuse to write anything."""
    report = validation_report(tables)
    if strict:
        broken = report.where(F.col("violations") > 0).collect()
        if broken:
            detail = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in broken)
            raise ConstraintViolation(detail)
    return report
