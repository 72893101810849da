"""Typed access to the stored Parquet tables.

Each table is one Parquet dataset named after the table inside a data folder.
Reading goes through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import join_path

MOVIE_TABLES = ("users", "movies", "genres", "taginfo", "ratings", "tags", "hasagenre")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    A Parquet file with one row group is read by one task. With ``spread=True``
    such a scan is followed by a round-robin repartition to the cluster's default
    parallelism, so that heavy per-row parsing runs on every core; a table that
    already has that many input splits is left alone (no extra shuffle).
    """
    df = spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism when ``df`` has fewer
    partitions than that; otherwise return it unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def movie_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven movie-schema tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in MOVIE_TABLES}
