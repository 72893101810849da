"""Streaming jobs over the stored tables: each table is replayed as a stream of its
files, processed to completion (``availableNow``), and the stored result returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir
from tessera.sources.tables import read_table
from tessera.streaming import counts, rating_fragments
from tessera.streaming.sources import stream_table


def stream_rating_fragments(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Append the rating feed to range and round-robin layouts batch by batch."""
    out = out_dir or new_run_dir(spark, "stream-fragments")
    query, paths = rating_fragments.start(spark, stream_table(spark, data_dir, "rating_lines"), out)
    query.awaitTermination()
    return rating_fragments.fragments_by_line(spark, paths)


def stream_zone_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running pickup counts per zone over the trip stream."""
    out = out_dir or new_run_dir(spark, "stream-zones")
    zones = read_table(spark, data_dir, "zones")
    query = counts.start_zone_counts(spark, stream_table(spark, data_dir, "trips"), zones, out)
    query.awaitTermination()
    return counts.zone_counts_result(spark, zones, out)


def stream_cell_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running pickup counts per space-time cell over the trip stream."""
    out = out_dir or new_run_dir(spark, "stream-cells")
    query = counts.start_cell_counts(spark, stream_table(spark, data_dir, "trips"), out)
    query.awaitTermination()
    return counts.cell_counts_result(spark, out)
