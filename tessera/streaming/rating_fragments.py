"""Append the rating feed, batch by batch, to a range and a round-robin layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.bands import band_bounds
from tessera.operators import fragments as fr
from tessera.session import join_path, path_exists
from tessera.sources.tables import spread_rows
from tessera.sources import rating_feed as feed


def prepare_layouts(spark: SparkSession, out: str, n: int = 5) -> dict[str, str]:
    """Create the two empty layouts unless they already exist (a restart)."""
    paths = {"range": join_path(out, fr.RANGE_PREFIX),
             "roundrobin": join_path(out, fr.ROUND_ROBIN_PREFIX)}
    if not path_exists(spark, join_path(paths["range"], "_manifest")):
        fr.create_layout(spark, paths["range"],
                         fr.Manifest("range", n, fr.RANGE_PREFIX, band_bounds(n), 0.0, 5.0))
    if not path_exists(spark, join_path(paths["roundrobin"], "_manifest")):
        fr.create_layout(spark, paths["roundrobin"],
                         fr.Manifest("roundrobin", n, fr.ROUND_ROBIN_PREFIX))
    return paths


def append_feed_batch(batch: DataFrame, batch_id: int, paths: dict[str, str],
                      quarantine: str) -> None:
    """One micro-batch: quarantine rejected lines, then append the kept rows to both
    layouts under this batch id (a replay replaces its own earlier attempt)."""
    spark = batch.sparkSession
    batch = spread_rows(batch).persist()
    try:
        (feed.quarantined_lines(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(quarantine))
        kept = feed.kept_ratings(batch)
        fr.range_append(spark, paths["range"], kept, batch=batch_id)
        fr.round_robin_append(spark, paths["roundrobin"], kept, batch=batch_id)
    finally:
        batch.unpersist()


def start(spark: SparkSession, lines: DataFrame, out: str, n: int = 5, available_now: bool = True):
    """Start the stream of feed rows ``lines`` into layouts under ``out``."""
    paths = prepare_layouts(spark, out, n)
    quarantine = join_path(out, "_quarantine")
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: append_feed_batch(df, bid, paths, quarantine))
              .option("checkpointLocation", join_path(out, "_checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), paths


def fragments_by_line(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``line_id, range_fragment, roundrobin_fragment`` from the stored layouts."""
    ranged = fr.read_layout(spark, paths["range"]).select(
        "line_id", F.col("fragment").alias("range_fragment"))
    dealt = fr.read_layout(spark, paths["roundrobin"]).select(
        "line_id", F.col("fragment").alias("roundrobin_fragment"))
    return ranged.join(dealt, "line_id", "full")
