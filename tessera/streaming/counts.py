"""Running pickup counts per zone and per space-time cell over a trip stream.

Rows are counted in the zone or cell of their pickup however late they arrive,
so no watermark drops anything. This is affordable because the state is bounded
by the number of zones or grid cells, not by the number of trips.

* Zone counts use Structured Streaming's own stateful aggregation; after each
  batch the complete (zone-sized) result is stored as a snapshot keyed by the
  batch id. Pickups are counted by a zone's bounds, which are four numbers; the
  rectangle texts join only the finished counts.
* Cell counts also quarantine invalid rows per batch, so each batch runs in
  ``foreachBatch``: the batch's partial counts are merged into the previous
  snapshot and stored as the snapshot of this batch id. A replayed batch rebuilds
  the same snapshot from the same predecessor, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cells import Grid
from tessera.operators import hotspots as hs
from tessera.operators import zones as zn
from tessera.session import join_path, path_exists, written_once
from tessera.sources.tables import spread_rows
from tessera.sources.trips import parse_trips, trip_rejects, valid_points
from tessera.sources.zones import zone_bounds


def _write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the snapshot of a batch in place of the last but one, so that two remain."""
    (df.withColumns({"snapshot": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot").parquet(path))


def latest_snapshot(spark: SparkSession, path: str, schema: str,
                    before: int | None = None) -> DataFrame:
    """Rows of the newest stored snapshot (below ``before`` when given); no rows
    before the first snapshot exists."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = spark.read.schema(schema + ", snapshot bigint, slot int").parquet(path)
    if before is not None:
        full = full.where(F.col("snapshot") < before)
    top = full.select(F.max("snapshot").alias("_top"))
    return full.where(F.col("snapshot") == top.scalar()).drop("snapshot", "slot")


# --- zones ------------------------------------------------------------------------

ZONE_COUNT_SCHEMA = "rectangle string, point_count bigint"
BOUNDS = ["min_lon", "max_lon", "min_lat", "max_lat"]


def start_zone_counts(spark: SparkSession, trips: DataFrame, zones: DataFrame, out: str,
                      available_now: bool = True):
    """Start running per-zone counts of the trip stream ``trips``; snapshots go to
    ``out/zone_counts``."""
    distinct = written_once(zone_bounds(zones).select("rectangle", *BOUNDS).distinct(), "stream-zones")
    pairs = zn.range_join(valid_points(trips), distinct.select(*BOUNDS).distinct())
    counts = pairs.groupBy(*BOUNDS).agg(F.count(F.lit(1)).alias("point_count"))
    target = join_path(out, "zone_counts")

    def store(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(distinct, BOUNDS).select("rectangle", "point_count")
        _write_snapshot(named, target, batch_id)

    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(store)
              .option("checkpointLocation", join_path(out, "_checkpoint_zones")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def zone_counts_result(spark: SparkSession, zones: DataFrame, out: str) -> DataFrame:
    """Every distinct parsing rectangle with its latest stored count (0 if none)."""
    rects = zone_bounds(zones).select("rectangle").distinct()
    path = join_path(out, "zone_counts")
    stored = latest_snapshot(spark, path, ZONE_COUNT_SCHEMA)
    return (rects.join(stored, "rectangle", "left")
            .select("rectangle", F.coalesce("point_count", F.lit(0)).cast("bigint")
                    .alias("point_count")))


# --- cells ------------------------------------------------------------------------

CELL_COUNT_SCHEMA = "x int, y int, z int, n bigint"


def merge_cell_batch(batch: DataFrame, batch_id: int, out: str, grid: Grid) -> None:
    """Quarantine this batch's invalid trips and store the merged cell counts."""
    spark = batch.sparkSession
    batch = spread_rows(batch).persist()
    try:
        (trip_rejects(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(join_path(out, "_quarantine")))
        fresh = hs.cell_counts(parse_trips(batch), grid)
        path = join_path(out, "cell_counts")
        previous = latest_snapshot(spark, path, CELL_COUNT_SCHEMA, before=batch_id)
        merged = (previous.unionByName(fresh).groupBy("x", "y", "z")
                  .agg(F.sum("n").cast("bigint").alias("n")))
        _write_snapshot(merged, path, batch_id)
    finally:
        batch.unpersist()


def start_cell_counts(spark: SparkSession, trips: DataFrame, out: str, grid: Grid = Grid(),
                      available_now: bool = True):
    """Start running per-cell counts of the trip stream ``trips`` under ``out``."""
    writer = (trips.writeStream
              .foreachBatch(lambda df, bid: merge_cell_batch(df, bid, out, grid))
              .option("checkpointLocation", join_path(out, "_checkpoint_cells")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def cell_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest stored cell counts."""
    return latest_snapshot(spark, join_path(out, "cell_counts"), CELL_COUNT_SCHEMA)
