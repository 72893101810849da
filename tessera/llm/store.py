"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, new_run_dir

# Rows of a few numbers each: some tens of MB at most.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs no recomputation of earlier steps.
    Only a local session without that setting gets a temporary folder of its own.
    """
    spark = df.sparkSession
    if not checkpoint_root(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tessera-run-"))
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a stored table for broadcast if its counted ``rows`` allow it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
