"""Stream sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import join_path

FILES_PER_BATCH = 200


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of its files.

    A table stored as a folder streams its part files (new files arriving later
    become new batches); a table stored as one file streams that file. A batch takes
    at most ``files_per_batch`` files, so that a long backlog is not one huge batch.
    """
    path = join_path(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
