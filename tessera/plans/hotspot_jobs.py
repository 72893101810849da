"""The hot-spot command line run over the stored trips and zones tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.cli import Task, run_task_list
from tessera.session import join_path, new_run_dir
from tessera.sources.files import read_lines


def _run_both(spark: SparkSession, data_dir: str, trips_table: str, output: str) -> DataFrame:
    trips = join_path(data_dir, f"{trips_table}.parquet")
    zones = join_path(data_dir, "zones.parquet")
    return run_task_list(spark, output, [
        Task(0, "hotzoneanalysis", [trips, zones]), Task(1, "hotcellanalysis", [trips])])


def hotspot_entry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Task 0 is a hot-zone analysis of trips and zones, task 1 a hot-cell analysis
    of trips; each writes CSV to the output path plus its index."""
    out = out_dir or new_run_dir(spark, "hotspot-tasks")
    return _run_both(spark, data_dir, "trips", join_path(out, "output"))


def hotspot_entry_text_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same two tasks on trips as text lines; returns every line that they wrote:
    ``task_index, task_name, position, line``."""
    output = join_path(out_dir or new_run_dir(spark, "hotspot-text-tasks"), "output")
    done = _run_both(spark, data_dir, "trip_lines", output).collect()  # one row per task
    written = [read_lines(spark, f"{output}{task.task_index}").select(
        F.lit(task.task_index).alias("task_index"), F.lit(task.task_name.lower()).alias("task_name"),
        (F.col("line_id") + 1).alias("position"), "line") for task in done]
    return written[0].unionByName(written[1])
