"""Command-line runner for hot-zone and hot-cell tasks.

    python -m tessera.plans.cli OUTPUT_PATH TASK PARAMS... [TASK PARAMS...]

Any argument containing 'analysis' (any case) starts a new task; the arguments up
to the next such argument are its parameters:

* ``hotzoneanalysis TRIPS ZONES`` writes ``"rectangle",count`` lines sorted by
  rectangle text;
* ``hotcellanalysis TRIPS`` writes the fifty hottest cells as ``x,y,z`` lines.

Task ``i`` writes headerless CSV to ``OUTPUT_PATH + str(i)``, overwriting. Tasks
run in order; an unknown name or a wrong parameter count fails that task when it
is reached, after earlier tasks have been written. Sources ending in ``.parquet``
are stored tables, of typed trips or of their text lines (a ``line`` column); others are
delimited text (';' trips, one rectangle per line).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.hotspots import run_hot_cell_analysis
from tessera.plans.zones import run_hot_zone_analysis
from tessera.sources.files import load_trips, load_zones
from tessera.sources.tables import spread_rows
from tessera.sources.trips import trips_from_lines


@dataclass
class Task:
    index: int
    name: str
    params: list[str]


class TaskError(ValueError):
    """A task with an unknown name or the wrong number of parameters."""


def parse_tasks(args: list[str]) -> tuple[str, list[Task]]:
    """Split ``OUTPUT_PATH TASK PARAMS...`` into the output path and the task list."""
    if not args:
        raise TaskError("missing output path")
    out, rest = args[0], args[1:]
    tasks: list[Task] = []
    for arg in rest:
        if "analysis" in arg.lower():
            tasks.append(Task(len(tasks), arg, []))
        elif tasks:
            tasks[-1].params.append(arg)
        else:
            raise TaskError(f"parameter {arg!r} before any task")
    return out, tasks


def _read_trips(spark: SparkSession, source: str) -> DataFrame:
    if source.endswith(".parquet"):
        stored = spark.read.parquet(source)
        return spread_rows(trips_from_lines(stored) if "line" in stored.columns else stored)
    return load_trips(spark, source)


def _read_zones(spark: SparkSession, source: str) -> DataFrame:
    if source.endswith(".parquet"):
        return spark.read.parquet(source).select("rectangle")
    return load_zones(spark, source)


def run_task(spark: SparkSession, task: Task, out: str) -> int:
    """Run one task and return the number of data lines it wrote."""
    path = f"{out}{task.index}"
    name = task.name.lower()
    if name == "hotzoneanalysis":
        if len(task.params) != 2:
            raise TaskError(f"task {task.index}: hotzoneanalysis takes 2 parameters")
        run_hot_zone_analysis(spark, _read_trips(spark, task.params[0]),
                              _read_zones(spark, task.params[1]), path)
    elif name == "hotcellanalysis":
        if len(task.params) != 1:
            raise TaskError(f"task {task.index}: hotcellanalysis takes 1 parameter")
        run_hot_cell_analysis(spark, _read_trips(spark, task.params[0]), path)
    else:
        raise TaskError(f"task {task.index}: unknown task {task.name!r}")
    return spark.read.text(path).count()


def run_tasks(spark: SparkSession, args: list[str]) -> DataFrame:
    """Run every task in order; returns ``task_index, task_name, rows_written``."""
    return run_task_list(spark, *parse_tasks(args))


def run_task_list(spark: SparkSession, out: str, tasks: list[Task]) -> DataFrame:
    """Run tasks in order; returns ``task_index, task_name, rows_written``."""
    done = []
    for task in tasks:
        done.append((task.index, task.name, run_task(spark, task, out)))
    return spark.createDataFrame(done, "task_index int, task_name string, rows_written bigint")


def main(argv: list[str] | None = None) -> int:
    from tessera.session import build_session
    spark = build_session(app_name="tessera-hotspots")
    run_tasks(spark, list(sys.argv[1:] if argv is None else argv)).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
