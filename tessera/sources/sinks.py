"""Writers for job results.

All writers go through ``DataFrameWriter`` so that every task writes its own part
file; nothing is gathered on the driver. ``single_file=True`` asks for one part
file (one task writes it), for small results that must be one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _maybe_single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_lines(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                mode: str = "overwrite") -> None:
    """Write each row as its fields joined by ``sep``: no header, no quoting.

    A null field is written as empty text (so the field count never changes).
    Row order inside the files follows the DataFrame's partitions; sort first (a
    range-partitioned ``orderBy``) for ordered output.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    _maybe_single(df.select(F.concat_ws(sep, *fields).alias("value")), single_file) \
        .write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False,
              mode: str = "overwrite") -> None:
    """Write CSV. Fields holding the separator or a quote are quoted; a null field is
    empty; quotes inside a field are doubled, as standard CSV readers expect, and
    surrounding spaces are kept. With
    ``header=True`` each part file starts with the field names."""
    _maybe_single(df, single_file).write.mode(mode).option("header", header) \
        .option("nullValue", "").option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(path)


def write_ranked_csv(df: DataFrame, path: str, order_by: list, single_file: bool = True,
                     header: bool = False, drop_sort_columns: bool = False) -> None:
    """Write headerless CSV in the order ``order_by``, overwriting the folder.

    Without ``single_file``, ``orderBy`` range-partitions the rows, so part files are
    in order and each is sorted; with it the rows are sorted and written by one task.
    ``drop_sort_columns`` leaves the named sort columns out of the file.
    """
    if single_file:
        # One task writes the file anyway: move the rows to one partition (upstream
        # work stays parallel) and sort there instead of range-partitioning first.
        ordered = df.repartition(1).sortWithinPartitions(*order_by)
    else:
        ordered = df.orderBy(*order_by)
    if drop_sort_columns:
        ordered = ordered.drop(*[c for c in order_by if isinstance(c, str)])
    (ordered.write.mode("overwrite").option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def materialize(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Store a result as a named Parquet table; by default refuse to replace one."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
