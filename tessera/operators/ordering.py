"""Row positions and contiguous slices without a single-partition window.

A global ``row_number() over (order by k)`` moves every row through one task. Here the
rows are range-partitioned by the sort order, sorted within each partition, and written
once with their place: the partition and the row within it. Counting the rows of each
partition gives where it starts, and start plus place is the position. Each row is
shuffled once, and no task or driver list holds more than one number per partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written_once

# ``monotonically_increasing_id`` has the row within its partition in the lower 33 bits.
ROW_BITS = 33


@dataclass
class Positioned:
    """Rows with a ``position`` column, and the number of rows."""

    rows: DataFrame
    total: int


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_positions(df: DataFrame, order_by: list, partitions: int | None = None,
                   position_col: str = "position") -> Positioned:
    """Number rows 0, 1, 2 ... in the order ``order_by``.

    Ties in ``order_by`` are numbered in an unspecified order, so give a unique order.
    ``partitions`` defaults to the session's number of shuffle partitions.
    """
    order = [_as_col(c) for c in order_by]
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order)
    placed = written_once(ranged.sortWithinPartitions(*order)
                          .withColumn("_place", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_place", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition.
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    rows = (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(position_col, F.col("_start") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1))
            .drop("_part", "_place", "_start"))
    return Positioned(rows, placed.count())


def slice_rows(df: DataFrame, order_by: list, offset: int, count: int, partitions: int | None = None,
               position_col: str = "position") -> DataFrame:
    """Rows with ``offset <= position < offset + count`` in the order ``order_by``."""
    if offset < 0 or count < 0:
        raise ValueError("offset and count must not be negative")
    numbered = with_positions(df, order_by, partitions, position_col).rows
    return numbered.where(F.col(position_col).between(offset, offset + count - 1))
