"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (hi, lo), hi > lo."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("m")).select(
        "hi", F.least("hi", "m").alias("m"))
    large = (both.where("lo > hi").join(least, "hi")
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    # vertices whose every neighbour is smaller keep their link to the least one
    large = large.unionByName(least.where("m < hi").select("hi", F.col("m").alias("lo"))).distinct()
    centre = large.groupBy("hi").agg(F.min("lo").alias("m"))
    return (large.join(centre, "hi")
            .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                    F.col("m").alias("lo"))
            .where("hi > lo").distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (hi, lo), hi > lo.

    The root is the least node of the component. Edges are regrouped around ever smaller
    centres until nothing changes, which takes a number of steps that grows with the
    logarithm of the component size; each step is written out, so none is computed twice.
    """
    def state(df):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    edges = stored(edges.distinct(), "components")
    before = state(edges)
    while before[0]:
        edges = stored(_stars(edges), "components")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("root"))).distinct()
