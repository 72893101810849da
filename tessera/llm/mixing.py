"""Mix sources to target weights by dependent rounding of copy numbers.

A source that should contribute ``target`` words and holds ``source_size`` words
repeats each of its documents ``x = target / source_size`` times on average. Every
document gets ``floor(x)`` copies; the fractional copy that remains is settled by
pivotal rounding: two undecided documents exchange probability mass, in a random
direction, until one of them is at 0 or 1. Mass is measured in words, so each exchange
keeps the expected words of the source exactly, and only the last document of a source
is rounded on its own.

The exchanges run as a reduction tree. Documents are dealt into blocks of about
``FAN_IN``; each block leaves one undecided document, and the undecided ones of
neighbouring blocks meet on the next level. A source of any size is thus worked on by
many tasks, and no block grows with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import small_side, stored
from tessera.llm.words import word_count

FAN_IN = 32
ITEM = "struct<draw:double,doc_id:{id},size:bigint,rows:bigint,p:double>"
STATE = "struct<open:" + ITEM + ",done:array<struct<doc_id:{id},size:bigint,rows:bigint,up:int>>>"


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of
    all sizes. No target exceeds ``max_repeats`` times its source's size; the excess is
    shared again by weight. The share per unit of weight is the largest of the shares
    that result when the k sources with the least room per weight are full, for every k.
    The table has one row per source, which is what a mix is configured by.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    room = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (rank % len(weights) + 1).cast("int")))
            .withColumn("room", room)
            .withColumn("share", (F.sum("source_size").over(everything) - full) / open_weight)
            .withColumn("share", F.max("share").over(everything))
            .withColumn("target", F.least("room", F.col("share") * F.col("weight")))
            .drop("weight", "room", "share"))


def _uniform(*parts) -> Column:
    """A number in [0, 1) that depends on the parts alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _meet(state: Column, new: Column, id_type: str) -> Column:
    """Let the block's undecided document exchange mass with the next one."""
    old = state["open"]
    a, b = old["size"] * old["rows"], new["size"] * new["rows"]
    p, q = old["p"], new["p"]
    raise_old = F.least(a * (1 - p), b * q)
    lower_old = F.least(a * p, b * (1 - q))
    rises = new["draw"] * (raise_old + lower_old) < lower_old
    old_ends = F.when(rises, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
    moved = F.when(rises, raise_old).otherwise(-lower_old)
    survivor = F.when(old_ends, new.withField("p", F.greatest(q - moved / b, F.lit(0.0)))).otherwise(
        old.withField("p", F.greatest(p + moved / a, F.lit(0.0))))
    settled = F.when(old_ends, _settle(old, rises)).otherwise(_settle(new, ~rises))
    return F.struct(survivor.alias("open"),
                    F.concat(state["done"], F.array(settled)).alias("done")).cast(STATE.format(id=id_type))


def _settle(item: Column, up: Column) -> Column:
    return F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"),
                    item["rows"].alias("rows"), up.cast("int").alias("up"))


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), max_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """Copies per document so that each source's words come near its target.

    Returns doc_id, source, size, source_size, target, copies, taken (copies * size), one
    row per input row. Other columns are ignored. Rows that agree in doc_id, source and
    size share one decision. Texts without words weigh nothing and are rounded alone; a
    source without any words keeps each of its documents once. An empty table gives none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    units = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                        F.count(F.lit(1)).alias("units"))
    sources = stored(source_targets(sizes, weights, max_repeats), "mix-sources")
    largest = sources.agg(F.count(F.lit(1)).alias("n"), F.max("units").alias("units")).first()
    blocks = math.ceil((largest.units or 0) / FAN_IN)

    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    side = small_side(sources.withColumnRenamed("source", "of"), largest.n)
    dealt = (units.join(side, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("base", F.floor(repeats + 1e-9))
             .withColumn("p", F.greatest(repeats - F.col("base"), F.lit(0.0))))
    open_ = (F.col("p") > 1e-9) & (F.col("size") > 0)
    whole = dealt.where(~open_).select(
        "source", "doc_id", "size", "rows",
        (_uniform("doc_id", "source", F.lit(seed)) < F.col("p")).cast("int").alias("up"))
    level = dealt.where(open_).select(
        "source", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)),
                         F.ceil(F.col("units") / FAN_IN)).alias("block"),
        "doc_id", "size", "rows", "p")
    decided = [whole]
    depth = 0
    while blocks:
        depth += 1
        item = F.struct(_uniform("doc_id", "source", "size", F.lit(seed + depth)).alias("draw"),
                        "doc_id", "size", "rows", "p").cast(ITEM.format(id=id_type))
        folded = stored(
            level.groupBy("source", "block").agg(F.sort_array(F.collect_list(item)).alias("items"))
            .select("source", "block", F.aggregate(
                F.expr("slice(items, 2, size(items))"),
                F.struct(F.col("items")[0].alias("open"), F.array().alias("done")).cast(STATE.format(id=id_type)),
                lambda state, new: _meet(state, new, id_type)).alias("s")), "mix-level")
        decided.append(folded.select("source", F.inline("s.done")))
        left = folded.select("source", F.floor(F.col("block") / FAN_IN).alias("block"), "s.open.*").drop("draw")
        if blocks == 1:
            decided.append(left.select("source", "doc_id", "size", "rows",
                                       (F.col("p") >= 0.5).cast("int").alias("up")))
            break
        level, blocks = left, math.ceil(blocks / FAN_IN)
    ups = decided[0]
    for part in decided[1:]:
        ups = ups.unionByName(part)
    return (ups.join(side, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.floor(repeats + 1e-9) + F.col("up"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "rows")
            .withColumn("row", F.explode(F.expr("sequence(1L, rows)"))).drop("row", "rows"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, all columns kept."""
    plan = (mix_sources(docs, **options)
            .groupBy("doc_id", "source", "size").agg(F.first("copies").alias("copies")))
    plan = plan.select(F.struct("doc_id", "source", "size").alias("_mix_key"), F.col("copies").alias("_mix_copies"))
    keyed = docs.withColumn("_mix_key", F.struct("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (keyed.join(plan, "_mix_key").where("_mix_copies > 0")
            .withColumn("_mix_copies", F.explode(F.expr("sequence(1L, _mix_copies)")))
            .select(*docs.columns))
