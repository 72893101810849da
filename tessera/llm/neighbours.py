"""Bring each row together with the next one by key, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import small_side, stored

WIDTH = 1024  # keys to a bucket


def _bucket(key: Column) -> Column:
    return F.floor(key / WIDTH).cast("bigint")


def following(keys: DataFrame, levels: int = 2) -> DataFrame:
    """(key, next) for distinct integer keys; next is null for the greatest.

    Keys are compared within buckets of ``WIDTH`` values; the first key of the next bucket in
    use is found in the same way, so only the last level, with one row for many buckets, is
    sorted as a whole.
    """
    if not levels:
        return keys.select("key", F.lead("key").over(Window.orderBy("key")).alias("next"))
    keys = keys.withColumn("bucket", _bucket(F.col("key")))
    heads = keys.groupBy("bucket").agg(F.min("key").alias("head"))
    after = (following(heads.select(F.col("bucket").alias("key")), levels - 1)
             .join(heads.select(F.col("bucket").alias("next"), F.col("head").alias("next_head")), "next")
             .select(F.col("key").alias("bucket"), "next_head"))
    inner = F.lead("key").over(Window.partitionBy("bucket").orderBy("key"))
    return (keys.withColumn("inner", inner).join(after, "bucket", "left")
            .select("key", F.coalesce("inner", "next_head").alias("next")))


def in_order(rows: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """``rows`` with copies that let ``lead`` over the window reach across buckets.

    ``key`` is an integer, unique and never null. The first row of each bucket is added to the
    bucket before it, and the very first row to the last bucket; the copies have ``_guest`` > 0
    and are to be dropped after the use of ``lead``. Rows move once.
    """
    buckets = stored(rows.groupBy(_bucket(F.col(key)).alias("key")).agg(F.min(key).alias("head")), "neighbours")
    after = following(buckets.select("key"), 1)
    least = buckets.agg(F.min("key")).first()[0]
    hosts = (after.where("next is not null").select("next", F.col("key").alias("host"), F.lit(1).alias("guest"))
             .unionByName(after.where("next is null").select(
                 F.lit(least).cast("bigint").alias("next"), F.col("key").alias("host"), F.lit(2).alias("guest"))))
    guests = stored(buckets.join(hosts, F.col("next") == buckets.key)
                    .groupBy("head").agg(F.collect_list(F.struct("host", "guest")).alias("hosts")), "neighbours")
    home = F.struct(_bucket(F.col(key)).alias("host"), F.lit(0).alias("guest"))
    spread = (rows.join(small_side(guests, guests.count()), F.col(key) == F.col("head"), "left")
              .withColumn("_at", F.explode(F.concat(F.array(home), F.coalesce("hosts", F.array()))))
              .withColumn("_bucket", F.col("_at.host")).withColumn("_guest", F.col("_at.guest"))
              .drop("head", "hosts", "_at"))
    return spread, Window.partitionBy("_bucket").orderBy("_guest", key)
