"""Near-duplicate groups of documents by SimHash and covering hash tables.

A fingerprint has 64 bits; bit i is 1 if more than half of the hashes of the text's word
shingles have it set. Two documents are linked if their fingerprints differ in at most
``max_bits`` bits.

Candidates come from covering tables. With r = ``max_bits``, every bit position gets a
non-zero vector of r + 1 bits and every non-zero vector v of that length gives a table,
whose mask keeps the positions with an odd product with v. Any r positions span at most
r dimensions, so some v is orthogonal to all of them: its mask hides every difference,
and the pair meets in that table for certain.

Within a table's bucket, pairs are not listed. Two fingerprints differ in at most 2k bits
exactly if some value lies within k bits of both, so every fingerprint of a bucket is
filed under the values within k hidden bits of it, and whoever shares a value is linked to
the least one there. A template with any number of variants stays linear work.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.components import component_roots
from tessera.llm.store import stored

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of one text; 0 without words.

    bytes.lower and bytes.split treat exactly A-Z and the six ASCII white-space bytes.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(shingle, len(tokens))
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())),
                         np.uint64, len(tokens) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += part.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_hash (of the raw text) and fingerprint (bigint) of every row."""
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         StructField("text_hash", LongType()), StructField("fingerprint", LongType())])

    def run(batches):
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text"), "text").mapInArrow(run, schema)


def covering_masks(max_bits: int) -> list[int]:
    """Masks of kept bits; some mask hides any ``max_bits`` positions."""
    vectors = range(1, 1 << (max_bits + 1))
    return [sum(1 << i for i in range(BITS) if ((1 + i % len(vectors)) & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _within(hidden: int, changes: int) -> Column:
    """All patterns of at most ``changes`` bits among the ``hidden`` ones."""
    places = [i for i in range(BITS) if hidden >> i & 1]
    return F.array(*[F.lit(_signed(sum(1 << i for i in chosen))) for k in range(changes + 1)
                     for chosen in itertools.combinations(places, k)])


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (hi, lo) that connect distinct ``fingerprint`` values at most ``max_bits`` apart.

    Not every close pair has an edge of its own, but every one is connected, and every edge
    joins a close pair.
    """
    if max_bits % 2 or not 0 < max_bits < 8:
        raise ValueError("max_bits must be 2, 4 or 6")
    masks = covering_masks(max_bits)
    tables = F.array(*[F.struct(F.lit(n).alias("table"), F.lit(_signed(m)).alias("mask"))
                       for n, m in enumerate(masks)])
    filed = (prints.select("fingerprint", F.inline(tables))
             .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    shared = filed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = filed.join(shared, ["table", "bucket"], "left_semi")
    full = (1 << BITS) - 1
    patterns = F.element_at(F.array(*[_within(full ^ m, max_bits // 2) for m in masks]), F.col("table") + 1)
    near = (met.withColumn("change", F.explode(patterns))
            .groupBy("table", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("middle"))
            .agg(F.collect_set("fingerprint").alias("around"))  # bounded by the number of patterns
            .where(F.size("around") > 1))
    return (near.select(F.array_min("around").alias("lo"), F.explode("around").alias("hi"))
            .where("hi > lo").distinct())


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """All rows with their fingerprints, and the first row of each fingerprint's group.

    Rows are ordered by doc_id, nulls last, then by text hash.
    """
    prints = stored(with_fingerprints(docs, shingle), "simhash")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "simhash-distinct")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    return prints, rooted.join(rooted.groupBy("root").agg(F.min("first").alias("head")), "root")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id (least linked doc_id) of every row.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts
    shorter than a shingle count as one shingle. Repeated rows stay repeated. component_id
    is null only where every linked doc_id is. Other columns are ignored. An empty table
    gives none.
    """
    prints, groups = _grouped(docs, shingle, max_bits)
    return (prints.join(groups.select("fingerprint", "head"), "fingerprint")
            .select("doc_id", "fingerprint", F.col("head.doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each group, the one with the least doc_id, with all its columns.

    A row without doc_id stays only if no row of its group has one; of exact repeats of the
    row that stays, one is kept.
    """
    _, groups = _grouped(docs, shingle, max_bits)
    heads = groups.select(F.struct("head.doc_id", "head.text_hash").alias("_near_key")).distinct()
    return (docs.withColumn("_near_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
            .join(heads, "_near_key", "left_semi").dropDuplicates(["_near_key"]).drop("_near_key"))
