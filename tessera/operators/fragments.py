"""Fragmented rating tables: range, block and round-robin layouts.

A layout is one Parquet dataset partitioned by ``fragment`` and ``batch``::

    <layout>/fragment=<i>/batch=<b>/part-*.parquet    rows of fragment i, batch b
    <layout>/_manifest/                               scheme, n, bounds, label prefix
    <layout>/_rejects/batch=<b>/                      rows a batch could not route

Paths starting with '_' are skipped by Parquet scans. An empty fragment has no
folder, so the manifest records n. Fragment i is addressed by its label
``<prefix><i>``; a filter on ``fragment`` prunes the scan to that folder.

Every write targets its own ``batch`` partitions and replaces only those
(dynamic partition overwrite), so earlier fragments are never rewritten and a
retried batch replaces its own earlier attempt instead of adding to it.
Row counts come from the stored data, so they never go stale.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.bands import band_bounds, band_of, bands_touching, check_fragment_count
from tessera.operators.ordering import with_positions
from tessera.session import join_path, path_exists

ROW_COLUMNS = ["line_id", "userid", "movieid", "rating"]
ROW_SCHEMA = "line_id bigint, userid bigint, movieid bigint, rating double"
LAYOUT_SCHEMA = ROW_SCHEMA + ", fragment int, batch bigint"
RANGE_PREFIX = "rangeratingspart"
ROUND_ROBIN_PREFIX = "roundrobinratingspart"


@dataclass
class Manifest:
    scheme: str
    n: int
    prefix: str
    bounds: list[float] = field(default_factory=list)
    lo: float | None = None
    hi: float | None = None


def write_manifest(spark: SparkSession, path: str, manifest: Manifest) -> None:
    doc = json.dumps(asdict(manifest))
    (spark.createDataFrame([(doc,)], "value string").coalesce(1)
     .write.mode("overwrite").text(join_path(path, "_manifest")))


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    doc = spark.read.text(join_path(path, "_manifest")).first()
    if doc is None:
        raise ValueError(f"no layout manifest under {path}")
    return Manifest(**json.loads(doc.value))


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with their ``fragment`` and ``batch``; empty for an empty layout."""
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path)


def _write_batch(rows: DataFrame, path: str, batch: int) -> None:
    (rows.select(*ROW_COLUMNS, F.col("fragment").cast("int").alias("fragment"),
                 F.lit(batch).cast("bigint").alias("batch"))
     .sortWithinPartitions("fragment", "rating")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fragment", "batch").parquet(path))


def _write_rejects(rows: DataFrame, path: str, batch: int) -> None:
    (rows.select(*ROW_COLUMNS, F.lit(batch).cast("bigint").alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(join_path(path, "_rejects")))


def write_routed(rows: DataFrame, path: str, batch: int, strict: bool = False) -> None:
    """Write rows carrying a ``fragment`` as batch ``batch``; rows whose fragment is
    null go to the layout's ``_rejects`` (or raise with ``strict=True``)."""
    # Both writes read the same routed rows; keep them for the second one (a lost
    # block is recomputed from the plan).
    rows = rows.persist()
    try:
        if strict:
            unrouted = rows.where(F.col("fragment").isNull()).limit(1).count()
            if unrouted:
                raise ValueError("rows outside the layout's domain; pass strict=False to quarantine")
        _write_batch(rows.where(F.col("fragment").isNotNull()), path, batch)
        _write_rejects(rows.where(F.col("fragment").isNull()), path, batch)
    finally:
        rows.unpersist()


def create_layout(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Start an empty layout: only the manifest exists.

    A folder that already holds a layout is refused, so that no rows of an earlier run stay.
    """
    check_fragment_count(manifest.n)
    if path_exists(spark, join_path(path, "_manifest")):
        raise FileExistsError(f"{path} already holds a layout; give a new folder")
    write_manifest(spark, path, manifest)


def stored_rows(spark: SparkSession, path: str, before_batch: int | None = None) -> int:
    """Rows stored in the layout (only batches below ``before_batch`` when given)."""
    df = read_layout(spark, path)
    if before_batch is not None:
        df = df.where(F.col("batch") < before_batch)
    return df.count()


def next_batch(spark: SparkSession, path: str) -> int:
    """One more than the highest batch written so far, 0 for a new layout."""
    data = read_layout(spark, path).select("batch")
    rejects = spark.read.schema(ROW_SCHEMA + ", batch bigint").parquet(
        join_path(path, "_rejects")).select("batch") if path_exists(spark, join_path(path, "_rejects")) \
        else None
    both = data.unionByName(rejects) if rejects is not None else data
    top = both.agg(F.max("batch")).first()[0]
    return 0 if top is None else int(top) + 1


# --- assigning fragments ---------------------------------------------------------

def range_assign(rows: DataFrame, bounds: list[float]) -> DataFrame:
    """Add ``fragment``: the band of ``rating`` (null outside the bounds)."""
    return rows.withColumn("fragment", band_of(F.col("rating"), bounds))


def positioned(rows: DataFrame, order_col: str = "line_id"):
    """Rows numbered 0, 1, 2 ... by ``order_col`` (unique), and their count."""
    return with_positions(rows, [order_col])


def block_assign(numbered: DataFrame, total: int, n: int) -> DataFrame:
    """``fragment = floor(position * n / total)``: n contiguous runs whose sizes differ
    by at most one."""
    check_fragment_count(n)
    return numbered.withColumn(
        "fragment", F.expr(f"cast(position * {int(n)}L div {max(int(total), 1)}L as int)"))


def round_robin_assign(numbered: DataFrame, n: int, start: int = 0) -> DataFrame:
    """``fragment = (start + position) mod n``: rows dealt out in turn."""
    check_fragment_count(n)
    return numbered.withColumn(
        "fragment", F.pmod(F.lit(start) + F.col("position"), F.lit(n)).cast("int"))


# --- whole-table splits ----------------------------------------------------------

def write_range_layout(spark: SparkSession, rows: DataFrame, path: str, n: int = 5,
                       lo: float = 0.0, hi: float = 5.0, prefix: str = RANGE_PREFIX) -> Manifest:
    """Split ``rows`` into n equal-width rating bands over [lo, hi] and store them."""
    bounds = band_bounds(n, lo, hi)
    manifest = Manifest("range", n, prefix, bounds, lo, hi)
    create_layout(spark, path, manifest)
    write_routed(range_assign(rows, bounds), path, batch=0)
    return manifest


def observed_extent(rows: DataFrame) -> tuple[float | None, float | None, int]:
    """Smallest and largest rating and the row count (one aggregate)."""
    r = rows.agg(F.min("rating"), F.max("rating"), F.count(F.lit(1))).first()
    return r[0], r[1], int(r[2])


def write_positional_layout(spark: SparkSession, numbered: DataFrame, total: int, path: str,
                            scheme: str, n: int = 5,
                            prefix: str = ROUND_ROBIN_PREFIX) -> Manifest:
    """Store numbered rows as ``block`` or ``roundrobin`` fragments."""
    if scheme == "block":
        assigned = block_assign(numbered, total, n)
    elif scheme == "roundrobin":
        assigned = round_robin_assign(numbered, n)
    else:
        raise ValueError(f"unknown positional scheme {scheme!r}")
    manifest = Manifest(scheme, n, prefix)
    create_layout(spark, path, manifest)
    write_routed(assigned, path, batch=0)
    return manifest


# --- appends -----------------------------------------------------------------------

def range_append(spark: SparkSession, path: str, rows: DataFrame,
                 batch: int | None = None) -> int:
    """Append a batch to a range layout, routing each row by the stored bounds; rows
    outside the domain go to the layout's quarantine. Returns the batch id used."""
    manifest = read_manifest(spark, path)
    if manifest.scheme != "range":
        raise ValueError(f"{path} is a {manifest.scheme} layout")
    batch = next_batch(spark, path) if batch is None else batch
    write_routed(range_assign(rows.select(*ROW_COLUMNS), manifest.bounds), path, batch)
    return batch


def round_robin_append(spark: SparkSession, path: str, rows: DataFrame,
                       batch: int | None = None, order_col: str = "line_id") -> int:
    """Append a batch to a round-robin layout. Row k of the batch (by ``order_col``)
    goes to fragment ``(stored + k) mod n``, where ``stored`` is counted from the
    layout's earlier batches, so the turn continues across batches."""
    manifest = read_manifest(spark, path)
    if manifest.scheme != "roundrobin":
        raise ValueError(f"{path} is a {manifest.scheme} layout")
    batch = next_batch(spark, path) if batch is None else batch
    stored = stored_rows(spark, path, before_batch=batch)
    numbered = positioned(rows.select(*ROW_COLUMNS), order_col)
    write_routed(round_robin_assign(numbered.rows, manifest.n, start=stored), path, batch)
    return batch


# --- reading a layout --------------------------------------------------------------

def fragment_sizes(spark: SparkSession, path: str, layout_name: str) -> DataFrame:
    """``layout, fragment, rows`` for fragments 0 .. n-1, empty ones included."""
    manifest = read_manifest(spark, path)
    counts = read_layout(spark, path).groupBy("fragment").agg(F.count(F.lit(1)).alias("rows"))
    frags = spark.range(manifest.n).select(F.col("id").cast("int").alias("fragment"))
    return (frags.join(counts, "fragment", "left")
            .select(F.lit(layout_name).alias("layout"), "fragment",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def reconstruct(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows of every fragment, duplicates kept: ``userid, movieid, rating``."""
    return read_layout(spark, path).select("userid", "movieid", "rating")


def labelled(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with their fragment label ``<prefix><fragment>``."""
    manifest = read_manifest(spark, path)
    return read_layout(spark, path).withColumn(
        "label", F.concat(F.lit(manifest.prefix), F.col("fragment").cast("string")))


def fragment_query(spark: SparkSession, range_path: str, other_path: str, lo: float,
                   hi: float, paired: bool = True) -> DataFrame:
    """Rows with ``lo <= rating <= hi``, each reported with both fragments holding it.

    For every range-layout row in the range and every distinct fragment of the
    other layout holding an equal ``(userid, movieid, rating)`` row, two rows come
    out: one with the range label and one with the other label. The range side is
    pruned to the bands that can hold the range; the other side is reduced to
    distinct (values, fragment) before the join.

    With ``paired=False`` each layout answers on its own: every stored row in the
    range is reported once with its own label, with no join between the layouts.
    """
    rmanifest = read_manifest(spark, range_path)
    omanifest = read_manifest(spark, other_path)
    bands = bands_touching(rmanifest.bounds, lo, hi)
    in_range = F.col("rating").between(F.lit(float(lo)), F.lit(float(hi)))
    keys = ["userid", "movieid", "rating"]
    ranged = (read_layout(spark, range_path)
              .where(F.col("fragment").isin(bands) & in_range)
              .select(*keys, F.col("fragment").alias("_rf")))
    if not paired:
        own = read_layout(spark, other_path).where(in_range).select(
            F.concat(F.lit(omanifest.prefix), F.col("fragment").cast("string")).alias("label"),
            *keys)
        return ranged.select(
            F.concat(F.lit(rmanifest.prefix), F.col("_rf").cast("string")).alias("label"),
            *keys).unionByName(own)
    other = (read_layout(spark, other_path).where(in_range)
             .select(*keys, F.col("fragment").alias("_of")).distinct())
    pairs = ranged.join(other, keys)
    labels = F.array(
        F.concat(F.lit(rmanifest.prefix), F.col("_rf").cast("string")),
        F.concat(F.lit(omanifest.prefix), F.col("_of").cast("string")))
    return pairs.select(F.explode(labels).alias("label"), *keys)


def audit(spark: SparkSession, path: str, layout_name: str, expected: DataFrame) -> DataFrame:
    """One row ``layout, fragments, rows, missing, extra, misrouted`` comparing a stored
    layout with the rows it should hold (``expected`` carries the rule's fragment).

    missing and extra compare the two as multisets of (line_id, userid, movieid,
    rating); misrouted counts stored rows whose fragment differs from the rule's.
    """
    manifest = read_manifest(spark, path)
    stored = read_layout(spark, path).select(*ROW_COLUMNS, "fragment")
    exp = expected.select(*ROW_COLUMNS, "fragment")
    tagged = (exp.select(*ROW_COLUMNS, F.lit(1).alias("_k"), F.lit(0).alias("_s"))
              .unionByName(stored.select(*ROW_COLUMNS, F.lit(0).alias("_k"), F.lit(1).alias("_s"))))
    per_row = tagged.groupBy(*ROW_COLUMNS).agg(F.sum("_k").alias("_k"), F.sum("_s").alias("_s"))
    balance = per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_k") - F.col("_s"), F.lit(0))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_s") - F.col("_k"), F.lit(0))), F.lit(0)).alias("extra"),
        F.coalesce(F.sum("_s"), F.lit(0)).alias("rows"))
    if manifest.scheme == "range":
        rule = band_of(F.col("rating"), manifest.bounds)
        wrong = stored.where(~F.col("fragment").eqNullSafe(rule))
    else:
        rule_side = exp.select("line_id", F.col("fragment").alias("_rule"))
        wrong = (stored.join(rule_side, "line_id")
                 .where(~F.col("fragment").eqNullSafe(F.col("_rule"))))
    misrouted = wrong.agg(F.count(F.lit(1)).alias("misrouted"))
    return balance.select(
        F.lit(layout_name).alias("layout"), F.lit(manifest.n).cast("int").alias("fragments"),
        F.col("rows").cast("bigint").alias("rows"), F.col("missing").cast("bigint").alias("missing"),
        F.col("extra").cast("bigint").alias("extra"),
        misrouted.select(F.col("misrouted").cast("bigint")).scalar().alias("misrouted"))
