"""Rating-feed jobs: loading, positions, layouts, appends, queries and audits.

The feed is ``rating_lines (line_id, line)``. Loaded rows are those that parse;
kept rows are loaded rows with a rating in [0, 5], numbered 0, 1, 2 ... by line_id.
Layouts are written under ``out_dir`` (or a new folder inside the session's
checkpoint folder), one sub-folder per layout named by its label prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.bands import band_bounds, band_of
from tessera.operators import fragments as fr
from tessera.operators.ordering import slice_rows
from tessera.session import join_path, new_run_dir
from tessera.sources import rating_feed as feed
from tessera.sources.sinks import write_lines
from tessera.sources.tables import read_table

N_FRAGMENTS = 5
RANGE_QUERY = (1.5, 3.5)
POINT_QUERY = 4.5
SLICE = (100, 50)
APPEND_BATCHES = 3


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines", spread=True)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or new_run_dir(spark, label)


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.kept_ratings(_lines(spark, data_dir))


def numbered_kept_rows(kept: DataFrame):
    """Number kept rows by line_id once; the layouts read the same numbering."""
    numbered = fr.positioned(kept)
    return numbered.rows.select(*fr.ROW_COLUMNS, "position"), numbered.total


def write_rating_layouts(spark: SparkSession, data_dir: str, out: str,
                         schemes=("range", "block", "roundrobin"),
                         n: int = N_FRAGMENTS) -> dict[str, str]:
    """Write the requested layouts of the kept rows; returns scheme -> layout path.

    The range layout lives under ``rangeratingspart``; the block and round-robin
    layouts use the ``roundrobinratingspart`` prefix (under their own folders when
    both are written).
    """
    kept = kept_rows(spark, data_dir)
    positional = [s for s in schemes if s in ("block", "roundrobin")]
    numbered = total = None
    if positional:
        numbered, total = numbered_kept_rows(kept)
        # The written positions hold every kept row; later layouts read them instead
        # of parsing the feed again.
        kept = numbered.select(*fr.ROW_COLUMNS)
    paths = {}
    if "range" in schemes:
        paths["range"] = join_path(out, fr.RANGE_PREFIX)
        fr.write_range_layout(spark, kept, paths["range"], n)
    for scheme in positional:
        folder = fr.ROUND_ROBIN_PREFIX if len(positional) == 1 else \
            f"{fr.ROUND_ROBIN_PREFIX}-{scheme}"
        paths[scheme] = join_path(out, folder)
        fr.write_positional_layout(spark, numbered, total, paths[scheme], scheme, n)
    return paths


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return fr.read_layout(spark, path).select(*fr.ROW_COLUMNS, "fragment")


# --- loading ------------------------------------------------------------------------

def load_rating_feed(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write lines that do not parse (line_id and text) to ``quarantine_path`` and
    return the loaded rows ``line_id, userid, movieid, rating``."""
    feed.rating_line_rejects(lines).write.mode("overwrite").parquet(quarantine_path)
    return feed.load_rating_lines(lines)


def load_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every line that parses; the others are quarantined."""
    out = _out(spark, out_dir, "rating-load")
    return load_rating_feed(spark, _lines(spark, data_dir), join_path(out, "_quarantine"))


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, text as stored."""
    return feed.rating_line_rejects(_lines(spark, data_dir))


def rating_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest loaded rating and the number of loaded rows."""
    return feed.load_rating_lines(_lines(spark, data_dir)).agg(
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
        F.count(F.lit(1)).alias("n"))


def rating_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-order position of every kept row."""
    return fr.positioned(kept_rows(spark, data_dir)).rows.select("line_id", "position")


def rating_slice(spark: SparkSession, data_dir: str, offset: int = SLICE[0],
                 count: int = SLICE[1]) -> DataFrame:
    """Kept rows with offset <= position < offset + count."""
    rows = slice_rows(kept_rows(spark, data_dir), ["line_id"], offset, count)
    return rows.select("line_id", "position", "userid", "movieid", "rating")


# --- layouts --------------------------------------------------------------------------

def range_fragments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept rows split into five rating bands over [0, 5], written and read back."""
    paths = write_rating_layouts(spark, data_dir, _out(spark, out_dir, "range"), ("range",))
    return _stored(spark, paths["range"])


def block_fragments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept rows split into five contiguous runs of feed order."""
    paths = write_rating_layouts(spark, data_dir, _out(spark, out_dir, "block"), ("block",))
    return _stored(spark, paths["block"])


def round_robin_fragments(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Kept rows dealt out to five fragments in turn."""
    paths = write_rating_layouts(spark, data_dir, _out(spark, out_dir, "roundrobin"),
                                 ("roundrobin",))
    return _stored(spark, paths["roundrobin"])


def range_fragments_observed(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None, n: int = N_FRAGMENTS) -> DataFrame:
    """All loaded rows split into five bands over the observed rating range."""
    out = _out(spark, out_dir, "range-observed")
    loaded = feed.load_rating_lines(_lines(spark, data_dir))
    lo, hi, _rows = fr.observed_extent(loaded)
    lo = 0.0 if lo is None else lo
    hi = lo if hi is None else hi
    path = join_path(out, fr.RANGE_PREFIX)
    fr.write_range_layout(spark, loaded, path, n, lo, hi)
    return _stored(spark, path)


def fragment_sizes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts of every fragment of the three layouts, empty fragments included."""
    paths = write_rating_layouts(spark, data_dir, _out(spark, out_dir, "sizes"))
    parts = [fr.fragment_sizes(spark, paths[s], s) for s in ("range", "block", "roundrobin")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reconstruct_fragments(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The rating rows rebuilt from the round-robin fragments alone."""
    paths = write_rating_layouts(spark, data_dir, _out(spark, out_dir, "rebuild"),
                                 ("roundrobin",))
    return fr.reconstruct(spark, paths["roundrobin"])


def audit_fragments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completeness, disjointness and routing of the three stored layouts.

    They are held against the feed, parsed and numbered anew, not against what was written.
    """
    out = _out(spark, out_dir, "audit")
    paths = write_rating_layouts(spark, data_dir, out)
    feed_rows = fr.positioned(kept_rows(spark, data_dir))
    numbered, total = feed_rows.rows, feed_rows.total
    bounds = fr.read_manifest(spark, paths["range"]).bounds
    expected = {
        "range": numbered.withColumn("fragment", band_of(F.col("rating"), bounds)),
        "block": fr.block_assign(numbered, total, N_FRAGMENTS),
        "roundrobin": fr.round_robin_assign(numbered, N_FRAGMENTS),
    }
    parts = [fr.audit(spark, paths[s], s, expected[s]) for s in ("range", "block", "roundrobin")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- appends --------------------------------------------------------------------------

def _batches(rows: DataFrame, batches: int) -> list[DataFrame]:
    """Split rows into consecutive line_id ranges (cut points taken once)."""
    if batches <= 1:
        return [rows]
    cuts = sorted(set(rows.approxQuantile("line_id", [i / batches for i in range(1, batches)],
                                          0.01)))
    edges = [None] + cuts + [None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("line_id") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("line_id") <= F.lit(hi))
        out.append(rows.where(cond))
    return out


def range_append(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 batches: int = APPEND_BATCHES) -> DataFrame:
    """Append the loaded rows in line_id batches to an empty five-band layout."""
    out = _out(spark, out_dir, "range-append")
    path = join_path(out, fr.RANGE_PREFIX)
    fr.create_layout(spark, path, fr.Manifest("range", N_FRAGMENTS, fr.RANGE_PREFIX,
                                              band_bounds(N_FRAGMENTS), 0.0, 5.0))
    for batch in _batches(feed.load_rating_lines(_lines(spark, data_dir)), batches):
        fr.range_append(spark, path, batch)
    return fr.read_layout(spark, path).select("line_id", "fragment")


def round_robin_append(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       batches: int = APPEND_BATCHES) -> DataFrame:
    """Append the kept rows in line_id batches to an empty five-fragment round robin."""
    out = _out(spark, out_dir, "rr-append")
    path = join_path(out, fr.ROUND_ROBIN_PREFIX)
    fr.create_layout(spark, path, fr.Manifest("roundrobin", N_FRAGMENTS, fr.ROUND_ROBIN_PREFIX))
    for batch in _batches(kept_rows(spark, data_dir), batches):
        fr.round_robin_append(spark, path, batch)
    return fr.read_layout(spark, path).select("line_id", "fragment")


# --- queries over fragments -------------------------------------------------------------

def _range_and_block(spark, data_dir, out):
    return write_rating_layouts(spark, data_dir, out, ("range", "block"))


def fragment_range_query(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         lo: float = RANGE_QUERY[0], hi: float = RANGE_QUERY[1]) -> DataFrame:
    """Rows with a rating in [1.5, 3.5] with the range and block fragments holding them."""
    paths = _range_and_block(spark, data_dir, _out(spark, out_dir, "range-query"))
    return fr.fragment_query(spark, paths["range"], paths["block"], lo, hi)


def fragment_point_query(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         value: float = POINT_QUERY) -> DataFrame:
    """Rows with rating 4.5 with the range and block fragments holding them."""
    paths = _range_and_block(spark, data_dir, _out(spark, out_dir, "point-query"))
    return fr.fragment_query(spark, paths["range"], paths["block"], value, value)


def fragment_queries_run(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Fragment the feed by band and by block, answer the range and point queries from
    the fragments alone, and write ``RangeQueryOut.txt`` and ``PointQueryOut.txt``
    (lines ``label,userid,movieid,rating``)."""
    out = _out(spark, out_dir, "fragment-queries")
    paths = _range_and_block(spark, data_dir, out)
    answers = {
        "range": fr.fragment_query(spark, paths["range"], paths["block"], *RANGE_QUERY),
        "point": fr.fragment_query(spark, paths["range"], paths["block"], POINT_QUERY, POINT_QUERY),
    }
    files = {"range": "RangeQueryOut.txt", "point": "PointQueryOut.txt"}
    results = []
    for name, df in answers.items():
        path = join_path(out, files[name])
        write_lines(df.select("label", "userid", "movieid", "rating"), path)
        written = spark.read.text(path).select(F.split("value", ",").alias("f"))
        results.append(written.select(
            F.lit(name).alias("query"), F.col("f")[0].alias("label"),
            F.col("f")[1].cast("bigint").alias("userid"),
            F.col("f")[2].cast("bigint").alias("movieid"),
            F.col("f")[3].cast("double").alias("rating")))
    return results[0].unionByName(results[1])


def ratings_fragmentation(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Load the feed, quarantine bad and out-of-domain lines, write the range and
    round-robin layouts and return the size of every fragment."""
    out = _out(spark, out_dir, "fragmentation")
    feed.quarantined_lines(_lines(spark, data_dir)).write.mode("overwrite").parquet(
        join_path(out, "_quarantine"))
    paths = write_rating_layouts(spark, data_dir, out, ("range", "roundrobin"))
    return (fr.fragment_sizes(spark, paths["range"], "range")
            .unionByName(fr.fragment_sizes(spark, paths["roundrobin"], "roundrobin")))
