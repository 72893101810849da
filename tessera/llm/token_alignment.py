"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so their ends are two sorted lists. The path that
merges them is cut by evenly spaced diagonals: a binary search on each finds where the path
crosses it, which gives pieces of equal work that need nothing of each other. All pieces
advance together, one step of the merge at a time, and emit the token pairs whose bytes
overlap; where two ends meet a group closes, and counting these over the pieces in order
stitches groups that a diagonal cut.

Counts of linked id pairs cover the whole corpus. Pairs with a fixed share of all links are
few and go to every task; the others are joined, and none of them is frequent.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, LongType, StringType, StructField,
                               StructType)

from tessera.llm import bpe
from tessera.llm.store import stored

STEPS = 128  # of the merge in one piece
BATCH_CHARS = 4_000_000
FREQUENT = 2_000_000  # at most this many pairs can have 1 / FREQUENT of all links
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Links:
    """Overlapping tokens as positions in both sequences, and which ends are shared."""

    a: np.ndarray
    b: np.ndarray
    a_closes: np.ndarray
    b_closes: np.ndarray


def crossings(a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of A come before each diagonal of the merge; of equal ends A's is first."""
    low, high = np.maximum(diagonals - len(b_ends), 0), np.minimum(diagonals, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        after = a_ends[np.minimum(middle, len(a_ends) - 1)] > b_ends[np.clip(diagonals - middle - 1, 0, len(b_ends) - 1)]
        high = np.where(open_ & after, middle, high)
        low = np.where(open_ & ~after, middle + 1, low)
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS) -> Links:
    """All pairs of tokens that share bytes, in order. Both lists rise and end alike."""
    total = len(a_ends) + len(b_ends)
    starts = np.arange(0, total, steps)
    a = crossings(a_ends, b_ends, starts)
    b = starts - a
    # The last piece may run past the end; its surplus steps are cut off below.
    a_ends, b_ends = (np.append(ends, np.full(steps + 1, np.iinfo(np.int64).max)) for ends in (a_ends, b_ends))
    at_a, at_b = (np.empty((len(starts), steps), np.int32) for _ in range(2))
    takes_a, shared = (np.empty((len(starts), steps), bool) for _ in range(2))
    for step in range(steps):
        end_a, end_b = a_ends[a], b_ends[b]
        at_a[:, step], at_b[:, step] = a, b
        first = np.less_equal(end_a, end_b, out=takes_a[:, step])
        np.equal(end_a, end_b, out=shared[:, step])
        a, b = a + first, b + ~first
    at_a, at_b, takes_a, shared = (m.reshape(-1)[:total] for m in (at_a, at_b, takes_a, shared))
    # After a shared end of A, B's token has no bytes left: that step links nothing.
    linked = np.append(True, ~shared[:-1])
    a_closes = shared[takes_a]
    b_closes = ~linked[~takes_a]
    return Links(at_a[linked], at_b[linked], a_closes, b_closes)


class Vocabularies:
    """The two tokenizers and the bytes of their tokens."""

    def __init__(self, merges: list, vocabulary: dict[str, int], pieces: bytes):
        symbols = bpe.byte_symbols()
        raw = {t: "".join(map(symbols.get, t)).encode("latin-1") for t in vocabulary if all(c in symbols for c in t)}
        ranked = [t for t in raw if len(raw[t]) == 1] + [u + v for u, v in (m if isinstance(m, list) else m.split(" ") for m in merges)]
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, special_tokens={}, mergeable_ranks={raw[t]: n for n, t in enumerate(ranked)})
        self.a_ids = np.array([vocabulary[t] for t in ranked])
        self.a_bytes = [raw[t] for t in ranked]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in zip(ids, map(self.b.id_to_piece, ids))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        names = [str(i) for i in range(int(max(self.a_ids.max(), len(ids))) + 1)]
        self.names = [n + mark for mark in ",|;" for n in names]
        self.marks = np.array([0, len(names), 2 * len(names)])

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ranks of A's tokens and ids of B's, or none if either loses a byte of the text."""
        if not text:
            return [], []
        whole = f" {text}"
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        whole = whole.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return [], []
        return a, b

    def groups(self, a: np.ndarray, b: np.ndarray, links: Links) -> list[str]:
        """Ids in order of their groups, each followed by its mark: A's close with |, B's with ;."""
        earlier_b = np.append(0, np.flatnonzero(links.b_closes) + 1)
        earlier_a = np.flatnonzero(links.a_closes) + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + earlier_b[np.cumsum(links.a_closes) - links.a_closes]] = a + self.marks[links.a_closes.astype(int)]
        order[np.arange(len(b)) + earlier_a[np.cumsum(links.b_closes) - links.b_closes]] = b + self.marks[2 * links.b_closes]
        return list(map(self.names.__getitem__, order.tolist()))


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _slices(batches: Iterator[pa.RecordBatch], texts: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of the batches with a bounded number of characters, or a single text."""
    for batch in batches:
        held, start, size = [], 0, 0
        for at, text in enumerate(batch.column(texts)):
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > BATCH_CHARS or at + 1 == batch.num_rows:
                yield batch.slice(start, at + 1 - start), held
                held, start, size = [], at + 1, 0


def _per_row(keys: np.ndarray, rows: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of each row with their counts, and where each row's begin."""
    order = np.lexsort((keys, rows)) if len(keys) else np.array([], np.int64)
    keys, rows = keys[order], rows[order]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))) if len(keys) else order
    return keys[new], np.diff(np.append(new, len(keys))), np.searchsorted(rows[new], np.arange(number + 1))


def align(docs: DataFrame, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """Both tokenizations of every text, aligned, and one summary row for each batch of texts.

    Columns: doc_id; summary; n_a, n_b, n_groups, n_links; groups_sha256; and the linked id
    pairs with their counts as 64-bit and 32-bit numbers. A pair is a's id * 2**32 + b's id.
    """
    byte_file, piece_file = vocabularies or default_vocabularies()
    merges, vocabulary, added = bpe.read_vocabulary(byte_file)
    with open(piece_file, "rb") as file:
        pieces = file.read()
    parts = docs.sparkSession.sparkContext.broadcast((merges, {t: i for t, i in vocabulary.items() if t not in added}, pieces))
    schema = StructType([docs.schema["doc_id"], StructField("summary", BooleanType()), *[StructField(n, LongType()) for n in COUNTS],
                         StructField("groups_sha256", StringType()), StructField("pairs", BinaryType()),
                         StructField("counts", BinaryType())])

    def run(batches):
        both = Vocabularies(*parts.value)
        for batch, texts in _slices(batches, 1):
            tokens = [both.tokens(t) for t in texts]
            n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
            a, b = (np.fromiter((i for t in tokens for i in t[side]), np.int64, n) for side, n in ((0, n_a.sum()), (1, n_b.sum())))
            del tokens
            row_a = np.repeat(np.arange(len(texts)), n_a)
            links = overlaps(np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])) if len(a) else None
            a = both.a_ids[a] if len(a) else a
            digests, pairs, rows, n_groups = [""] * len(texts), a, row_a, np.zeros(len(texts), np.int64)
            if links:
                names, at = both.groups(a, b, links), 0
                for row, size in enumerate(n_a + n_b):
                    if size:
                        digests[row] = hashlib.sha256("".join(names[at:at + size])[:-1].encode()).hexdigest()
                    at += size
                pairs, rows = a[links.a] << 32 | b[links.b], row_a[links.a]
                n_groups = np.bincount(row_a[links.a_closes], minlength=len(texts))
            found, counts, starts = _per_row(pairs, rows, len(texts))
            n_links = np.bincount(rows, minlength=len(texts))
            total, number = np.unique(pairs, return_counts=True)
            cut = list(zip(starts, starts[1:]))
            counts = counts.astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column(0), pa.nulls(1, batch.column(0).type)]),
                pa.array([False] * len(texts) + [True]),
                *[pa.array(np.append(n, 0), pa.int64()) for n in (n_a, n_b, n_groups, n_links)],
                pa.array([*digests, ""]),
                pa.array([*[found[i:j].tobytes() for i, j in cut], total.tobytes()], pa.binary()),
                pa.array([*[counts[i:j].tobytes() for i, j in cut], number.astype(np.int32).tobytes()], pa.binary())],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair and n, its links in the whole corpus, from the summaries of the batches."""
    def run(batches):
        for batch in batches:
            for pairs, counts in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(pairs.as_py(), np.int64)),
                                                  pa.array(np.frombuffer(counts.as_py(), np.int32).astype(np.int64))],
                                                 names=["pair", "n"])
    return (aligned.where("summary").select("pairs", "counts").mapInArrow(run, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def _collected(df: DataFrame) -> list[np.ndarray]:
    """Columns of a table of proven size, each as an array."""
    table = df.toArrow()
    return [c.to_numpy() for c in table.columns]


def align_tokens(docs: DataFrame, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece vocabulary (B) cover every whole text.

    A encodes a space and the text, B the text, before which it puts a space itself. Columns:
    doc_id; n_a and n_b, the tokens; n_groups, the stretches between ends that both share;
    n_links, the pairs of tokens that share bytes; n_best, the links whose id pair has the most
    links in the corpus that its B id has with any A id; count_sum, the corpus-wide counts of
    all links added up; groups_sha256, the hash of the ids by group.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an
    empty text. Repeated rows stay and count each time; other columns are ignored.
    """
    aligned = stored(align(docs, vocabularies).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned), "pair-counts")
    links = counts.agg(F.sum("n")).first()[0] or 0
    frequent, number = _collected(counts.where(F.col("n") * FREQUENT >= links).orderBy("pair"))
    # One row for each id of the vocabulary at most.
    ids, most = _collected(counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n")).orderBy("b"))
    best = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    best[ids] = most
    known = docs.sparkSession.sparkContext.broadcast((frequent, number, best))
    kept = [f for f in aligned.schema if f.name not in ("summary", "pairs", "counts")]
    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType()),
                         StructField("rare", ArrayType(StructType([StructField("pair", LongType()), StructField("times", LongType())])))])

    def run(batches):
        frequent, number, best = known.value
        for batch in batches:
            n_best, count_sum, rare = [], [], []
            for pairs, times in zip(batch.column("pairs"), batch.column("counts")):
                pairs, times = np.frombuffer(pairs.as_py(), np.int64), np.frombuffer(times.as_py(), np.int32).astype(np.int64)
                at = np.searchsorted(frequent, pairs)
                at[at == len(frequent)] = 0
                here = frequent[at] == pairs if len(frequent) else np.zeros(len(pairs), bool)
                n = number[at[here]]
                count_sum.append(int((n * times[here]).sum()))
                n_best.append(int(times[here][n == best[pairs[here] & 0xFFFFFFFF]].sum()))
                rare.append([{"pair": p, "times": t} for p, t in zip(pairs[~here].tolist(), times[~here].tolist())])
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                                              pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))],
                                             names=schema.names)

    part = stored(aligned.where("not summary").mapInArrow(run, schema), "links")
    top = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("most"))
    others = counts.where(F.col("n") * FREQUENT < links).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).join(top, "b")
    rare = (part.select("row", F.inline("rare")).join(others, "pair").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("times")).alias("more"),
                 F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best")))
    return part.join(rare, "row", "left").select(
        "doc_id", *COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
