"""Remove passages that occurred before, across all documents.

A byte goes if a string of ``length`` bytes that covers it also starts at an earlier place.
To bring equal strings together without comparing everything with everything, each string
is represented by its anchor, the 16-byte piece with the least hash in it; equal strings
have equal anchors. Neighbouring strings mostly share theirs, so a text has few.

1. Anchors of all texts are hashed out; those met in one place only are dropped.
2. The stretches of text around the others are sent to shards by anchor. Each shard builds
   a suffix array and finds, by common prefixes, the strings that came before.
3. An anchor with very many places is dealt to several shards. The strings that each of them
   saw first are dealt anew, by the string itself, and all but the first of equal ones came before.
4. The places found are joined to the texts, and the covered bytes are cut out.

Later copies of a whole text are recognised by hash and take no part in steps 2 and 3.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.suffix_array import seen_before
from tessera.llm.words import let

PIECE = 16
BATCH_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
PLACES_PER_SHARD = 4096
NO_ID = -(1 << 63)


def anchors(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: first start, number of starts, anchor hash.

    ``ends``: where each of the texts laid end to end ends; no string crosses an end.
    """
    n = len(text) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none
    hashed = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size, factor = 1, 0xD6E8FEB86659FD93
    while size < PIECE:
        hashed = hashed[:-size] * np.uint64(factor) + hashed[size:]
        factor = factor * factor % (1 << 64)
        size *= 2
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xC2B2AE3D27D4EB4F)
    place_bits = np.uint64((1 << max(1, int(len(text)).bit_length())) - 1)
    least = hashed & ~place_bits | np.arange(len(hashed), dtype=np.uint64)
    span, want = 1, length - PIECE + 1
    while 2 * span <= want:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < want:
        least = np.minimum(least[:len(least) - (want - span)], least[want - span:])
    anchor = (least & place_bits).astype(np.int64)
    inside = np.zeros(len(text) + 1, bool)
    begins = np.concatenate([[0], ends[:-1]])
    fits = ends - begins >= length
    steps = np.zeros(len(text) + 1, np.int64)
    np.add.at(steps, begins[fits], 1)
    np.add.at(steps, ends[fits] - length + 1, -1)
    inside = np.cumsum(steps)[:n] > 0
    fresh = inside.copy()
    fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    fresh[begins[fits]] = True
    first = np.flatnonzero(fresh)
    counts = np.add.reduceat(inside.astype(np.int64), first) if len(first) else none
    return first, counts, hashed[anchor[first]].view(np.int64)


def _anchor_rows(length: int):
    def run(batches):
        for batch in batches:
            ids, prints, texts = batch.column(0), batch.column(1), batch.column(2)
            at = 0
            while at < batch.num_rows:
                group, size = [], 0
                while at < batch.num_rows and size < BATCH_BYTES:
                    group.append((texts[at].as_py() or "").encode("utf-8", "replace"))
                    size += len(group[-1])
                    at += 1
                ends = np.cumsum([len(t) for t in group])
                first, counts, hashed = anchors(np.frombuffer(b"".join(group), np.uint8), ends, length)
                text = np.searchsorted(ends, first, side="right")
                rows = pa.array(text + at - len(group))
                begin = np.where(text > 0, ends[text - 1], 0) if len(text) else text
                _, pair, times = np.unique(hashed * 31 + text, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), prints.take(rows), pa.array(hashed), pa.array((first - begin).astype(np.int64)),
                     pa.array(counts.astype(np.int32)), pa.array(times[pair] > 1 if len(first) else first > 0)],
                    names=["id", "print", "anchor", "start", "n", "again"])
    return run


STRETCH = "id bigint, print bigint, start bigint, n int, anchor bigint, parts int, bytes binary"
STRETCH_TYPES = {"id": pa.int64(), "print": pa.int64(), "start": pa.int64(), "n": pa.int32(), "anchor": pa.int64(),
                 "parts": pa.int32(), "bytes": pa.binary()}


def _stretch_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(STRETCH_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, STRETCH_TYPES.values())],
                                      names=list(STRETCH_TYPES))


def _with_bytes(text: Column, places: Column, length: int) -> Column:
    """The places with the stretch of UTF-8 text around each."""
    return let(text.cast("binary"), lambda raw: F.transform(places, lambda p: F.struct(
        p["start"].alias("start"), p["n"].alias("n"), p["anchor"].alias("anchor"), p["parts"].alias("parts"),
        F.substring(raw, p["start"].cast("int") + 1, p["n"] + (length - 1)).alias("bytes"))))


def _shards(batches):
    """Rows ordered by anchor, as lists of bounded size, and whether the last anchor goes on.

    A place that comes again, because the table repeats its document, is one place.
    """
    held, size, last, place = [], 0, None, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if place == (place := (row[4], *row[:3])):
                continue
            if size >= SHARD_BYTES and (row[4] != last or size >= 2 * SHARD_BYTES):
                yield held, row[4] == last
                held, size = [], 0
            held.append(row)
            size += len(row[6])
            last = row[4]
    if held:
        yield held, False


def _find_repeats(length: int):
    """Report runs of strings that came before, without bytes, and the strings seen first of
    anchors with several parts, with their bytes.

    Rows must come ordered by anchor, then by place.
    """
    def run(batches):
        known, known_anchor = np.zeros(0, f"S{length}"), None
        for held, goes_on in _shards(batches):
            unfinished = {known_anchor, held[-1][4] if goes_on else None}
            rows, copies = _differing(held, unfinished)
            yield _stretch_batch(copies)
            if not rows:
                known_anchor = known_anchor if goes_on and known_anchor == held[-1][4] else None
                continue
            text = np.frombuffer(b"".join(r[6] for r in rows), np.uint8)
            sizes, counts = np.array([len(r[6]) for r in rows]), np.array([r[3] for r in rows], np.int64)
            places, first = seen_before(text, np.cumsum(sizes) - sizes, counts, length)
            repeated = first < places
            anchor = np.repeat([r[4] for r in rows], counts)

            def new_strings(of: int) -> tuple[np.ndarray, np.ndarray]:
                own = np.flatnonzero(~repeated & (anchor == of))
                windows = np.lib.stride_tricks.sliding_window_view(text, length)[places[own]]
                return places[own], np.ascontiguousarray(windows).view(f"S{length}").ravel()

            if known_anchor == rows[0][4]:  # merge with the shards before
                own, strings = new_strings(known_anchor)
                repeated |= np.isin(first, own[_among(strings, known)])
            if goes_on:
                strings = new_strings(rows[-1][4])[1]
                known = np.sort(np.concatenate([known, strings]) if known_anchor == rows[-1][4] else strings)
                known_anchor = rows[-1][4]
            else:
                known_anchor = None
            yield _runs(rows, counts, repeated, length)
    return run


def _differing(rows: list[tuple], unfinished: set) -> tuple[list[tuple], list[tuple]]:
    """Rows that need comparison string by string, and reports of those equal to an earlier row.

    The strings of one stretch differ, as each has the same anchor at another offset. So an
    anchor with one kind of stretch needs no comparison, unless other shards have it too.
    """
    first, copies = {}, []
    for row in rows:
        if first.setdefault((row[4], row[6]), row) is not row:
            copies.append((*row[:6], None))
    kinds = Counter(anchor for anchor, _ in first)
    return [row for row in first.values()
            if kinds[row[4]] > 1 or row[4] in unfinished or row[5] > 1], copies


def _runs(rows: list, counts: np.ndarray, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """Runs of equal verdict within each stretch."""
    of = np.repeat(np.arange(len(rows)), counts)
    change = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (repeated[1:] != repeated[:-1])]))
    size = np.diff(np.append(change, len(of)))
    offset = change - (np.cumsum(counts) - counts)[of[change]]
    out = []
    for row, again, n, at in zip(of[change].tolist(), repeated[change].tolist(), size.tolist(), offset.tolist()):
        id_, print_, start, _, anchor, parts, text = rows[row]
        if again or parts > 1:
            out.append((id_, print_, start + at, n, anchor, parts, None if again else text[at:at + n + length - 1]))
    return _stretch_batch(out)


def _among(wanted: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the strings a sorted array holds, by binary search."""
    if not len(known):
        return np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted


def _single_strings(seen: DataFrame, length: int) -> DataFrame:
    """Every string of the stretches by itself: its place and a hash of 128 bits in two halves."""
    each = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: let(
        F.substring("bytes", k + 1, F.lit(length)), lambda s: F.struct(
            (F.col("start") + k).alias("start"), F.xxhash64(s).alias("half"), F.xxhash64(F.lit(1), s).alias("half2"))))
    return seen.select("id", "print", F.inline(each))


def _met_again(strings: DataFrame) -> DataFrame:
    """The places of all but the first of equal strings; each shard sends a string once at most."""
    order = Window.partitionBy("half", "half2").orderBy("id", "print", "start")
    return (strings.withColumn("rank", F.row_number().over(order)).where("rank > 1")
            .select("id", "print", "start", F.lit(1).alias("n")))


def _cut_out(length: int, names: list[str]):
    """Remove the bytes that the spans of each text cover."""
    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                steps = np.zeros(len(raw) + 1, np.int64)
                for span in spans.as_py() or ():
                    steps[span["start"]] += 1
                    steps[span["start"] + span["n"] + length - 1] -= 1
                gone = np.cumsum(steps)[:len(raw)] > 0
                begins = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                out.append((len(raw), int(gone.sum()), begins, raw[~gone].tobytes()))
            numbers = [pa.array([r[k] for r in out], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array([r[3] for r in out], pa.binary())],
                                             names=names)
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every row.

    Places are ordered by doc_id, then by offset; strings are judged on the input, overlaps
    count, and no string crosses documents. ``kept`` is binary because a cut may fall inside a
    character. Null texts count as empty. Rows that repeat both doc_id and text are one
    document and get equal results; null doc_ids come first. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64("text").alias("print"), F.coalesce("text", F.lit("")).alias("text"))
    slim = stored(texts.select("id", "print", F.xxhash64(F.lit(1), "text").alias("print2"),
                               (F.octet_length("text") - length + 1).alias("n")).where("n > 0"), "passages-texts")
    origin = slim.groupBy("print", "print2").agg(F.min("id").alias("origin"))
    copies = stored(slim.join(origin, ["print", "print2"]).where("id > origin").select("id", "print", "n").distinct(),
                    "passages-copies")

    found = texts.select("id", "print", "text").mapInArrow(
        _anchor_rows(length), "id bigint, print bigint, anchor bigint, start bigint, n int, again boolean")
    # Places move once: whether others share their anchor is seen where they arrive.
    alike = Window.partitionBy("anchor")
    shared = (found.withColumns({"parts": F.ceil(F.count(F.lit(1)).over(alike) / PLACES_PER_SHARD).cast("int"), "met": F.max("again").over(alike),
                                 "least": F.min("print").over(alike), "most": F.max("print").over(alike)})
              .where("met or least < most"))
    places = (shared.join(copies, ["id", "print"], "left_anti")
              .groupBy("id", "print").agg(F.collect_set(F.struct("start", "n", "anchor", "parts")).alias("places")))
    stretches = (texts.join(places, ["id", "print"])
                 .select("id", "print", F.inline(_with_bytes(F.col("text"), F.col("places"), length))))
    by_place = ["anchor", "id", "print", "start"]
    seen = stored(stretches.repartition("anchor", F.pmod(F.xxhash64("id", "start"), F.col("parts")))
                  .sortWithinPartitions(*by_place).mapInArrow(_find_repeats(length), STRETCH), "passages-seen")
    merged = _met_again(_single_strings(seen.where("bytes is not null"), length))
    spans = (seen.where("bytes is null").select("id", "print", "start", "n").unionByName(merged)
             .unionByName(copies.select("id", "print", F.lit(0).cast("bigint").alias("start"), F.col("n").cast("int")))
             .groupBy("id", "print").agg(F.collect_set(F.struct("start", "n")).alias("spans")))
    return (texts.join(spans, ["id", "print"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut_out(length, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]),
                        f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
