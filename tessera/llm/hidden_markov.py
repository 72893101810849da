"""Probability of texts under a hidden Markov model trained on the corpus itself.

The model reads a text as words and a final end mark. Hidden states emit symbols: every word
with a fixed share of all tokens is a symbol of its own, and the rarer ones share the symbols
of hash buckets, within which their counts over the whole corpus tell them apart. So the
vocabulary grows with the corpus while the model's tables keep their size.

Baum-Welch training counts state changes and emissions in every partition and adds them up.
It reads long texts in stretches. Scoring is exact: the scaled forward recursion runs through
whole texts, in blocks whose effect on every state is found at once and then chained.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5
from itertools import repeat
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from tessera.llm.store import stored

STATES = 12
ROUNDS = 6
# At most so many words can have one such part of all tokens.
OWN_SYMBOL = 50_000
KNOWN = 1_000_000
BUCKETS = 4096
STRETCH = 128
BLOCK = 2048
BATCH_TOKENS = 1_000_000
COUNTED_TOKENS = 3_000_000
LONG_WORD = 64
SMOOTHING = 50.0
END = b""


def key(word: bytes) -> bytes:
    """The word, or a digest that stands for a very long one."""
    return word if len(word) <= LONG_WORD else b"\0" + md5(word).digest()


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n of all tokens; each task sends a word once for every few million tokens it read."""
    def run(batches):
        def batch(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(key, found), pa.binary()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])
        found, size = Counter(), 0
        for texts in batches:
            for text in texts.column(0):
                words = tokens(text.as_py())
                found.update(words)
                size += len(words)
                if size > COUNTED_TOKENS:
                    yield batch(found)
                    found, size = Counter(), 0
        yield batch(found)
    return docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Symbols:
    """Words whose counts every task knows, most frequent first, and the symbols of the model.

    The first ``own`` words are symbols of their own. ``bucket_size`` has the other tokens and
    words of each bucket, and one for unseen words.
    """

    words: list[bytes]
    counts: np.ndarray
    own: int
    bucket_size: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        size = np.concatenate([self.counts[:self.own] + 1.0, self.bucket_size])
        return size / size.sum()

    def symbol(self, place: int, word: bytes) -> int:
        return place if place < self.own else self.own + crc32(word) % BUCKETS


def symbols(counts: DataFrame, total: int) -> Symbols:
    """Choose the symbols from word counts; all parts have a fixed greatest size."""
    known = counts.where(F.col("n") * KNOWN >= total).orderBy(F.desc("n"), "word").toArrow()
    rare = (counts.where(F.col("n") * OWN_SYMBOL < total).groupBy((F.crc32("word") % BUCKETS).alias("bucket"))
            .agg((F.sum("n") + F.count("*")).alias("size")).toArrow())
    size = np.ones(BUCKETS)
    size[rare["bucket"].to_numpy()] += rare["size"].to_numpy()
    n = known["n"].to_numpy()
    return Symbols(known["word"].to_pylist(), n, int((n * OWN_SYMBOL >= total).sum()), size)


def encode(docs: DataFrame, learn: Column, known: Symbols) -> DataFrame:
    """Symbols of every text, what its known words add to the base score, and its other words."""
    parts = docs.sparkSession.sparkContext.broadcast(known)
    schema = StructType([docs.schema["doc_id"], StructField("learn", BooleanType()), StructField("symbols", BinaryType()),
                         StructField("base", DoubleType()), StructField("within", DoubleType()),
                         StructField("rare", ArrayType(BinaryType()))])

    def run(batches):
        known = parts.value
        places = {w: i for i, w in enumerate(known.words)}
        logs = np.append(np.log10(known.counts + 1.0), 0.0)
        ids = np.array([known.symbol(i, w) for i, w in enumerate(known.words)] + [0], np.uint16)
        size = np.append(np.zeros(known.own), np.log10(known.bucket_size))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found, base, within, rare = [], [], [], []
                for text in part.column(2):
                    words = tokens(text.as_py())
                    place = np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))
                    row, others = ids[place], np.flatnonzero(place < 0)
                    unknown = []
                    for i in others.tolist():
                        word = key(words[i])
                        if len(words[i]) > LONG_WORD and word in places:
                            place[i] = places[word]
                            row[i] = ids[place[i]]
                        else:
                            row[i] = known.symbol(known.own, word)
                            unknown.append(word)
                    found.append(row.tobytes())
                    base.append(logs[place].sum())
                    within.append(-size[row].sum() + logs[place[place >= known.own]].sum())
                    rare.append(unknown)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary()), pa.array(base, pa.float64()),
                                                  pa.array(within, pa.float64()), pa.array(rare, pa.list_(pa.binary()))], names=schema.names)

    return docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text").mapInArrow(run, schema)


@dataclass
class Model:
    """Probabilities of the first state, of a state anywhere, of state changes, and of symbols by state."""

    first: np.ndarray
    anywhere: np.ndarray
    change: np.ndarray
    emit: np.ndarray  # symbols x states


def initial(shares: np.ndarray, states: int) -> Model:
    """States that each favour some symbols by chance.

    They hardly change at first, so that whole stretches decide which state they belong to.
    """
    rng = np.random.default_rng(0)
    emit = shares[:, None] * rng.gamma(1.0, size=(len(shares), states))
    even = np.full(states, 1 / states)
    return Model(even, even, np.full((states, states), 0.001 / states) + 0.999 * np.eye(states), emit / emit.sum(0))


def _cut(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and place in the text of stretches of at most ``size``, longest first."""
    parts = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), parts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(np.cumsum(lengths) - lengths, parts) + place * size
    length = np.minimum(lengths[text] - place * size, size)
    order = np.argsort(-length, kind="stable")
    return text[order], begin[order], length[order], place[order]


def _by_step(found: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all stretches, first those at their first place, and where each step's begin."""
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0))  # stretches longer than each step
    at = [begin[:now] + step for step, now in enumerate(active)]
    return found[np.concatenate(at)] if at else found[:0], np.append(0, np.cumsum(active))


def forward(model: Model, seen: np.ndarray, cuts: np.ndarray, expected: np.ndarray,
            steps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """State probabilities after each stretch, the log10 probability of its symbols, and the scales.

    ``seen`` has the model's emissions by step; ``expected`` the state probabilities for the
    first symbol of each stretch. Stretches come longest first and advance together. ``steps``
    receives the state probabilities of every step.
    """
    state, logs, scales, ones = expected.astype(seen.dtype), np.zeros(len(expected)), [], np.ones(len(model.first), seen.dtype)
    change, ahead = model.change.astype(seen.dtype), state
    for begin, end in zip(cuts, cuts[1:]):
        now = end - begin
        ahead = ahead[:now] @ change if begin else ahead[:now]
        ahead = ahead * seen[begin:end]
        scale = ahead @ ones
        ahead /= scale[:, None]
        state[:now] = ahead
        logs[:now] += np.log10(scale)
        if steps is not None:
            steps[begin:end] = ahead
            scales.append(scale)
    return state, logs, scales


def learn_counts(model: Model, found: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, state changes and emissions of some texts under the model."""
    _, begin, length, place = _cut(lengths, STRETCH)
    order, cuts = _by_step(found, begin, length)
    seen = model.emit.astype(np.float32)[order]
    weight = np.empty_like(seen)
    _, _, scales = forward(model, seen, cuts, np.where(place[:, None] == 0, model.first, model.anywhere), weight)
    back = model.change.T.astype(np.float32)
    change, after = np.zeros(model.change.shape), np.ones((len(begin), len(model.first)), np.float32)
    for step in range(len(scales) - 2, -1, -1):
        at, end, last = cuts[step], cuts[step + 1], cuts[step + 2]
        ahead = after[:last - end] * seen[end:last]
        ahead /= scales[step + 1][:, None]
        change += weight[at:at + last - end].T @ ahead
        weight[end:last] *= after[:last - end]
        after[:last - end] = ahead @ back
    weight[:len(begin)] *= after
    emit = np.array([np.bincount(order, column, len(model.emit)) for column in weight.T])
    return weight[:len(begin)][place == 0].sum(0, dtype=float), change * model.change, emit


def _end(model: Model, found: np.ndarray, begin: np.ndarray, length: np.ndarray, expected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, cuts = _by_step(found, begin, length)
    return forward(model, model.emit[order], cuts, expected)[:2]


def score(model: Model, found: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each text's symbols."""
    text, begin, length, place = _cut(lengths, BLOCK)
    head, states = place == 0, len(model.first)
    state, total = np.empty((len(lengths), states)), np.empty(len(lengths))
    state[text[head]], total[text[head]] = _end(model, found, begin[head], length[head], np.tile(model.first, (head.sum(), 1)))
    text, begin, length, place = (a[~head] for a in (text, begin, length, place))
    if len(text):
        # Later blocks from every state they can be entered in.
        ends, logs = _end(model, found, np.repeat(begin, states), np.repeat(length, states), np.tile(model.change, (len(text), 1)))
        ends, logs = ends.reshape(-1, states, states), logs.reshape(-1, states)
        top = logs.max(1)
        ends = ends * 10 ** (logs - top[:, None])[:, :, None]
        for block in range(1, place.max() + 1):
            here = np.flatnonzero(place == block)
            reached = np.einsum("ts,tsr->tr", state[text[here]], ends[here])
            scale = reached.sum(1)
            state[text[here]] = reached / scale[:, None]
            total[text[here]] += np.log10(scale) + top[here]
    return total


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the symbols of their texts, about a million at a time."""
    for batch in batches:
        rows, start, size = [], 0, 0
        for at, row in enumerate(batch.column("symbols")):
            rows.append(row.as_py())
            size += len(rows[-1]) // 2
            if size > BATCH_TOKENS or at + 1 == batch.num_rows:
                yield (batch.slice(start, at + 1 - start), np.frombuffer(b"".join(rows), np.uint16).astype(np.int32),
                       np.array([len(r) // 2 for r in rows]))
                rows, start, size = [], at + 1, 0


def train(encoded: DataFrame, known: Symbols, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts marked to learn from; each round adds up the counts of all partitions."""
    shares = known.shares
    model = initial(shares, states)
    context = encoded.sparkSession.sparkContext
    names = [f"s{s}" for s in range(states)]
    for _ in range(rounds):
        current = context.broadcast(model)

        def run(batches):
            model, sums = current.value, None
            for _, found, lengths in _texts(batches):
                counts = learn_counts(model, found, lengths)
                sums = counts if sums is None else tuple(a + b for a, b in zip(sums, counts))
            if sums:
                # Symbols from 0; the first states and the state changes follow as negative rows.
                rows = np.concatenate([sums[2].T, sums[0][None], sums[1]])
                ids = np.append(np.arange(len(model.emit)), -1 - np.arange(1 + len(model.first)))
                some = rows.any(1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), *[pa.array(c[some]) for c in rows.T]], names=["id", *names])

        table = (encoded.where("learn").select("symbols").mapInArrow(run, "id bigint, " + ", ".join(f"{n} double" for n in names))
                 .groupBy("id").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
        sums = np.zeros((len(shares) + 1 + states, states))
        sums[table["id"].to_numpy()] = np.column_stack([table[n].to_numpy() for n in names])
        model = _from_counts(sums[-1], sums[-2:-states - 2:-1], sums[:len(shares)], shares)
        current.unpersist()
    return model


def _from_counts(first: np.ndarray, change: np.ndarray, emit: np.ndarray, shares: np.ndarray) -> Model:
    """Smoothed probabilities; each state leans a little on the shares of the whole corpus."""
    first, change = first + 1, change + 1
    emit = emit + SMOOTHING * shares[:, None]
    anywhere = emit.sum(0)
    return Model(first / first.sum(), anywhere / anywhere.sum(), change / change.sum(1, keepdims=True), emit / anywhere)


def score_texts(docs: DataFrame, learn: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every whole text, by single words and by the model.

    ``learn`` marks the texts to learn from (null: not). Columns: doc_id; learned; n_tokens,
    the words and the end mark; n_known, those that occur in texts learned from; train_tokens,
    all tokens learned from; base_score, from add-one word shares; score, from the model. A
    null text is empty and has the end mark only. Repeated rows stay and count each time; other
    columns are ignored.
    """
    counts = stored(word_counts(docs.where(learn)), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = symbols(counts, total)
    encoded = stored(encode(docs, learn, known).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = docs.sparkSession.sparkContext.broadcast(train(encoded, known, states, rounds))
    kept = ["row", "doc_id", "learn", "base", "within"]
    schema = StructType([*[encoded.schema[n] for n in kept], StructField("unknown", LongType()), StructField("n_tokens", LongType()),
                         StructField("model", DoubleType())])

    def run(batches):
        for part, found, lengths in _texts(batches):
            yield pa.RecordBatch.from_arrays([*[part.column(n) for n in [*kept, "unknown"]], pa.array(lengths, pa.int64()),
                                              pa.array(score(model.value, found, lengths))], names=schema.names)

    scored = encoded.select(*kept, F.size("rare").cast("bigint").alias("unknown"), "symbols").mapInArrow(run, schema)
    # A rare word has few occurrences, so no key of this join is frequent.
    rare = (encoded.select("row", F.explode("rare").alias("word"))
            .join(counts.where(F.col("n") * KNOWN < total), "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("seen")))
    more, seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens", (F.col("n_tokens") - F.col("unknown") + seen).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        (F.col("model") + F.col("within") + more).alias("score"))
