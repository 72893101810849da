"""Toxicity scores of documents from a recurrent network over overlapping windows.

The network reads windows of ``WINDOW`` words, each half overlapping the next, and a
document scores as its worst window. It is trained on a bounded sample of labelled
documents. Labels hold for whole documents, so training starts with every window under its
document's label and then keeps, of a toxic document, only the window that scores highest.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.gru import EDGES, Network

WINDOW, STRIDE = 32, 16
SAMPLE_DOCS = 1500
KNOWN_WORDS = 200_000


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places 1, 2, ... of all words laid end to end, as windows, and the first window of each text.

    Every text with words has one window at least; the last may be partly empty (place 0).
    """
    counts = np.where(sizes > 0, 1 + np.maximum(0, -((WINDOW - sizes) // STRIDE)), 0)
    first = np.cumsum(counts) - counts
    within = STRIDE * (np.arange(counts.sum()) - np.repeat(first, counts))
    offsets = within[:, None] + np.arange(WINDOW)
    base = np.repeat(np.cumsum(sizes) - sizes, counts)[:, None]
    return np.where(offsets < np.repeat(sizes, counts)[:, None], base + offsets + 1, 0), first


def plain_words(text: str | None) -> list[str]:
    return [w.strip(EDGES) or w for w in (text or "").lower().split()]


@dataclass
class Scorer:
    """A trained network and a logistic rule over what a document's windows show.

    ``constant`` is the score of every text if the labels did not show both classes.
    """

    network: Network
    weights: np.ndarray
    constant: float | None = None

    def probability(self, logits: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of texts from the logits of all their windows; ``first``: each text's first."""
        if self.constant is not None:
            return np.full(len(first), self.constant)
        return _sigmoid(evidence(logits, first) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: its worst window, its number and its share of toxic windows, and 1."""
    if not len(first):
        return np.zeros((0, 4))
    toxic = np.add.reduceat(_sigmoid(logits.astype(np.float64)), first)
    sizes = np.diff(np.append(first, len(logits)))
    worst = np.clip(np.maximum.reduceat(logits, first), -8, 8)
    return np.stack([worst, np.log(toxic + 0.1), np.log(toxic / sizes + 0.01), np.ones(len(first))], axis=1)


def fit_rule(seen: np.ndarray, toxic: np.ndarray, clean_weight: float = 2.0, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps; errors on clean texts weigh more."""
    share = np.where(toxic == 1, 1 / max(1, (toxic == 1).sum()), clean_weight / max(1, (toxic == 0).sum()))
    weights = np.zeros(seen.shape[1])
    for _ in range(25):
        p = _sigmoid(seen @ weights)
        slope = seen.T @ (share * (toxic - p)) - ridge * weights
        curve = (seen * (share * p * (1 - p))[:, None]).T @ seen + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(texts: list[str], toxic: np.ndarray, seed: int = 1, batch: int = 256) -> Scorer:
    """Fit a scorer to texts and their labels (0 or 1).

    With labels of one class only, every text gets that class as its score; without any, 0.
    """
    split = [plain_words(t) for t in texts]
    split, toxic = [w for w in split if w], toxic[[bool(w) for w in split]]
    common = Counter(w for words in split for w in set(words))
    vocabulary = {w: i for i, (w, n) in enumerate(common.most_common(20_000), 1) if n >= 5}
    network, rng, memory = Network(vocabulary, seed), np.random.default_rng(seed), {}
    words = list(dict.fromkeys(w for s in split for w in s))
    number = {w: i for i, w in enumerate(words, 1)}
    if not words or len(set(toxic.tolist())) < 2:
        return Scorer(network, np.zeros(4), float(toxic[0]) if len(toxic) else 0.0)
    flat = np.array([0, *(number[w] for s in split for w in s)])
    places, first = windows(np.array([len(s) for s in split]))
    places = flat[places]
    owner = np.searchsorted(first, np.arange(len(places)), side="right") - 1
    bad = toxic[owner] == 1
    apart = np.arange(len(toxic)) % 4 == 3  # texts that only the rule learns from
    if len(set(toxic[~apart].tolist())) < 2:
        apart[:] = False

    def worst() -> np.ndarray:
        vectors = network.inputs(words)
        return network.logits({s: network.project(vectors, s) for s in "fb"}, places)

    good_ones = np.flatnonzero(~bad & ~apart[owner])
    for phase in range(5):
        if phase < 2:
            chosen = np.flatnonzero(bad & ~apart[owner])
        else:
            scores = worst()
            top = np.maximum.reduceat(scores, first)
            chosen = np.flatnonzero(bad & ~apart[owner] & (scores >= top[owner]))
        steps = 80
        for _ in range(steps):
            pick = np.concatenate([rng.choice(chosen, batch // 2), rng.choice(good_ones, batch // 2)])
            if phase >= 2:  # half of the clean windows are those nearest to toxic
                hard = good_ones[np.argsort(-scores[good_ones])[:max(batch, len(good_ones) // 20)]]
                pick[-batch // 4:] = rng.choice(hard, batch // 4)
            network.step(words, places[pick], bad[pick].astype(np.float32), 0.1, memory, rng)
    if len(set(toxic[apart].tolist())) < 2:
        apart[:] = True
    return Scorer(network, fit_rule(evidence(worst(), first)[apart], toxic[apart]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Up to ``per_class`` different texts of each label, chosen by the hash of their doc_id."""
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 * per_class rows
            .orderBy("doc_id", "toxic").collect())
    texts = {row.text: row.toxic for row in rows if row.text}
    return list(texts), np.array(list(texts.values()), np.int64)


def score_texts(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """All columns of ``docs`` and ``score``, 0 to 1, over every window of the whole text.

    Texts without words score 0. Only the text matters: repeats and nulls in other columns
    pass through, and a column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    others = [f for f in docs.schema.fields if f.name != "score"]
    text_at = [f.name for f in others].index("text")
    schema = StructType([*others, StructField("score", DoubleType())])

    def run(batches):
        model, words = shared.value, _Inputs(shared.value.network)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                scores = _scores(model, words, rows.column(text_at).to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.select(*[f"`{f.name}`" for f in others]).mapInArrow(run, schema)


class _Inputs:
    """Gate inputs of words met before, by table row; emptied between batches when full."""

    def __init__(self, network: Network):
        self.network = network
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        none = np.zeros((0, self.network.w["in_f"].shape[0]), np.float32)
        self.gates = {s: self.network.project(none, s) for s in "fb"}
        self.used = 1

    def places(self, texts: list[list[str]]) -> np.ndarray:
        if len(self.rows) > KNOWN_WORDS:
            self.clear()
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.rows]
        if new:
            vectors = self.network.inputs([w.strip(EDGES) or w for w in new])
            self.rows |= zip(new, range(self.used, self.used + len(new)))
            for s in "fb":
                if self.used + len(new) > len(self.gates[s]):
                    spare = np.zeros((len(self.gates[s]) + len(new), self.gates[s].shape[1]), np.float32)
                    self.gates[s] = np.vstack([self.gates[s], spare])
                self.gates[s][self.used:self.used + len(new)] = self.network.project(vectors, s)[1:]
            self.used += len(new)
        known = self.rows.__getitem__
        return np.fromiter((known(w) for words in texts for w in words), np.int64, sum(map(len, texts)))


def _scores(model: Scorer, words: _Inputs, texts: list[str | None]) -> np.ndarray:
    split = [(t or "").lower().split() for t in texts]
    sizes = np.array([len(s) for s in split])
    flat = np.concatenate([[0], words.places(split)])
    places, first = windows(sizes)
    scores = np.zeros(len(texts))
    if len(places):
        full = sizes > 0
        logits = model.network.logits(words.gates, flat[places])
        scores[full] = model.probability(logits, first[full])
    return scores
