"""The hidden Markov model against plain recursions, on symbols and texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hidden_markov as hmm


@pytest.fixture()
def model():
    rng = np.random.default_rng(1)
    return hmm.Model(rng.dirichlet([1] * 3), np.full(3, 1 / 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 5, 3).T)


def path_probability(model, path, found):
    chance = model.first[path[0]] * model.emit[found[0], path[0]]
    for before, state, symbol in zip(path, path[1:], found[1:]):
        chance *= model.change[before, state] * model.emit[symbol, state]
    return chance


def test_scores_and_counts_equal_sums_over_all_paths(model, monkeypatch):
    monkeypatch.setattr(hmm, "BLOCK", 2)  # several blocks to a text
    lengths = np.array([1, 6, 2, 3, 5])
    found = np.random.default_rng(2).integers(0, 5, lengths.sum())
    first, change, emit, totals = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5)), []
    for text in np.split(found, np.cumsum(lengths)[:-1]):
        chances = {path: path_probability(model, path, text) for path in product(range(3), repeat=len(text))}
        totals.append(log10(sum(chances.values())))
        for path, chance in chances.items():
            share = chance / sum(chances.values())
            first[path[0]] += share
            for before, state in zip(path, path[1:]):
                change[before, state] += share
            for state, symbol in zip(path, text):
                emit[state, symbol] += share
    assert hmm.score(model, found, lengths) == pytest.approx(totals)
    for counted, exact in zip(hmm.learn_counts(model, found, lengths), (first, change, emit)):
        assert counted == pytest.approx(exact, rel=1e-4, abs=1e-5)


def two_languages(number):
    rng = random.Random(4)
    words = [[f"{side}{n}" for n in range(30)] for side in "ab"]
    return [(i, " ".join(rng.choices(words[i % 2], range(1, 31), k=rng.randrange(1, 60)))) for i in range(number)]


@pytest.mark.parametrize("frequent", [50_000, 20])
def test_base_score_and_gain(spark, monkeypatch, frequent):
    """With few frequent words most counts come from the join."""
    monkeypatch.setattr(hmm, "OWN_SYMBOL", frequent)
    monkeypatch.setattr(hmm, "KNOWN", 2 * frequent)
    rows = [*two_languages(300), (300, None), (301, ""), (302, "A0 É " + "y" * 500), (303, "a0 " * 9000), (None, "a1"), (7, "a1"), (7, "a1")]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id bigint, text string, score double")
    results = hmm.score_texts(table, F.col("doc_id") % 5 != 0, states=4, rounds=5).collect()
    learned = Counter(w for i, t in rows if i is not None and i % 5 for w in [*(t or "").replace("A", "a").split(), None])
    total = sum(learned.values())

    def expected(i, text):
        words = [*(text or "").replace("A", "a").split(), None]
        return (i, i is not None and i % 5 != 0, len(words), sum(w in learned for w in words), total,
                round(sum(log10((learned[w] + 1) / (total + len(learned) + 1)) for w in words), 6))

    assert sorted(str((*tuple(r)[:5], round(r.base_score, 6))) for r in results) == sorted(str(expected(*r)) for r in rows)
    held_out = [r for r in results if not r.learned and r.n_tokens > 10]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > (0.15 if frequent > 20 else 0.0)  # two languages of equal size are worth log10(2) a word


def test_probabilities_of_short_texts_add_up_to_one_at_most(spark):
    rows = [(1, "a b a"), (2, "b a"), (3, "c")]
    learned = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = [" ".join(t) for n in range(4) for t in product("abc", repeat=n)]
    table = learned.union(spark.createDataFrame([(None, t) for t in texts], learned.schema))
    scores = [r.score for r in hmm.score_texts(table, F.col("doc_id").isNotNull(), states=2, rounds=3).collect() if not r.learned]
    assert len(scores) == len(texts) and 0 < sum(10 ** s for s in scores) <= 1


def test_no_texts_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    (row,) = hmm.score_texts(table, F.lit(False), states=2, rounds=1).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0
    assert hmm.score_texts(table.where("false"), F.lit(True), states=2, rounds=1).count() == 0
