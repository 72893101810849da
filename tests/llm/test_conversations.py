"""Conversation repair against a search over all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

from tessera.llm import conversations as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def cheapest(symbols):
    """Least (cost, edits) by trying edits in order of cost and then of their letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(symbols) and last in ("", "a"):
            return cost, edits
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in set(after) - {"s"}:
            heapq.heappush(heap, (cost + 3, edits + "I", at, role))
        if at < len(symbols):
            initial, fault = symbols[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if initial and initial in after:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, initial))
                for role in set(after) - {"s"}:
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(1500):
        symbols = []
        for _ in range(rng.randrange(6)):
            symbol = rng.choice(["s", "u", "a", "t", ""]), rng.choice(["none", "none", "truncated", "blank", "duplicate"])
            symbols += [symbol] * rng.choice([1, 1, 1, 2, 3, 9])
        runs = [(symbol, len(list(turns))) for symbol, turns in groupby(symbols)]
        assert repair.cheapest_edits(runs) == cheapest(symbols)


def test_a_very_long_run():
    cost, edits = repair.cheapest_edits([(("u", "none"), 200_001), (("a", "none"), 1)])
    assert (cost, len(edits)) == (300_000, 200_002)


def test_repaired_conversations(spark):
    turns = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi?", "x"), (1, 3, "user", "Hi?", "x"), (1, 4, "assistant", "Yes", "x"),
             (2, None, "user", "One.", "x"), (2, 5, "assistant", " \n", "x"), (2, 5, None, None, "x"), (None, 1, "tool", "Done!", "x"),
             (None, 1, "tool", "Done!", "x"), (3, 1, "user", "word. " * 50_000, "x"), (3, 2, "assistant", "Ok.", "x")]
    table = spark.createDataFrame(turns, SCHEMA)
    plans = repair.plan_repairs(table)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 2, 0, 0, 2, 11, "KDDI"),
                     3: (0, 0, 0, 0, 0, 0, "KK"), None: (0, 0, 1, 0, 1, 8, "DD")}
    repaired = {}
    for r in repair.repaired_turns(table, plans).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[1] == ["system:Be kind.", "user:Hi?", "assistant:Yes"] and repaired[2] == ["user:One.", "assistant:"]
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(table, plans).collect()}
    assert digests == {i: hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest() for i in (1, 2, 3, None)}
    assert repair.plan_repairs(table.where("false")).count() == 0
