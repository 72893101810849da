"""Suffix arrays in numpy, and which fixed-length strings of a text occurred before in it."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` (uint8) sorted by the ``depth`` or more bytes that follow.

    Larsson and Sadakane's refinement: places are sorted by eight bytes at first; a group of
    equal ones is then sorted by the groups of the places just behind what is known, which
    doubles the known length. Groups of one are never touched again.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:n + k]
    order = np.argsort(key, kind="stable")
    first = np.ones(n + 1, bool)  # of its group; the last entry ends the last group
    first[1:n] = key[order[1:]] != key[order[:-1]]
    group = np.empty(n + 1, np.int64)
    start = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
    group[order], group[n] = start, -1
    known = 8
    while known < depth:
        open_ = np.flatnonzero(~(first[:n] & first[1:]))
        if not len(open_):
            break
        places = order[open_]
        pair = start[open_] * (n + 1) + group[np.minimum(places + known, n)] + 1
        by_pair = np.argsort(pair, kind="stable")
        order[open_] = places = places[by_pair]
        pair = pair[by_pair]
        first[open_[1:]] = pair[1:] != pair[:-1]
        first[open_[0]] = True
        start[open_] = np.maximum.accumulate(np.where(first[open_], open_, 0))
        group[places] = start[open_]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, before: np.ndarray, starts: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """For each place, the bytes it shares with the place ``before`` it in suffix order, up to ``most``.

    Kasai's rule: a place shares at least one byte less than the place to its left. The runs
    of places ``starts[i] .. starts[i] + counts[i]`` are independent and walked side by side.
    """
    padded = np.concatenate([text, np.zeros(most + 1, np.uint8)])
    shared = np.zeros(len(text), np.int64)
    depth = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        runs = np.flatnonzero(counts > step)
        here = starts[runs] + step
        other = before[here]
        reach = np.where(other < 0, 0, np.maximum(depth[runs] - 1, 0))
        live = np.flatnonzero(other >= 0)
        while len(live):
            live = live[reach[live] < most]
            live = live[padded[here[live] + reach[live]] == padded[other[live] + reach[live]]]
            reach[live] += 1
        shared[here] = depth[runs] = reach
    return shared


def seen_before(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all runs, in order, and for each the first place with the same ``length`` bytes."""
    places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    wanted = np.zeros(len(text), bool)
    wanted[places] = True
    order = suffix_order(text, length)
    order = order[wanted[order]]
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    same = common_prefixes(text, before, starts, counts, length)[order] >= length
    # Kasai's rule presumes all places in the order, and here are those of the runs alone, so a
    # prefix may be overrated, never underrated: what looks equal is compared once more.
    strings = np.lib.stride_tricks.sliding_window_view(text, length) if len(text) >= length else None
    claimed = np.flatnonzero(same)
    for at in range(0, len(claimed), 1 << 16):
        part = claimed[at:at + (1 << 16)]
        same[part] = (strings[order[part]] == strings[order[part - 1]]).all(axis=1)
    heads = np.flatnonzero(~same)
    least = np.minimum.reduceat(order, heads) if len(order) else order
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return places, first[places]
