"""A small bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as its own vector (words seen often in training) beside the mean vector of
its character grams, so unseen forms of a known stem are recognised too. Both directions
read a window of words; attention weighs their states, and a logistic unit scores the sum.
"""

from __future__ import annotations

import numpy as np

UNITS, WORD_DIM, CHAR_DIM = 8, 8, 8
GRAMS = 1 << 16
EDGES = ".,;:!?\"'()[]{}<>|#*$%&@^~=+/\\_-"
HELD = 50.0  # update gate of a place without a word: the state passes unchanged


def gram_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character grams of non-empty words, and where each word starts.

    Every character has one row of each kind: the three and the five characters around it,
    with marks beyond the word's edges.
    """
    codes = np.frombuffer("".join(f"\x02\x02{w}\x03\x03" for w in words).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + 2 + 4 * np.repeat(np.arange(len(words)), sizes)
    codes = codes.astype(np.uint64)
    three = codes[at - 1] * 0x9E3779B1 ^ codes[at] * 0x85EBCA77 ^ codes[at + 1] * 0xC2B2AE3D
    five = three ^ codes[at - 2] * 0x165667B1 ^ codes[at + 2] * 0x27D4EB2F
    mixed = np.stack([three, five + np.uint64(1)]) * np.uint64(0x27D4EB2F165667C5)
    return (mixed >> np.uint64(64 - 16)).astype(np.int64) % GRAMS, starts


class Network:
    """Weights in ``w`` and the word table in ``vocabulary`` (word to row, row 0: any other)."""

    def __init__(self, vocabulary: dict[str, int], seed: int = 1):
        rng, inputs = np.random.default_rng(seed), WORD_DIM + CHAR_DIM
        self.vocabulary = vocabulary

        def start(*shape, scale=0.3):
            return rng.normal(0, scale, shape).astype(np.float32)

        self.w = {"word": start(len(vocabulary) + 1, WORD_DIM, scale=0.1), "char": start(GRAMS, CHAR_DIM, scale=0.05),
                  "focus": start(2 * UNITS), "out": start(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.w |= {f"in_{side}": start(inputs, 3 * UNITS), f"in_bias_{side}": np.zeros(3 * UNITS, np.float32),
                       f"state_{side}": start(UNITS, 3 * UNITS)}

    def word_rows(self, words: list[str]) -> np.ndarray:
        return np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))

    def inputs(self, words: list[str], rows: np.ndarray | None = None) -> np.ndarray:
        """Input vectors of non-empty words."""
        ids, starts = gram_ids(words)
        sizes = np.diff(np.append(starts, ids.shape[1]))[:, None]
        return np.hstack([self.w["word"][self.word_rows(words) if rows is None else rows],
                          np.add.reduceat(self.w["char"][ids[0]] + self.w["char"][ids[1]], starts) / sizes]).astype(np.float32)

    def project(self, vectors: np.ndarray, side: str) -> np.ndarray:
        """What each word adds to the gates; the first row stands for a place without a word."""
        empty = np.zeros((1, 3 * UNITS), np.float32)
        empty[:, :UNITS] = HELD
        return np.vstack([empty, vectors @ self.w[f"in_{side}"] + self.w[f"in_bias_{side}"]])

    def read(self, gates: np.ndarray, places: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each place; ``places`` (window, place) index ``gates``."""
        n, length = places.shape
        weights, h = self.w[f"state_{side}"], np.zeros((n, UNITS), np.float32)
        states = np.empty((length, n, UNITS), np.float32)
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            fed, own = gates[places[:, t]], h @ weights
            zr = 0.5 + 0.5 * np.tanh(0.5 * (fed[:, :2 * UNITS] + own[:, :2 * UNITS]))
            z, r = zr[:, :UNITS], zr[:, UNITS:]
            new = np.tanh(fed[:, 2 * UNITS:] + r * own[:, 2 * UNITS:])
            if keep is not None:
                keep.append((t, h, z, r, new, own[:, 2 * UNITS:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def pool(self, forward: np.ndarray, backward: np.ndarray, places: np.ndarray) -> tuple:
        """Logits of the windows, attention and weighted states."""
        focus, out = self.w["focus"], self.w["out"]
        pull = forward @ focus[:UNITS] + backward @ focus[UNITS:]
        pull = np.where(places.T > 0, pull, -1e9)
        share = np.exp(pull - pull.max(axis=0))
        share /= share.sum(axis=0)
        summed = np.hstack([np.einsum("tn,tnk->nk", share, forward), np.einsum("tn,tnk->nk", share, backward)])
        return summed @ out + self.w["bias"], share, summed

    def logits(self, gates: dict[str, np.ndarray], places: np.ndarray, block: int = 4096) -> np.ndarray:
        """Logit of every window, a bounded block at a time."""
        parts = [np.zeros(0, np.float32)]
        for at in range(0, len(places), block):
            part = places[at:at + block]
            parts.append(self.pool(*(self.read(gates[s], part, s) for s in "fb"), part)[0])
        return np.concatenate(parts)

    def step(self, words: list[str], places: np.ndarray, labels: np.ndarray, rate: float, memory: dict,
             rng: np.random.Generator, forget: float = 0.3) -> None:
        """One Adagrad step on windows over ``words``; ``forget``: share of words read by their characters alone."""
        used, flat = np.unique(places, return_inverse=True)
        used_words = [words[i - 1] for i in used if i]
        flat = flat.reshape(places.shape) + (used[0] != 0)
        rows = np.where(rng.random(len(used_words)) < forget, 0, self.word_rows(used_words))
        vectors = self.inputs(used_words, rows)
        trace, states, gates = {s: [] for s in "fb"}, {}, {}
        for s in "fb":
            gates[s] = self.project(vectors, s)
            states[s] = self.read(gates[s], flat, s, trace[s])
        logit, share, summed = self.pool(states["f"], states["b"], flat)
        error = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        grads = {"out": summed.T @ error, "bias": error.sum(keepdims=True)}
        d_summed = error[:, None] * self.w["out"]
        both = np.concatenate([states["f"], states["b"]], axis=2)
        d_share = np.einsum("tnk,nk->tn", both, d_summed)
        d_pull = share * (d_share - (share * d_share).sum(axis=0))
        grads["focus"] = np.einsum("tn,tnk->k", d_pull, both)
        d_both = share[:, :, None] * d_summed + d_pull[:, :, None] * self.w["focus"]
        d_vectors = np.zeros_like(vectors)
        order = np.argsort(flat.T.ravel(), kind="stable")
        index, first = np.unique(flat.T.ravel()[order], return_index=True)
        for k, s in enumerate("fb"):
            weights, d_h = self.w[f"state_{s}"], 0
            d_fed = np.empty((places.shape[1], len(places), 3 * UNITS), np.float32)
            d_weights = np.zeros_like(weights)
            for t, h, z, r, new, own in reversed(trace[s]):
                d_next = d_h + d_both[t, :, k * UNITS:(k + 1) * UNITS]
                d_new = (1 - z) * d_next * (1 - new * new)
                d_z = (h - new) * d_next * z * (1 - z)
                d_r = d_new * own * r * (1 - r)
                d_fed[t] = np.hstack([d_z, d_r, d_new])
                d_own = np.hstack([d_z, d_r, d_new * r])
                d_weights += h.T @ d_own
                d_h = z * d_next + d_own @ weights.T
            by_word = np.zeros_like(gates[s])
            by_word[index] = np.add.reduceat(d_fed.reshape(-1, 3 * UNITS)[order], first)
            by_word = by_word[1:]
            grads |= {f"state_{s}": d_weights, f"in_{s}": vectors.T @ by_word, f"in_bias_{s}": by_word.sum(axis=0)}
            d_vectors += by_word @ self.w[f"in_{s}"].T
        for name, grad in grads.items():
            seen = memory.setdefault(name, np.full_like(self.w[name], 1e-6))
            seen += grad * grad
            self.w[name] -= rate * grad / np.sqrt(seen)
        ids, starts = gram_ids(used_words)
        sizes = np.diff(np.append(starts, ids.shape[1]))
        self._update_rows("word", rows, d_vectors[:, :WORD_DIM], rate, memory)
        by_gram = np.repeat(d_vectors[:, WORD_DIM:] / sizes[:, None], sizes, axis=0)
        self._update_rows("char", ids.ravel(), np.vstack([by_gram, by_gram]), rate, memory)

    def _update_rows(self, name: str, rows: np.ndarray, grads: np.ndarray, rate: float, memory: dict) -> None:
        order = np.argsort(rows, kind="stable")
        index, first = np.unique(rows[order], return_index=True)
        total = np.add.reduceat(grads[order], first)
        seen = memory.setdefault(name, np.full_like(self.w[name], 1e-6))
        seen[index] += total * total
        self.w[name][index] -= rate * total / np.sqrt(seen[index])
