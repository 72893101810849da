"""Token alignment against a plain walk over both token lists, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import bpe, token_alignment


def plain_rows(rows):
    """What the operator returns, from the tokenizers' own libraries and byte by byte."""
    byte_file, piece_file = token_alignment.default_vocabularies()
    a_model, b_model = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_model.encode_special_tokens = True
    symbols = bpe.byte_symbols()
    linked, groups = [], []
    for _, text in rows:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_owner = [i for i, t in enumerate(a) for _ in a_model.id_to_token(t)]
        pieces = [bytes([int(b_model.id_to_piece(t)[3:5], 16)]) if b_model.is_byte(t) else b_model.id_to_piece(t).replace("▁", " ").encode()
                  for t in b]
        whole = "".join(symbols[c] for t in a for c in a_model.id_to_token(t)).encode("latin-1")
        if not text or b"".join(pieces) != f" {text}".encode() or whole != f" {text}".encode():
            linked.append([])
            groups.append([])
            continue
        b_owner = [i for i, p in enumerate(pieces) for _ in p]
        pairs = sorted(set(zip(a_owner, b_owner)))
        linked.append([(a[i], b[j]) for i, j in pairs])
        made = [([pairs[0][0]], [pairs[0][1]])]
        for (i, j), (k, m) in zip(pairs, pairs[1:]):
            if k != i and m != j:
                made.append(([k], [m]))
            else:
                made[-1][k == i].append(m if k == i else k)
        groups.append(["|".join([",".join(str(a[i]) for i in g[0]), ",".join(str(b[j]) for j in g[1])]) for g in made])
    counts = Counter(pair for links in linked for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, sum(p.split("|")[0].count(",") + 1 for p in g), sum(p.split("|")[1].count(",") + 1 for p in g),
             len(g), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for (i, _), links, g in zip(rows, linked, groups)]


@pytest.mark.parametrize("frequent", [2_000_000, 200])
def test_equal_to_a_plain_walk(spark, monkeypatch, frequent):
    """With few frequent pairs most counts come from the join."""
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rng = random.Random(1)
    parts = ["the ", "cat", "'s ", "\n", " 12", "é", "ß日", "  ", "ization", "<0x41>", "😀"]
    rows = [(1, None), (2, ""), (3, " "), (4, "a▁b"), (5, "<|endoftext|> <s> x"), (6, "x" * 5000), (6, "x" * 5000), (None, "hello  world\0\t é")]
    rows += [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(200)))) for i in range(10, 150)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, pairs string")
    found = [tuple(r) for r in token_alignment.align_tokens(table).collect()]
    assert sorted(map(str, found)) == sorted(map(str, plain_rows(rows)))
    assert token_alignment.align_tokens(table.where("false")).count() == 0


@pytest.mark.parametrize("steps", [1, 3, 1000])
def test_pieces_of_any_size_give_the_same_links(steps):
    rng = np.random.default_rng(steps)
    for _ in range(50):
        last = rng.integers(1, 60)
        a, b = (np.append(np.flatnonzero(rng.random(last) < share), last) for share in (0.5, 0.3))
        links = token_alignment.overlaps(a, b, steps)
        owners = [np.searchsorted(ends, np.arange(last), side="right") for ends in (a, b)]
        if a[0] and b[0]:
            assert list(zip(links.a, links.b)) == sorted(set(zip(*owners)))
            assert a[links.a_closes].tolist() == b[links.b_closes].tolist() == sorted(set(a) & set(b))
