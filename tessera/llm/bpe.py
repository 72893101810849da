"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that the merge rules
produce. It starts as one state with an arc to itself for every byte. Each merge
(u, v -> w), in order, adds one gadget: the state that u leads to is replaced by a copy
without its arc v, and every state that had the arc u (and then v) gets the arc w to
where v led. All arcs of one label lead to one state, so the states need no rows of their
own: a copy is stored as the label it lost and the rule that made it. Whether an arc
exists follows from these, and arcs once looked up stay in a transition table.

Every word has exactly one accepted path. Texts are first cut into words, and words met
before are taken from a table.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# The word pattern of byte-level BPE vocabularies; White_Space is what the tokenizer calls \s.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KNOWN_WORDS = 250_000
MAX_ROWS = 60_000


def byte_symbols() -> dict[str, str]:
    """The byte, as a character below 256, behind each printable symbol of a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): chr(b) for b in printable} | {chr(256 + n): chr(b) for n, b in enumerate(others)}


class Automaton:
    """The compiled merges: ``encode`` gives token ids, ``labels`` the bytes of each id."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]):
        self.ids = ids
        self.labels = {i: label.encode("latin-1") for label, i in ids.items()}
        self.made = dict.fromkeys(self.labels, -1)  # rule that made the token; bytes come first
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}  # rule whose gadget took arc v from u's state
        self.arcs: dict[str, dict[str, bool]] = {}
        for rule, (left, right) in enumerate(merges):
            u, v, w = ids[left], ids[right], ids[left + right]
            self.cut[u, v], self.parts[w], self.made[w] = rule, (u, v), rule
        prefixes = {label[:n] for label in ids for n in range(1, len(label) + 1)}
        self.shorter = {start: next((start[:n] for n in range(len(start) - 1, 0, -1) if start[:n] in ids), None)
                        for start in prefixes}
        self.reach = max(map(len, ids), default=1)
        self.starts = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for label in ids:
            self.starts.add_word(label)

    def has_arc(self, token: int, follower: int) -> bool:
        """Whether the state after ``token`` has an arc ``follower``.

        The state after a token is that of its right part when the token was made, less the
        arcs cut since; an arc is there if that of its left part was when it was made.
        """
        u, v, until = token, follower, len(self.made)
        while True:
            if self.cut.get((u, v), until) < until:
                return False
            if self.made[u] > self.made[v]:
                until = self.made[u]
                u = self.parts[u][1]
            elif v in self.parts:
                until = min(until, self.made[v] + 1)
                v = self.parts[v][0]
            else:
                return True

    def _row(self, last: str) -> dict[str, bool]:
        """Arcs looked up so far in the state after ``last``."""
        if len(self.arcs) > MAX_ROWS:
            self.arcs.clear()
        return self.arcs.setdefault(last, {})

    def encode(self, word: str) -> list[int]:
        """Ids of a word given as one character per byte.

        Arcs are followed over the word, longest label first, with steps back from dead
        ends. A position found dead is not tried again, so the work is linear in the word.
        """
        ids, shorter, arcs, longest = self.ids, self.shorter, self.arcs, self.starts.longest_prefix
        path, at, dead, size, last, row = [], 0, set(), len(word), None, None
        token = word[:longest(word)]
        if token not in ids:
            token = shorter.get(token)
        while True:
            while token is not None:
                if row is None:
                    fits = True
                elif (fits := row.get(token)) is None:
                    fits = row[token] = self.has_arc(ids[last], ids[token])
                if fits and (not dead or at + len(token) not in dead):
                    break
                token = shorter[token]
            if token is not None:
                path.append(token)
                at += len(token)
                if at == size:
                    return [ids[t] for t in path]
                last = token
                row = arcs.get(last)
                if row is None:
                    row = self._row(last)
                token = word[at:at + longest(word[at:at + self.reach])]
                if token not in ids:
                    token = shorter.get(token)
            elif path:
                dead.add(at)
                token = path.pop()
                at -= len(token)
                token = shorter[token]
                last = path[-1] if path else None
                row = self._row(last) if path else None
            else:
                raise ValueError("the vocabulary lacks a byte of the text")


class _Chunks(dict):
    """Ids, as int32 bytes, of stretches met before, without the space that leads them.

    When the table is full its entries become the old ones, and those met again return.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.old, self.encode = {}, encode

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.old = dict(self)
            self.clear()
        ids = self[chunk] = self.old.get(chunk) or self.encode(chunk)
        return ids


class Tokenizer:
    """A byte-level BPE vocabulary: merges, tokens and added tokens, with its automaton."""

    def __init__(self, merges: list, vocabulary: dict[str, int], added: dict[str, int]):
        symbols = byte_symbols()

        def raw(token: str) -> str:
            return "".join(symbols[c] for c in token)

        self.automaton = Automaton([(raw(u), raw(v)) for u, v in merges],
                                   {raw(t): i for t, i in vocabulary.items() if t not in added})
        self.added = added
        special = "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if added else None
        self.labels = self.automaton.labels | {i: t.encode() for t, i in added.items()}
        self.chunks = _Chunks(self._chunk)
        self.split = regex.compile(SPLIT).findall
        self.bound_space = regex.compile(r"\p{White_Space} (?!\P{White_Space})").search

    def _words(self, text: str) -> bytes:
        out = array("i")
        for word in self.split(text):
            out.extend(self.automaton.encode(word.encode("utf-8", "replace").decode("latin-1")))
        return out.tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a space and a stretch without one; letters and end marks need no pattern."""
        if chunk.isalpha():
            return array("i", self.automaton.encode(" " + chunk.encode().decode("latin-1"))).tobytes()
        letters = chunk.rstrip(".,;:!?")
        if letters.isalpha():
            return self.chunks[letters] + self._words(chunk[len(letters):])
        return self._words(" " + chunk)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        A space starts a new word unless white space stands before it and none but white
        space after it, so other texts are looked up from space to space.
        """
        if self.bound_space(text):
            return self._words(text)
        first, *rest = text.split(" ")
        return self._words(first) + b"".join(map(self.chunks.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; added tokens are recognised anywhere in it."""
        if self.special and self.special.search(text):
            ids = b"".join(np.int32(self.added[part]).tobytes() if part in self.added else self._plain(part)
                           for part in self.special.split(text))
        else:
            ids = self._plain(text)
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_vocabulary(path: str) -> tuple[list, dict, dict]:
    """Merges, vocabulary and added tokens of a byte-level BPE file in JSON."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
    return merges, parts["model"]["vocab"], {t["content"]: t["id"] for t in parts["added_tokens"]}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """All columns of ``docs`` but text, and ``ids`` (array<int>) of the whole text.

    With ``decoded`` a column ``decoded`` follows: the text made again from the ids, in the
    same pass. A null or empty text has no ids and decodes to an empty text. Columns of
    ``docs`` named ids or decoded are replaced. Rows are independent, so repeats and nulls
    in other columns pass through.

    The file is read by the caller's process and sent to the executors (a few MB).
    """
    parts = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    made = [StructField("ids", ArrayType(IntegerType(), False))] + [StructField("decoded", StringType())] * decoded
    others = [f for f in docs.schema.fields if f.name not in ("text", "ids", "decoded")]

    def run(batches):
        tokenizer = Tokenizer(*parts.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [tokenizer.encode(t.as_py() or "") for t in rows.column(len(others))]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [*rows.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
                if decoded:
                    columns.append(pa.array([tokenizer.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in [*others, *made]])

    return docs.select(*[f"`{f.name}`" for f in others], "text").mapInArrow(run, StructType([*others, *made]))


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """All columns of ``encoded`` but ids, and ``decoded``, the text of the ids (null: empty)."""
    parts = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    others = [f for f in encoded.schema.fields if f.name not in ("ids", "decoded")]
    schema = StructType([*others, StructField("decoded", StringType())])

    def run(batches):
        tokenizer = Tokenizer(*parts.value)
        for batch in batches:
            texts = pa.array([tokenizer.decode(np.array(i.as_py() or [], np.int32)) for i in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    return encoded.select(*[f"`{f.name}`" for f in others], "ids").mapInArrow(run, schema)
