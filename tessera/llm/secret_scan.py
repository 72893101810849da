"""Find secrets in texts by known shapes and by a battery of randomness tests.

Three shapes are matched as they stand: values assigned to password-like names, access key
ids and hexadecimal runs. Other long runs of encoding characters are tested for randomness:

* the encoding (hexadecimal, base32 or base64) is inferred from the characters used;
* character counts must fit a uniform alphabet (chi-squared), and the runs above and below
  the middle of the alphabet and the correlation of neighbours must fit independence;
* the run must be far likelier under a uniform alphabet than as ordinary text. This ratio
  has mean 1 over ordinary text, so as an e-value it bounds false discoveries when the
  k-th best of m candidates in a text needs m / (k * rate). It grows with the length of a
  random run, so short runs need to be few to be believed.

A run must pass all of these tests. The ratio is the cheapest and fails nearly all ordinary
words, so it comes first.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{10,}")  # in shorter runs, ordinary capitals can pass the tests
ALPHABETS = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}
LETTER_SETS = {name: set(letters) for name, letters in ALPHABETS.items()}
# Relative frequencies of the letters a to z in English text, in percent.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1,
           2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
SAME_CLASS = 0.9  # share of characters in ordinary text that follow one of their own class
LEAST_P = 1e-4


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _log_share(before: str, c: str) -> float:
    """Log of the share of ``c`` in ordinary text after ``before``, which is empty at the start of a run."""
    kind = _kind(c)
    share = LETTERS[ord(c.lower()) - 97] / 100 if kind < 2 else 0.1 if kind == 2 else 0.25
    return math.log(share * (0.25 if not before else SAME_CLASS if kind == _kind(before) else (1 - SAME_CLASS) / 3))


ENCODING_CHARACTERS = ALPHABETS["base64"] + "-_"
LOG_SHARES = {(before, c): _log_share(before, c) for before in ("", *ENCODING_CHARACTERS) for c in ENCODING_CHARACTERS}


def encoding(run: str) -> str:
    """The narrowest encoding of a run of encoding characters."""
    used = set(run.replace("-", "+").replace("_", "/"))
    return next(name for name, letters in LETTER_SETS.items() if used <= letters)


def _normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str, alphabet: str) -> tuple[float, float, float]:
    """Two-sided p-values: uniform counts, runs about the middle, neighbour correlation."""
    size = len(alphabet)
    values = np.array([alphabet.index(c) for c in run.replace("-", "+").replace("_", "/")])
    n = len(values)
    chi = ((np.bincount(values, minlength=size) - n / size) ** 2).sum() * size / n
    spread = 2 / (9 * (size - 1))  # Wilson and Hilferty's normal form of chi-squared
    uniform = 0.5 * math.erfc((((chi / (size - 1)) ** (1 / 3)) - 1 + spread) / math.sqrt(2 * spread))
    high = values >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return uniform, 0.0, 0.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    variance = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
    centred = values - values.mean()
    together = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))
    return uniform, _normal_p((runs - mean) / math.sqrt(variance)), _normal_p((together + 1 / n) * math.sqrt(n))


def text_ratio(run: str, alphabet: str) -> float:
    """Log of how much likelier the run is under a uniform alphabet than as ordinary text."""
    log = 0.0
    for pair in zip(("", *run), run):
        log -= LOG_SHARES[pair]
    return log - len(run) * math.log(len(alphabet))


def random_runs(text: str, rate: float = 0.001, runs: list[re.Match] | None = None) -> list[tuple[int, int]]:
    """Places of runs that pass the tests at a false-discovery ``rate`` within the text.

    ``runs`` are the matches of ``ENCODED`` in the text, if they are known already.
    """
    runs, scored = list(ENCODED.finditer(text)) if runs is None else runs, []
    least = math.log(1 / rate)  # no run below this can be reported, however many there are
    for m in runs:
        alphabet = ALPHABETS[encoding(m[0])]
        ratio = text_ratio(m[0], alphabet)
        if ratio >= least and min(randomness(m[0], alphabet)) >= LEAST_P:
            scored.append((ratio, m.start(), m.end()))
    scored.sort(reverse=True)
    best = max((k for k, s in enumerate(scored, 1) if s[0] >= math.log(len(runs) / (k * rate))), default=0)
    return [(start, end) for _, start, end in scored[:best]]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in code points, in order; kind indexes ``KINDS``."""
    spans, runs = [], list(ENCODED.finditer(text))
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    # Hexadecimal runs lie within the longer runs of encoding characters.
    spans += [(m.start(), 2, m.end()) for run in runs for m in HEX.finditer(text, *run.span())]
    known = sorted(spans)
    for start, end in random_runs(text, runs=runs):
        if not any(a < end and b > start for a, _, b in known):
            spans.append((start, 3, end))
    return sorted(spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end), for every row.

    Places count code points, end exclusive, and are ordered by start, then kind as listed in
    ``KINDS``. The random kind never overlaps another. Null and empty texts have none; repeated
    rows stay repeated; other columns are ignored.
    """
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("secrets", ArrayType(span))])

    def run(batches):
        for batch in batches:
            found = [find_secrets(t.as_py() or "") for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = [s for spans in found for s in spans]
            columns = [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int64()),
                       pa.array([e for _, _, e in flat], pa.int64())]
            spans = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names=span.names))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
