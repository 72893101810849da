"""Count the tokens of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic programming
carries the best score and its number of pieces to each place. Ties fall as in the
tokenizer: of equally good paths to a place, the one whose last piece is longest wins. A
character that no piece covers alone may also be spelled in bytes, at a penalty.
"""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 300_000


class PieceCounter(dict):
    """Number of pieces by word, without the space mark that leads it; emptied when full."""

    def __init__(self, pieces: dict[str, float], least: float | None = None):
        """``least``: the lowest score of the whole vocabulary, special pieces included."""
        super().__init__()
        self.unknown = (min(pieces.values(), default=0.0) if least is None else least) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        count = self[word] = self.pieces(SPACE + word)
        return count

    def pieces(self, word: str) -> int:
        """Pieces on the best path through a word."""
        best, count = [0.0], [0]
        matches = self.matches.iter(word) if len(self.matches) else iter(())
        end, found = next(matches, (len(word), None))
        for at, char in enumerate(word):
            top, pieces = None, 0
            while end == at:
                size, score = found
                reached = best[at + 1 - size] + score
                if top is None or reached > top:
                    top, pieces = reached, count[at + 1 - size] + 1
                end, found = next(matches, (len(word), None))
            if char not in self.single and (top is None or best[at] + self.unknown > top):
                top, pieces = best[at] + self.unknown, count[at] + len(char.encode("utf-8", "replace"))
            best.append(top)
            count.append(pieces)
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; every space starts a word, and so does the text."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.__getitem__, words if words[0] else words[1:]))


def read_pieces(path: str) -> tuple[dict[str, float], float]:
    """Scores of the pieces that text can match, and the least score of all."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    return scores, min((model.get_score(i) for i in ids), default=0.0)


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every whole text; null and empty texts have 0.

    ``vocabulary`` is a file of scored pieces, read by the caller's process and sent to the
    executors. Repeated rows stay repeated; other columns are ignored.
    """
    parts = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary or default_pieces()))
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_tokens", LongType())])

    def run(batches):
        counter = PieceCounter(*parts.value)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py() or "") for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
