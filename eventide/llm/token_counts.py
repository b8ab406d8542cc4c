"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character. Going
along the text, only the best score and its number of pieces are kept per position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: An unknown character scores so much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Parts of text whose counts a worker remembers before it starts anew.
REMEMBERED = 500_000


class Vocabulary(NamedTuple):
    """Pieces with their scores; ``bytes_known`` if unknown characters become their bytes."""

    scores: dict[str, float]
    bytes_known: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model that can stand for text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i))]
    return Vocabulary({model.IdToPiece(i): model.GetScore(i) for i in usual}, any(map(model.IsByte, range(len(model)))))


class Counter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.bytes_known = vocabulary.bytes_known
        # If no piece goes on past a word, words can be counted one by one.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores)
        self.known: dict[str, tuple[int, float]] = {}

    def best(self, text: str) -> tuple[int, float]:
        """Number of pieces and score of the best segmentation.

        Of equally good ones the piece that starts first wins, as in the public tokenizers.
        """
        scores, counts = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        strange: set[int] = set()

        def add_unknown(end: int, length: int) -> None:
            """Let the character before ``end`` be unknown if no piece is just that character."""
            if length == 1 or length and scores[end - 1] + self.unknown <= scores[end]:
                return
            scores[end] = scores[end - 1] + self.unknown
            strange.add(end)
            # Neighbouring unknown characters make one token unless bytes replace them.
            counts[end] = counts[end - 1] + (len(text[end - 1].encode()) if self.bytes_known else end - 1 not in strange)

        at = length = 0
        for end, (size, score) in self.automaton.iter(text):  # by end, the longest piece first
            end += 1
            if end != at:
                if at:
                    add_unknown(at, length)
                for missed in range(at + 1, end):
                    add_unknown(missed, 0)
                at, length = end, 0
            score += scores[end - size]
            if not length or score > scores[end]:
                scores[end], counts[end] = score, counts[end - size] + 1
            length = size
        if at:
            add_unknown(at, length)
        for missed in range(at + 1, len(text) + 1):
            add_unknown(missed, 0)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, tokens, total, spaces = self.known, 0, 0.0, ""
        for part in text[1:].split(SPACE):
            if not part:  # several spaces in a row belong to the next word
                spaces += SPACE
                continue
            if spaces:
                part, spaces = spaces + part, ""
            found = known.get(part)
            if found is None:
                found = known[part] = self.best(SPACE + part)
            tokens += found[0]
            total += found[1]
        if spaces:
            found = self.best(spaces)
            tokens, total = tokens + found[0], total + found[1]
        return tokens, total


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens, score) for every row of (doc_id, text).

    ``score`` is that of the best segmentation. Spaces become the vocabulary's space sign, and
    a text begins with one. Null and empty texts have no tokens. The vocabulary, some MB,
    goes to every task. Repeated rows are each counted; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array([x[0] for x in found], pa.int64()),
                                   pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "n_tokens", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, score double")


def count_tokens_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        read_vocabulary(os.path.join(folder, "piece_bpe_32k.model")))
