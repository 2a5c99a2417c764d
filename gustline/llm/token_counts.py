"""Counts the tokens that a unigram tokenizer would make of each text, without making them.

An Aho-Corasick automaton lists all pieces of the vocabulary in a word. A pass over them keeps, for each position, the
best score of a split up to there and its number of pieces. Pieces hold white space only in front, so words are split
apart from each other and a word's count is kept for the next time.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A character that no piece covers costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Of words whose counts are kept.
CACHED_CHARACTERS = 10_000_000



def read_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """Text pieces of a SentencePiece file with their scores. Control and byte pieces match no text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


class PieceCounter:
    """Number of pieces in the best split. An unknown character counts as its UTF-8 bytes.

    Among splits of equal score the tokenizer keeps the one it finds first, going through the text from the left: at
    each position that is the one with the longest last piece.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.characters = {piece for piece, _ in pieces if len(piece) == 1}
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        line = "" if any("\n" in piece for piece, _ in pieces) else "\n"  # a character in no piece parts words too
        self.words = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+|\n")
        self.known: dict[str, int] = {}
        self.room = CACHED_CHARACTERS

    def best_split(self, text: str) -> int:
        """Pieces in the best split of a text in which spaces are already replaced."""
        unknown = {i for i, c in enumerate(text) if c not in self.characters} if not self.characters.issuperset(text) else ()
        score, count, done = [0.0] + [-float("inf")] * len(text), [0] * (len(text) + 1), 0
        # Pieces come by their end, the longest first, so the first of equal splits is the one to keep.
        for last, (length, value) in self.automaton.iter(text):
            if unknown:
                self._pass_unknown(text, unknown, score, count, done, last)
                done = last
            total = score[last + 1 - length] + value
            if total > score[last + 1]:
                score[last + 1], count[last + 1] = total, count[last + 1 - length] + 1
        if unknown:
            self._pass_unknown(text, unknown, score, count, done, len(text))
        return count[-1]

    def _pass_unknown(self, text: str, unknown: set[int], score: list[float], count: list[int], first: int, last: int) -> None:
        """Let unknown characters stand alone where no longer piece covers them better."""
        for i in range(first, last):
            if i in unknown and score[i] + self.unknown > score[i + 1]:
                score[i + 1], count[i + 1] = score[i] + self.unknown, count[i] + len(text[i].encode("utf-8", "surrogatepass"))

    def count(self, text: str | None) -> int:
        """Pieces of a whole text, a space put before it. Null and empty texts have none."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        words = self.words.findall(text) if self.apart else [text]
        for word in set(words).difference(self.known):
            self.known[word] = self.best_split(word)
            self.room -= len(word)
        total = sum(map(self.known.__getitem__, words))
        if self.room < 0:
            self.known, self.room = {}, CACHED_CHARACTERS
        return total


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def with_token_counts(docs: DataFrame, pieces: tuple[tuple[str, float], ...], text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; an input column of that name is replaced."""
    pieces = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def count(texts):
        return pd.Series(map(_counter(pieces.value).count, texts), dtype="int64")

    return docs.withColumn(count_col, count(text_col))
