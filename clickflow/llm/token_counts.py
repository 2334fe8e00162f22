"""Counting a unigram tokenizer's tokens without building them.

An Aho-Corasick automaton finds every vocabulary piece inside a word; dynamic
programming over the end positions carries only the best score and its number of
pieces.  Candidates for one end position are met from the longest piece to the
shortest and replaced only by a strictly better score, so ties fall as they do in the
`tokenizers` library's unigram model.
"""

from __future__ import annotations

import functools

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickflow.llm.batches import add_text_columns
from clickflow.llm.piece_encoding import MARK

UNKNOWN_PENALTY = 10.0  # an unknown character scores this much less than the worst piece
REMEMBERED_WORDS = 500_000  # per Python worker; then the memory starts afresh
REMEMBERED_LENGTH = 64


class TokenCounter:
    """Counts tokens of a unigram vocabulary with byte fallback; every word begins with a space mark."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.remembered: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Number of tokens on the best path through one word."""
        n = len(word)
        score, pieces = [0.0] * (n + 1), [0] * (n + 1)
        done = 0  # ends up to here have their best path

        def unknown(end: int, best: float | None, count: int) -> None:
            candidate = score[end - 1] + self.unknown
            if best is None or candidate > best:
                best, count = candidate, pieces[end - 1] + len(word[end - 1].encode())
            score[end], pieces[end] = best, count

        best, count, single = None, 0, False
        for last, (length, value) in self.pieces.iter(word):
            while done < last:  # all matches ending at done + 1 have been seen
                done += 1
                if single:
                    score[done], pieces[done] = best, count
                else:
                    unknown(done, best, count)
                best, count, single = None, 0, False
            start = last + 1 - length
            candidate = score[start] + value
            if best is None or candidate > best:
                best, count = candidate, pieces[start] + 1
            single = single or length == 1
        while done < n:
            done += 1
            if single:
                score[done], pieces[done] = best, count
            else:
                unknown(done, best, count)
            best, count, single = None, 0, False
        return pieces[n]

    def count(self, text: str) -> int:
        """Number of tokens of a text; an empty text has none."""
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if not words[0]:
            words = words[1:]  # the text begins with a space, so no mark is put before it
        known = self.remembered
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        total = 0
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.count_word(MARK + word)
                if len(word) <= REMEMBERED_LENGTH:
                    known[word] = found
            total += found
        return total


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(rows: DataFrame, vocabulary: list[tuple[str, float]], text_col: str = "text") -> DataFrame:
    """Replace the text by `n_tokens` (long), its number of unigram tokens.

    `vocabulary` lists (piece, score) and must hold the 256 byte pieces, which stand
    for unknown characters.  Null and empty texts have no tokens.  Repeated rows stay;
    other columns pass through, but for one named `n_tokens`.
    """
    frozen = tuple(vocabulary)

    def compute(texts: list[str]) -> list[pa.Array]:
        counter = _counter(frozen)
        return [pa.array([counter.count(t) for t in texts], pa.int64())]

    return add_text_columns(rows, text_col, [T.StructField("n_tokens", T.LongType())], compute, keep_text=False)


def read_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [(library.id_to_piece(i), library.get_score(i)) for i in range(library.get_piece_size())]
