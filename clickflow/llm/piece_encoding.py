"""Encoding text with merge-type SentencePiece vocabularies, and decoding it.

The encoder keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they would form (the leftmost first among equals), merges the best pair, and
adds the pairs the new symbol makes with its neighbours.  No piece of such a
vocabulary has a space mark after another character, so merges never cross from one
word into the next: words are encoded separately and remembered.  Each batch of new
words is checked against the sentencepiece library, whose ids win where they differ.
"""

from __future__ import annotations

import functools
import heapq
import math
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickflow.llm.batches import add_text_columns

MARK = "▁"  # stands for a space inside pieces
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED_WORDS = 1_000_000  # per Python worker; then the memory starts afresh
REMEMBERED_LENGTH = 64  # longer words are rarely seen again
SHORT_WORD = 40


class PieceEncoder:
    """Encodes and decodes text as a merge-type SentencePiece model does, without begin or end ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.pieces = {
            self.library.id_to_piece(i): (-self.library.get_score(i), i) for i in range(size) if not special[i]
        }
        self.scores = {piece: score for piece, (score, _) in self.pieces.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that reach across a space, so words can't be encoded separately")
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.remembered: dict[str, bytes] = {}
        self.corrected = 0

    def merge(self, word: str) -> list[int]:
        """Ids of one word by merging from the agenda."""
        symbols = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        ids = []
        for symbol in symbols:
            found = self.pieces.get(symbol)
            if found:
                ids.append(found[1])
            else:
                ids.extend(self.bytes[b] for b in symbol.encode())
        return ids

    def _merge_short(self, word: str) -> list[str]:
        """The symbols left of a short word: its agenda is a plain list, one score for each pair, so looking it through is cheap."""
        score, never = self.scores.get, math.inf
        symbols = list(word)
        agenda = [score(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < never:
            at = agenda.index(best)  # the leftmost among equals
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = score(symbols[at - 1] + symbols[at], never)
            if at < len(agenda):
                agenda[at] = score(symbols[at] + symbols[at + 1], never)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The symbols left of a long word, whose agenda is a heap."""
        pieces = self.pieces
        symbols: list[str] = list(word)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            found = pieces.get(symbols[i] + symbols[i + 1])
            if found:
                agenda.append((found[0], i, i + 1, 2))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, length = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two was merged with another neighbour
            symbols[left] += symbols[right]
            symbols[right] = ""
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                found = pieces.get(symbols[left] + symbols[following])
                if found:
                    heapq.heappush(agenda, (found[0], left, following, length + len(symbols[following])))
            previous = before[left]
            if previous >= 0:
                found = pieces.get(symbols[previous] + symbols[left])
                if found:
                    heapq.heappush(agenda, (found[0], previous, left, length + len(symbols[previous])))
        return [symbol for symbol in symbols if symbol]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words, check them against the library, and return their ids as 32-bit integers."""
        checked = self.library.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        found = {}
        for word, expected in zip(words, checked):
            ids = self.merge(word)
            if ids != expected and word != MARK:  # the library gives an empty text no mark
                self.corrected += 1
                ids = expected
            found[word] = array("i", ids).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers; an empty text has none."""
        known = self.remembered
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = [WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        learned = self.learn([w for w in set().union(*split) if w not in known])
        known.update(learned)
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in learned:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return encoded

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model's bytes, by default `piece_bpe_32k.model` in the folder `TOKENIZER_DIR` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(rows: DataFrame, model: bytes, text_col: str = "text", decode: bool = False) -> DataFrame:
    """Replace the text by `ids` (array of int) and, with `decode=True`, the text `decoded` from them.

    Null and empty texts have an empty array and decode to an empty string.  Repeated
    rows stay; other columns pass through, but for ones named `ids` or `decoded`.
    """
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    if decode:
        fields.append(T.StructField("decoded", T.StringType()))

    def compute(texts: list[str]) -> list[pa.Array]:
        encoder = _encoder(model)
        encoded = encoder.encode(texts)
        offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype("int32")
        values = pa.array(np.frombuffer(b"".join(encoded), dtype="int32"))
        out = [pa.ListArray.from_arrays(pa.array(offsets), values, type=pa.list_(pa.field("element", pa.int32(), False)))]
        if decode:
            out.append(pa.array([encoder.decode(np.frombuffer(e, dtype="int32").tolist()) if e else "" for e in encoded], pa.string()))
        return out

    return add_text_columns(rows, text_col, fields, compute, keep_text=False)
