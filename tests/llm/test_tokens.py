"""Encoding, counting and packing, compared with the tokenizer libraries."""

import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from clickflow.llm import packing, piece_encoding, token_counts

# Made-up texts with the oddities that tokenizers treat specially.
TEXTS = [
    None, "", " ", "   ", "plain words, twice; plain words", "  two  spaces   and a tab\t ", "line\nbreak\r\n\r\n  indented",
    "漢字 テスト 😀😀 é́ ñandú", "▁ mark ▁▁x", "<s> </s> <|endoftext|> <0x41>", "x" * 3000, "it's we'll 12345 ---==", "\x00\x1f\x85  a",
    "word " * 5000,
]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, ids string")


def test_ids_and_decoded_text_equal_the_library(spark):
    model = piece_encoding.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_encoding.encode_texts(table(spark), model, decode=True).collect()
    assert len(rows) == len(TEXTS) + 3
    for row in rows:
        expected = library.encode((TEXTS + TEXTS)[row.doc_id] or "")
        assert row.ids == expected
        assert row.decoded == library.decode(expected)


def test_merging_needs_no_correction():
    encoder = piece_encoding.PieceEncoder(piece_encoding.read_model())
    encoder.encode([t or "" for t in TEXTS])
    assert encoder.corrected == 0


def test_counts_equal_the_unigram_tokenizer(spark):
    vocabulary = token_counts.read_vocabulary(piece_encoding.read_model())
    library = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    for row in token_counts.count_tokens(table(spark), vocabulary).collect():
        assert row.n_tokens == len(library.encode((TEXTS + TEXTS)[row.doc_id] or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("length", [2048, 7])
def test_pieces_join_to_the_tokenizers_ids(spark, length):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(spark, table(spark).repartition(3), packing.read_ranks(), length=length).collect()
    for doc in range(len(TEXTS) + 3):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == library.encode((TEXTS + TEXTS)[doc] or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sequences[s] == length for s in range(len(sequences) - 1))


def test_empty_tables_give_no_rows(spark):
    empty = table(spark).limit(0)
    assert packing.pack(spark, empty, packing.read_ranks()).count() == 0
    assert piece_encoding.encode_texts(empty, piece_encoding.read_model()).count() == 0
