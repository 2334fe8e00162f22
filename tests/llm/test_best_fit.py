"""Packing into few sequences: ids, places and the number of sequences."""

import itertools
import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from clickflow.llm import best_fit


def test_fullest_combination_equals_trying_all():
    chance = random.Random(1)
    for _ in range(200):
        lengths = [chance.randint(1, 30) for _ in range(chance.randint(0, 8))]
        room = chance.randint(0, 60)
        stock = {n: lengths.count(n) for n in lengths}
        found = best_fit.fullest_combination(stock, room)
        sums = [sum(c) for size in range(len(lengths) + 1) for c in itertools.combinations(lengths, size)]
        assert sum(n * used for n, used in found.items()) == max(s for s in sums if s <= room)
        assert all(used <= stock[n] for n, used in found.items())


def _fewest_possible(stock, capacity):
    """A lower bound: documents over half the capacity never share, and short ones only fill the room they leave."""
    bounds = []
    for short in range(capacity // 2 + 1):
        alone = sum(n for length, n in stock.items() if length > capacity // 2)
        room = sum((capacity - length) * n for length, n in stock.items() if capacity // 2 < length <= capacity - short)
        rest = sum(length * n for length, n in stock.items() if short <= length <= capacity // 2)
        bounds.append(alone + max(0, -(-(rest - room) // capacity)))
    return max(bounds)


def test_plan_gives_every_document_a_place_of_its_own():
    chance = random.Random(2)
    stock = {chance.randint(1, 99): chance.randint(1, 500) for _ in range(60)}
    plan, sequences = best_fit.plan_sequences(stock, 100)
    used = np.zeros((sequences, 100), int)
    for length, count in stock.items():
        rows = [tuple(r) for r in plan[length]]
        for (first, each, sequence, offset), following in zip(rows, [r[0] for r in rows[1:]] + [count]):
            for n in range(following - first):
                at = offset + n % each * length
                used[sequence + n // each, at : at + length] += 1
    assert used.max() == 1 and used.sum() == sum(n * count for n, count in stock.items())
    filled = used.sum(axis=1)
    assert all(row[:n].all() for row, n in zip(used, filled))  # without gaps
    assert sequences <= 1.02 * _fewest_possible(stock, 100)


@pytest.mark.parametrize("capacity", [8, 64])
def test_pieces_hold_the_ids_of_whole_texts(spark, capacity):
    texts = ["", None, "one", "It's  <|endoftext|> THE end.\n\tÉa b 'sun' é 123", "word " * 100, "x" * 500, "日本語 ŽIVOT", *["same text"] * 30]
    docs = spark.createDataFrame([(i % 5 if i > 20 else i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = best_fit.pack_best_fit(spark, docs.repartition(3), best_fit.read_tokenizer(), capacity).collect()
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts)
    lengths, whole, sequences = [len(ids) for ids in wanted], {}, {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 and p.start == p.piece * capacity
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id == 5:
            whole[p.piece] = np.frombuffer(bytes(p.ids), "<u4").tolist()
    assert sum((whole[n] for n in sorted(whole)), []) == library.encode("x" * 500, add_special_tokens=False).ids + [0]
    assert sorted(itertools.chain(*[np.frombuffer(bytes(p.ids), "<u4").tolist() for p in pieces])) == sorted(itertools.chain(*wanted))
    assert sum(p.piece == 0 for p in pieces) == len(texts)
    assert len(pieces) == sum(-(-n // capacity) for n in lengths)
    for places in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(places))]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_best_fit(spark, docs, best_fit.read_tokenizer()).agg(F.count("*")).first()[0] == 0
