"""Ranked search by words against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from clickflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, items, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if doc_id is not None and _terms(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, counts in counted:
            m, score = 25 + 75 * counts.total() * n // total, 0
            for term in _terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def _ranked(spark, docs, items, k):
    found = lexical_search.rank_documents(
        spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"), k
    )
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("few_terms", [True, False])
@pytest.mark.parametrize("block", [7, 20_000])
def test_equals_scoring_every_document(spark, monkeypatch, block, few_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 5)
    if not few_terms:
        monkeypatch.setattr(lexical_search, "MOST_TERMS", 3)
    chance = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["Été", "İx", "K", "ſ", "a\x00b", "don't", "日本"]
    text = lambda n: " ".join(words[min(int(chance.paretovariate(0.6)) - 1, 206)] for _ in range(n))
    docs = [(i, text(chance.randint(1, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (None, "w1 w9"), (3, "w7 w9 w100"), *[(300 + i, "w5 w150 w151") for i in range(25)]]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "w150 W151 w150"), (23, " ".join(words))]
    assert _ranked(spark, docs, items, 10) == _expected(docs, items, 10)


def test_empty_tables(spark):
    assert _ranked(spark, [], [(1, "a")], 10) == []
    assert _ranked(spark, [(1, "a")], [], 10) == []
    assert _ranked(spark, [(1, None)], [(1, "a")], 10) == []
