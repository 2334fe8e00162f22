"""Near duplicates, fingerprints, nearest vectors and quality on rows built here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import jobs, near_duplicates, nearest_vectors, quality, simhash


def bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_signatures_estimate_the_weighted_similarity():
    rng = random.Random(2)
    texts = []
    for _ in range(30):
        words = [rng.choice("abcdefghij") + str(rng.randrange(30)) for _ in range(150)] * rng.choice([1, 2, 3])
        texts += [" ".join(words), " ".join(words[: len(words) * 2 // 3])]
    signed = near_duplicates.signatures(*near_duplicates.shingle_bags(texts), len(texts))
    errors = []
    for i in range(0, len(texts), 2):
        a, b = bag(texts[i]), bag(texts[i + 1])
        errors.append((signed[i] == signed[i + 1]).mean() - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.15


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one", "One!", "two words"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 9):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(120)] = f"x{rng.randrange(999)}"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_classes(spark, docs).collect()
    plain = [bag((t or "").replace("!", "")) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            if label[i] != label[j] and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                label = [label[j] if x == label[i] else x for x in label]
    expected = {frozenset(i for i, x in enumerate(label) if x == own) for own in label}
    found = {}
    for r in rows:
        found.setdefault(r.class_id, set()).add(r.doc_id)
    assert {frozenset(v) for v in found.values()} == expected
    assert sorted(r.doc_id for r in rows if r.is_first) == sorted(found)
    assert near_duplicates.near_duplicate_classes(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1500, 7])
def test_links_away_from_the_centres_are_found(spark, monkeypatch, block):
    """Many texts around one original, most of them too far from each other to be linked."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(120):
        changed = list(words)
        for at in rng.sample(range(150), 3):
            changed[at] = f"x{i}_{at}"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(spark, docs).select("class_id").distinct().count()
    bags = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if label[i] != label[j] and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                label = [label[j] if x == label[i] else x for x in label]
    assert 1 < found == len(set(label)) < len(texts)


def test_fingerprints(spark):
    rng = random.Random(4)
    long = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", "one", "a b c", "A, b c!", " ".join(long), " ".join(long[:380] + ["new"] * 3), " ".join(reversed(long))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in simhash.fingerprints(docs.union(docs), ["doc_id"]).collect()}
    assert got[0] == got[1] and got[3] == got[4] and len(set(got.values())) == 6

    def differing(a, b):
        return bin(int(a, 16) ^ int(b, 16)).count("1")

    assert differing(got[5], got[6]) < 25 < differing(got[5], got[7])
    pair = spark.createDataFrame([(got[5], got[7])], "a string, b string")
    assert pair.select(simhash.distance(F.col("a"), F.col("b"))).first()[0] == differing(got[5], got[7])


@pytest.mark.parametrize("radius", [0, 3, 10, 24])
def test_close_fingerprints_equal_brute_force(spark, radius):
    rng = random.Random(6)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = [b ^ sum(1 << bit for bit in rng.sample(range(128), n)) for b in base for n in (0, 1, 3, 4, 6, 12, 20)]
    prints = spark.createDataFrame([(i, f"{v:032x}") for i, v in enumerate(values)], "doc_id long, fingerprint string")
    found = simhash.find_close(prints.where("doc_id % 2 = 0"), prints, "doc_id", radius=radius)
    expected = {
        (i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i % 2 == 0 and i != j and bin(a ^ b).count("1") <= radius
    }
    assert sorted((r.query_id, r.doc_id) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("count,recall", [(30, 1.0), (4000, 0.9)])
def test_nearest_vectors_against_brute_force(spark, count, recall):
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(12, 24))
    vectors = centres[random_state.integers(12, size=count)] + random_state.normal(size=(count, 24)) * 0.6
    odd = [(count, None), (count + 1, [0.0] * 24), (count + 2, [float("nan")] * 24), (count + 3, [None] * 24), (None, [1.0] * 24), (count + 4, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors.nearest_vectors(spark, rows, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = total = 0
    for query in range(0, count, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.argsort(-scores, kind="stable") if i != query][:10]
        own = found[query]
        assert sorted(own) == list(range(1, 11)) and all(abs(scores[i] - s) < 1e-9 for i, s in own.values())
        hits, total = hits + len(set(best) & {i for i, _ in own.values()}), total + 10
    assert hits / total >= recall


def test_training_rows_are_bounded_where_an_id_repeats(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 2, "word " * (i // 4 + 1)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    fitted = []
    monkeypatch.setattr(quality, "fit_rules", lambda x, y, features: fitted.append(len(y)))
    quality.train(docs, labels, rows=50)
    quality.train(docs, labels, rows=1000)
    assert fitted == [50, 200]


def test_quality_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = jobs.read(spark, tables, "labels").where("quality IS NOT NULL")
    scored = jobs.quality_scores(spark, tables).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
