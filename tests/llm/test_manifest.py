"""The dataset manifest against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clickflow.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _root_and_siblings(digests):
    siblings, below = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i, leaves in enumerate(below):
            run = i - i % 3
            for leaf in leaves:
                siblings[leaf] += "".join(digests[run:i] + digests[i + 1 : run + 3])
        below = [sum(below[i : i + 3], []) for i in range(0, len(below), 3)]
        digests = [_hash(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], siblings


def _build(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return manifest.build_manifest(spark, docs, manifest.row_digest("doc_id", "source", "text"))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 1, "a": 28, "é": 3}, {"a": 1, "b": 1, "c": 1, "d": 1}])
def test_equals_the_plain_version(spark, sizes):
    rows = [(i, source, None if i == 2 else f"text\n{i}" * i, "x") for source, n in sizes.items() for i in range(n)]
    expected, subroots, groups = {}, [], sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    for source in groups:
        leaves = [_leaf(*row[:3]) for row in sorted((r for r in rows if r[1] == source), key=lambda r: r[0])]
        subroot, siblings = _root_and_siblings(leaves)
        subroots.append(subroot)
        expected.update({(source, i): [leaf, subroot, below] for i, (leaf, below) in enumerate(zip(leaves, siblings))})
    root, above = _root_and_siblings(subroots)
    found = _build(spark, rows).select("*", manifest.folded("leaf", "siblings").alias("folded"), manifest.siblings_text("siblings").alias("proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        leaf, subroot, below = expected[r.source, r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root)
        assert r.proof == below + above[groups.index(r.source)]


def test_a_changed_row_is_found_and_storage_does_not_matter(spark):
    rows = [(i % 7, "a", f"text {i % 9}", None) for i in range(40)]  # repeated ids and repeated rows
    found = _build(spark, rows)
    changed = found.select((manifest.folded(F.sha2(F.concat("leaf", F.lit("x")), 256), "siblings") == F.col("root")).alias("same"))
    assert not any(r.same for r in changed.collect())
    assert {r.root for r in found.collect()} == {r.root for r in _build(spark, rows[::-1]).collect()}
    assert len(found.collect()) == 40


def test_empty_table(spark):
    assert _build(spark, []).collect() == []
