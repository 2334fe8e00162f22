"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a bag of shingles, runs of five words, each weighing as often as it occurs.
Every shingle drives Poisson processes over intervals of weight that double in size; a
process's points fall on random places of the signature, and each place keeps the earliest
point that lies within the shingle's weight.  Two documents agree in a place with the
probability of their weighted Jaccard similarity.  A document's points are drawn in order
of time and only until none can enter the signature any more, which takes far fewer
draws than a hash per shingle and place.

Bands of the signature put documents into buckets.  In each bucket all members are first
compared with two of them: with the most typical member, the one that meets most documents
over all its buckets, and with a random one.  Exact overlaps of the shingle bags decide,
and documents linked directly or through others form a class.  That settles nearly all
buckets.  Where other members are still of different classes, the bucket's overlaps are
counted in blocks of bounded size, and only links that join two classes leave a block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.batches import text_slices
from clickflow.session import new_run_dir, shared_root

SHINGLE_WORDS = 5
PLACES = 256
BAND_PLACES = 8  # 32 bands: a pair at 0.8 shares none in 0.3 % of cases, at 0.85 in 0.01 %
SIMILARITY = 0.8
BLOCK_TEXTS = 1_500  # two blocks meet in one task
BLOCK_MEMBERS = 4_000_000
BLOCK_COLUMNS = 2_048  # shingles counted at a time

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text by (text, shingle): text number, 64-bit hash, count.

    A text of fewer than five words is one shingle, and so is an empty one.
    """
    words = [_WORD.findall(t.lower()) or [""] for t in texts]
    sizes = np.array([len(w) for w in words])
    flat = np.array([w for of_text in words for w in of_text], dtype=object)
    hashed = pd.util.hash_array(flat, categorize=True).astype(np.uint64)
    ends = np.cumsum(sizes)
    firsts = ends - sizes
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[text]
    shingle = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < ends[text]
        word = np.where(inside, hashed[np.minimum(at + k, len(hashed) - 1)], np.uint64(k))
        shingle = _mix(shingle * _STEP + word)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])
    return text[new], shingle[new], np.diff(np.r_[new, len(text)])


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """BagMinHash signatures: the time of the earliest point for each text and place."""
    earliest = np.full(n_texts * PLACES, np.inf)
    # One process for each interval of weight that a shingle reaches into: (0, 1], (1, 2], (2, 4], ...
    levels = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))).astype(int) + 1, 1)
    owner = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(below, 1.0)
    doc, weight = text[owner], count[owner].astype(float)
    state = _mix(shingle[owner] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(owner))
    rounds = 0
    while len(doc):
        state = state + _STEP
        drawn = _mix(state)
        time = time - np.log(((drawn >> np.uint64(24)) + np.uint64(1)) / 2.0**40) / width
        height = below + np.floor(((drawn >> np.uint64(8)) & np.uint64(0xFFFF)) / 65536 * width) + 1
        counts_here = height <= weight
        place = doc * PLACES + (drawn & np.uint64(PLACES - 1)).astype(np.int64)
        np.minimum.at(earliest, place[counts_here], time[counts_here])
        rounds += 1
        if rounds < 4 or rounds % 8 == 0:
            latest = earliest.reshape(n_texts, PLACES).max(axis=1)
            open_ = time < latest[doc]
            doc, weight, state, time, below, width = (x[open_] for x in (doc, weight, state, time, below, width))
    return earliest.reshape(n_texts, PLACES)


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text a hash of its bag and its band values; and all bags' members with their offsets.

    The k-th occurrence of a shingle is a member of its own, so the overlap of two bags is
    the number of common members.
    """
    text, shingle, count = shingle_bags(texts)
    earliest = signatures(text, shingle, count, len(texts))
    bits = earliest.view(np.uint64).reshape(len(texts), PLACES // BAND_PLACES, BAND_PLACES)
    bands = np.zeros(bits.shape[:2], np.uint64)
    for k in range(BAND_PLACES):
        bands = _mix(bands * _STEP + bits[:, :, k])
    owner = np.repeat(np.arange(len(text)), count)
    occurrence = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    member = _mix(shingle[owner] + occurrence.astype(np.uint64) * _STEP)
    offsets = np.r_[0, np.cumsum(np.bincount(text[owner], minlength=len(texts)))]
    bag = np.add.reduceat(_mix(member), offsets[:-1])
    return bag.view(np.int64), bands.view(np.int64), (member >> np.uint64(32)).astype(np.uint32).view(np.int32), offsets


def _described(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Each row's number, bag hash, bands, members and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in text_slices(texts):
                bag, bands, members, offsets = describe(texts[start:end])
                n = end - start
                band_ends = pa.array(np.arange(n + 1, dtype=np.int32) * bands.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, n),
                        pa.array(np.arange(row, row + n)),
                        pa.array(bag),
                        pa.ListArray.from_arrays(band_ends, pa.array(bands.ravel())),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(members)),
                        pa.array(np.diff(offsets)),
                    ],
                    names=["key", "row", "bag", "bands", "members", "n_members"],
                )
                row += n

    kind = docs.schema[key_col].dataType.simpleString()
    return docs.select(f"`{key_col}`", f"`{text_col}`").mapInArrow(
        run, f"key {kind}, row bigint, bag bigint, bands array<bigint>, members array<int>, n_members bigint"
    )


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node of each connected component, from links (a, b): rows of (node, class_node).

    Labels spread over links and then jump to their own label, so the number of rounds
    grows with the logarithm of a component's diameter.  Nodes without links are absent.
    """
    shared_root(spark)
    both = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b").checkpoint()
    nearest = both.groupBy("a").agg(F.min("b").alias("b"))
    labels = nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("label")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        its = labels.select(F.col("node").alias("at"), F.col("label").alias("beyond"))
        moved = spread.join(its, F.col("label") == F.col("at")).select("node", "old", F.least("label", "beyond").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("class_node"))


def class_links(classes: np.ndarray, members: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of classes, the smaller first, that a pair of near-duplicate texts connects.

    `members` holds the bags one after another, `sizes` their lengths.  The overlaps of all
    texts are a product of 0/1 matrices, summed over the shingles that texts share.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(members, kind="stable")
    owner, shingle = owner[order], members[order]
    column = np.cumsum(np.r_[False, shingle[1:] != shingle[:-1]])
    shared = np.bincount(column) > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    overlap = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(shared.sum()), BLOCK_COLUMNS):
        low, high = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        texts, at = np.unique(owner[low:high], return_inverse=True)
        held = np.zeros((len(texts), BLOCK_COLUMNS), np.float32)
        held[at, column[low:high] - start] = 1
        overlap[np.ix_(texts, texts)] += held @ held.T
    links = [np.zeros((0, 2), np.int64)]
    for i, common in enumerate(overlap):
        common = common.astype(float)
        near = (common >= similarity * (sizes[i] + sizes - common)) & (classes > classes[i])
        others = np.unique(classes[near])
        links.append(np.column_stack([np.full(len(others), classes[i]), others]))
    return np.unique(np.concatenate(links), axis=0)


def _links_left(shared: DataFrame, centres: DataFrame, classes: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between classes that comparing with the centres of buckets has not found."""
    others = (
        shared.join(centres, ["band", "value"])
        .where("node <> typical AND node <> random")
        .join(classes, "node", "left")
        .select("band", "value", "node", "n_members", F.coalesce("class_node", "node").alias("class_node"))
    )
    # Several bands may gather the same texts; one of these buckets will do.
    unsettled = (
        others.groupBy("band", "value")
        .agg(
            F.min("class_node").alias("least"),
            F.max("class_node").alias("most"),
            F.bit_xor(F.xxhash64("node")).alias("texts"),
            F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_members") / BLOCK_MEMBERS).alias("blocks"),
        )
        .where("least <> most")
        .groupBy("texts")
        .agg(F.min(F.struct("band", "value", F.ceil("blocks").cast("int").alias("blocks"))).alias("bucket"))
        .select("bucket.*")
    )
    # Each block of a bucket meets each other one; a single block meets an empty one.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        others.join(unsettled, ["band", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(2)) - 1)))
        .where("own <> other")
        .select("band", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "class_node")
    )

    def compare(block: pa.Table) -> pa.Table:
        members = block["members"].combine_chunks()
        sizes = members.value_lengths().to_numpy(zero_copy_only=False)
        links = class_links(block["class_node"].to_numpy(), members.flatten().to_numpy(), sizes, similarity)
        return pa.table([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    held = dealt.join(bags.select(F.col("row").alias("node"), "members"), "node")
    found = held.select("band", "value", "low", "high", "class_node", "members").groupBy("band", "value", "low", "high")
    return found.applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicate_classes(
    spark: SparkSession, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The class of every row: its key, `class_id` (a key of the class) and `is_first`.

    Texts with equal shingles are in one class, and so are texts whose bags of shingles
    overlap by at least `similarity`, or that such links connect.  Exactly one row of each
    class, the one whose key is `class_id`, is `is_first`; the rest are its duplicates.  Null texts count as
    empty, and all empty texts are one class.  Repeated rows are duplicates of each other.
    An empty table gives no rows; other columns are left out.
    """
    path = new_run_dir(spark, "near_duplicates")
    _described(docs, key_col, text_col).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    # Equal bags become one node, so copies go no further.
    nodes = rows.groupBy("bag").agg(F.min("row").alias("node"))
    banded = rows.select("row", "bands", "n_members").join(nodes.select("node"), F.col("row") == F.col("node"), "left_semi")
    entries = banded.select(F.col("row").alias("node"), "n_members", F.posexplode("bands").alias("band", "value"))
    # Each bucket's members are compared with its most typical one and a random one.
    sizes = entries.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared_path = new_run_dir(spark, "near_duplicates")
    entries.join(sizes, ["band", "value"]).write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    typical = shared.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = shared.join(typical, "node")
    centres = ranked.groupBy("band", "value").agg(
        F.max_by("node", F.col("met") * 1024 + F.pmod(F.xxhash64("node"), F.lit(1024))).alias("typical"),
        F.min_by("node", F.xxhash64("node", "band")).alias("random"),
    )
    pairs = (
        shared.join(centres, ["band", "value"])
        .select("node", F.explode(F.array("typical", "random")).alias("centre"))
        .where("node <> centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )
    # Merged at every size: whether the nodes could be broadcast would depend on how many there are.
    met = shared.select("node").distinct().hint("merge")
    members = rows.select("row", "members").join(met, F.col("row") == F.col("node"), "left_semi")
    bags_path = new_run_dir(spark, "near_duplicates")
    members.write.option("compression", "zstd").parquet(bags_path)
    bags = spark.read.parquet(bags_path)
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = (
        pairs.join(bags.select(F.col("row").alias("a"), F.col("members").alias("of_a")), "a")
        .join(bags.select(F.col("row").alias("b"), F.col("members").alias("of_b")), "b")
        .where(common >= F.lit(similarity) * (F.size("of_a") + F.size("of_b") - common))
        .select("a", "b")
    )
    linked = components(spark, links)
    joined = components(spark, _links_left(shared, centres, linked, bags, similarity))
    wider = joined.select(F.col("node").alias("class_node"), F.col("class_node").alias("wider_node"))
    classes = (
        nodes.join(linked, "node", "left")
        .withColumn("class_node", F.coalesce("class_node", "node"))
        .join(wider, "class_node", "left")
        .select("bag", F.coalesce("wider_node", "class_node").alias("class_row"))
    )
    placed = rows.select("key", "row", "bag").join(classes, "bag")
    names = rows.select(F.col("row").alias("class_row"), F.col("key").alias("class_id"))
    return placed.join(names, "class_row").select(
        F.col("key").alias(key_col), "class_id", (F.col("row") == F.col("class_row")).alias("is_first")
    )
