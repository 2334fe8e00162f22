"""Approximate nearest vectors by inner product, with an adaptive scan of dimensions.

Vectors lie in lists around centroids learned on a bounded sample, and a query scans the
lists nearest to it.  A further dimension gives all vectors one length, which turns the
largest inner product into the smallest distance.  Vectors are rotated at random, so any
few dimensions estimate the whole distance: the scan adds up distances one block of
columns at a time and abandons candidates whose partial distance makes it improbable
that they are among the nearest.  Those that remain are scored exactly.  The nearest few
lists of a query are searched first; the score of the last of its best candidates so far
goes with it into the others, which return only what is better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

SAMPLE = 20_000  # vectors that centroids and the number of scanned lists are learned on
LIST_VECTORS = 500  # aimed at for each list
MOST_LISTS = 4096
COLUMNS = 16  # dimensions added between two tests
DOUBT = 2.1  # the higher, the fewer near vectors are abandoned by mistake
FIRST_LISTS = 4  # a query's nearest lists, searched before the others
BLOCK_VECTORS = 20_000  # most vectors and most queries of a list that meet in one task
BLOCK_QUERIES = 2_000


def _matrix(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


@dataclass(frozen=True)
class Lists:
    """Centroids, in the rotated space where all vectors have the same length."""

    rotation: np.ndarray
    length: float
    centroids: np.ndarray
    scanned: int

    @property
    def dimensions(self) -> int:
        return len(self.rotation) - 1

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def distances(self, placed: np.ndarray) -> np.ndarray:
        return (self.centroids**2).sum(axis=1) - 2 * placed @ self.centroids.T


def learn_lists(sample: np.ndarray, length: float, lists: int, k: int) -> Lists:
    """K-means centroids, and as many scanned lists as reach nearly all true neighbours in the sample."""
    random = np.random.default_rng(0)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    model = Lists(rotation, length, np.zeros((1, len(rotation))), 1)
    placed = model.place(sample)
    lists = max(1, min(lists, len(sample) // 8))
    centroids = placed[random.choice(len(placed), lists, replace=False)]
    for _ in range(12):
        nearest = Lists(rotation, length, centroids, 1).distances(placed).argmin(axis=1)
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, placed)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    model = Lists(rotation, length, centroids, 1)
    home = model.distances(placed).argmin(axis=1)
    tried = random.choice(len(sample), min(500, len(sample)), replace=False)
    near = np.argsort(-(sample[tried] @ sample.T), axis=1)[:, 1 : k + 1]
    order = np.argsort(np.argsort(model.distances(model.place(sample[tried], query=True)), axis=1), axis=1)
    ranks = np.take_along_axis(order, home[near], axis=1)
    scanned = int(np.quantile(ranks, 0.98)) + 1 if ranks.size else 1
    return Lists(rotation, length, centroids, scanned)


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int, limit: float = np.inf) -> np.ndarray:
    """Rows that may be among the `k` nearest to a query and within a squared distance; `blocks` hold the columns of all rows."""
    width = sum(b.shape[1] for b in blocks)
    starts = np.cumsum([0, *(b.shape[1] for b in blocks)])
    first = min(len(blocks[0]), 4 * k) if limit == np.inf else 0
    whole = sum(((b[:first] - query[s : s + b.shape[1]]) ** 2).sum(axis=1) for b, s in zip(blocks, starts))
    if first >= k:
        limit = np.partition(whole, k - 1)[k - 1]
    limit = limit * (1 + 1e-9) + 1e-12
    left = np.arange(first, len(blocks[0]))
    partial = np.zeros(len(left))
    for block, start in zip(blocks, starts):
        if not len(left):
            break
        seen = start + block.shape[1]
        partial += ((block[left] - query[start:seen]) ** 2).sum(axis=1)
        allowed = limit if seen == width else limit * seen / width * (1 + DOUBT / np.sqrt(seen)) ** 2
        stays = partial <= allowed
        left, partial = left[stays], partial[stays]
    return np.r_[np.arange(first), left]


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The `k` nearest other rows found for each query row: query_id, rank (from 1), the id column, score.

    `is_query` selects queries by the columns of `vectors`.  The score is the inner product
    of the original vectors in double precision; equal scores go by the smaller id.  Null
    and zero vectors, vectors with null or non-finite components or with another number of
    dimensions than most take no part, nor do rows without an id.  Rows with repeated ids
    are rows of their own.  With too few other rows all are returned; an empty table gives none.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query")).where(
        F.col("id").isNotNull() & sound
    )
    squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    shapes = usable.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(squared)).alias("length"))
    shape = shapes.orderBy(F.desc("n"), "size").first()
    result = f"query_id bigint, rank int, `{id_col}` bigint, score double"
    if shape is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("vector") == shape["size"])
    chosen = usable.select("vector", F.xxhash64("id", "vector").alias("h")).orderBy("h").limit(SAMPLE).toPandas()
    lists = min(MOST_LISTS, max(1, shape["n"] // LIST_VECTORS))
    model = learn_lists(np.stack(chosen["vector"].to_numpy()), shape["length"], lists, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                home = model.distances(model.place(_matrix(batch.column(1), model.dimensions))).argmin(axis=1)
                rows = pa.array(np.arange(row, row + batch.num_rows))
                yield pa.RecordBatch.from_arrays([*batch.columns, rows, pa.array(home.astype(np.int32))], names=["id", "vector", "is_query", "row", "list"])
                row += batch.num_rows

    path = new_run_dir(spark, "nearest_vectors")
    usable.mapInArrow(assign, "id bigint, vector array<double>, is_query boolean, row bigint, list int").write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = np.zeros(len(model.centroids), int)
    for found in placed.groupBy("list").count().collect():  # one row for each list
        sizes[found["list"]] = found["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(model.distances(model.place(_matrix(batch.column(2), model.dimensions), query=True)), axis=1)
                # Near lists may be small, so go on until they hold enough vectors.
                enough = (np.cumsum(sizes[order], axis=1) - sizes[order] <= k) | (np.arange(order.shape[1]) < model.scanned)
                query, place = np.nonzero(enough & (sizes[order] > 0))
                taken = batch.take(pa.array(query))
                # The first lists hold enough candidates between them.
                before = (np.cumsum(sizes[order], axis=1) - sizes[order])[query, place]
                columns = [*taken.columns, pa.array(order[query, place].astype(np.int32)), pa.array((place < FIRST_LISTS) | (before <= k))]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "row", "vector", "list", "is_first"])

    path = new_run_dir(spark, "nearest_vectors")
    queries = placed.where("is_query").select(F.col("id").alias("query_id"), "row", "vector")
    queries.mapInArrow(probe, "query_id bigint, row bigint, vector array<double>, list int, is_first boolean").write.parquet(path)
    probes = spark.read.parquet(path)

    # A large list is dealt out in blocks of vectors, and many queries of it in blocks of queries.
    def blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    def dealt(rows: DataFrame, grid: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(grid, "list").select(
            "*", F.pmod(F.xxhash64("row"), F.col(own)).cast("int").alias(f"{own}_block"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "query_row", "id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())], names=names)
        held = held.sort_by("id")
        originals, ids, rows = _matrix(held["vector"], model.dimensions), held["id"].to_numpy(), held["row"].to_numpy()
        rotated = model.place(originals)
        columns = [np.ascontiguousarray(rotated[:, s : s + COLUMNS]) for s in range(0, rotated.shape[1], COLUMNS)]
        wanted = _matrix(asked["vector"], model.dimensions)
        out = []
        placed_queries = model.place(wanted, query=True)
        # All vectors have one length there, so a score stands for a distance.
        limits = (wanted**2).sum(axis=1) + model.length**2 - 2 * asked["least"].to_numpy()
        for query_id, row, query, turned, least, limit in zip(
            asked["query_id"].to_numpy(), asked["row"].to_numpy(), wanted, placed_queries, asked["least"].to_numpy(), limits
        ):
            near = scan(turned, columns, k + 1, limit)  # the query's own row may be among them
            near = near[rows[near] != row]
            score = (originals[near] * query).sum(axis=1)
            near, score = near[score >= least], score[score >= least]
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), query_id), np.full(len(best), row), ids[near][best], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names=names)

    key = ["list", "of_queries_block", "of_vectors_block"]
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")

    def best_in_lists(probes: DataFrame) -> DataFrame:
        grid = F.broadcast(blocks(placed, BLOCK_VECTORS, "of_vectors").join(blocks(probes, BLOCK_QUERIES, "of_queries"), "list"))
        left = dealt(probes, grid, "of_queries", "of_vectors").select(*key, "query_id", "row", "vector", "least")
        right = dealt(placed, grid, "of_vectors", "of_queries").select(*key, "id", "row", "vector")
        found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id bigint, query_row bigint, id bigint, score double")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    path = new_run_dir(spark, "nearest_vectors")
    best_in_lists(probes.where("is_first").withColumn("least", F.lit(float("-inf")))).write.parquet(path)
    first = spark.read.parquet(path)
    last = first.where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").alias("least"))
    others = probes.where("NOT is_first").join(last, "row", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = first.unionByName(best_in_lists(others)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
