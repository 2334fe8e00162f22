"""Ranking documents for search items by the words they share, in a pipeline of term owners.

The items' terms are dealt to a few owners by how common they are.  A bundle holds an item
and the scores it has collected in one block of documents; it passes the owners one after
another, from rare terms to common ones, and each adds what its own terms contribute.
Scores are integers, so the order of the additions doesn't matter.  Behind each owner a
bundle drops the documents that can't reach its block's best `k` any more, whatever the
owners ahead may add; the few that are left travel on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

# The largest share of documents that hold a term of each owner; the last owner has the rest.
OWNERS = (0.001, 0.01, 0.05, 0.2)
BLOCK_DOCUMENTS = 20_000
BLOCK_POSTINGS = 4_000_000  # a block ends early where its documents hold more
BLOCK_ITEMS = 500  # most items whose bundles meet in one task
MOST_TERMS = 1_000_000  # up to so many different terms of items, tasks index only those

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z change case.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SCALE = 1_000_000_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each item's terms with the number of times they occur: `item`, `term`, `times`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                found = Counter(terms_of(text.as_py()))
                if found:
                    item = batch.column(0).take(pa.array([i] * len(found)))
                    yield pa.RecordBatch.from_arrays([item, pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["item", "term", "times"])

    kind = items.schema[id_col].dataType.simpleString()
    return items.select(f"`{id_col}`", f"`{text_col}`").mapInArrow(run, f"item {kind}, term binary, times bigint")


def index_documents(docs: DataFrame, terms: set[bytes] | None, id_col: str, text_col: str) -> DataFrame:
    """Postings of `terms` (of all, if None) in blocks of documents.

    Columns: block, term, slots (places of documents in their block) and counts.  In each
    block's row without a term, `slots` are the documents' ids and `counts` all their terms.
    """
    names = ["block", "term", "slots", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        postings: dict[bytes, tuple[list[int], list[int]]] = {}
        ids: list[int] = []
        lengths: list[int] = []
        held = 0

        def written() -> pa.RecordBatch:
            rows = [(None, ids, lengths), *((term, *found) for term, found in postings.items())]
            term, slots, counts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * len(rows), pa.int64()), pa.array(term, pa.binary()), pa.array(slots, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                names=names,
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms_of(text.as_py())
                if not found or doc_id is None:
                    continue
                slot = len(ids)
                ids.append(doc_id)
                lengths.append(len(found))
                for term, n in Counter(found if terms is None else filter(terms.__contains__, found)).items():
                    posting = postings.get(term)
                    if posting is None:
                        posting = postings[term] = ([], [])
                    posting[0].append(slot)
                    posting[1].append(n)
                    held += 1
                if len(ids) >= BLOCK_DOCUMENTS or held >= BLOCK_POSTINGS:
                    yield written()
                    block, postings, ids, lengths, held = block + 1, {}, [], [], 0
        if ids:
            yield written()

    return docs.select(F.col(f"`{id_col}`").cast("long"), f"`{text_col}`").mapInArrow(run, "block bigint, term binary, slots array<bigint>, counts array<bigint>")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values and the offsets of its rows in them."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]


def serve_terms(bundles: pa.Table, held: pa.Table, owner: int, k: int, documents: int, all_terms: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bundle of a block: its row, the slots of the documents that may still be among the `k` best, their scores, and the block's ids."""
    slots, starts = _lists(held["slots"])
    counts, _ = _lists(held["counts"])
    terms = held["term"].to_pylist()
    of_block = terms.index(None)
    ids, lengths = (values[starts[of_block] : starts[of_block + 1]] for values in (slots, counts))
    damping = 25 + 75 * lengths * documents // all_terms
    added = {}
    for row, term in enumerate(terms):
        if term is not None:
            found, n = slots[starts[row] : starts[row + 1]], counts[starts[row] : starts[row + 1]]
            added[term] = found, _SCALE * n // (1000 * n + 8 * damping[found])
    old_slots, old_starts = _lists(bundles["slots"])
    old_scores, _ = _lists(bundles["scores"])
    for row, asked in enumerate(bundles["terms"].to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        old = slice(old_starts[row], old_starts[row + 1])
        scores[old_slots[old]] = old_scores[old]
        for term in asked:
            if term["owner"] == owner:
                found, values = added[term["term"]]
                scores[found] += term["weight"] * values
        ahead = sum(term["most"] for term in asked if term["owner"] > owner)
        least = np.partition(scores, -k)[-k] if len(scores) >= k else 0
        near = np.flatnonzero((scores > 0) & (scores + ahead >= least))
        yield row, near, scores[near], ids


def rank_documents(
    spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The `k` documents with the highest score above 0 for each item: the item column, rank, the id column, score.

    A term's weight is floor(1000 ln((2N+2)/(2df+1))) for N documents with terms of which df
    hold it.  For each time the item names it, a document that holds it tf times gets
    weight * (10^9 tf div (1000 tf + 8m)), where m = 25 + 75nN div L for a document of n terms
    and L terms in all documents.  Equal scores go by the smaller id.  Null and empty texts
    have no terms; documents without an id are left out; repeated rows are rows of their own.
    """
    item_kind = items.schema[item_col].dataType.simpleString()
    result = f"`{item_col}` {item_kind}, rank int, `{id_col}` bigint, score bigint"
    path = new_run_dir(spark, "lexical_search")
    _item_terms(items, item_col, item_text_col).write.parquet(path)
    asked = spark.read.parquet(path)
    terms = asked.select("term").distinct()
    few = [r["term"] for r in terms.limit(MOST_TERMS + 1).collect()]
    index = index_documents(docs, {bytes(t) for t in few} if len(few) <= MOST_TERMS else None, id_col, text_col)
    index_path = new_run_dir(spark, "lexical_search")
    index.write.option("compression", "zstd").parquet(index_path)
    index = spark.read.parquet(index_path)

    blocks = index.where("term IS NULL")
    totals = blocks.agg(F.sum(F.size("slots")).alias("documents"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("terms")).first()
    documents, all_terms = totals["documents"], totals["terms"]
    if not documents:
        return spark.createDataFrame([], result)

    # Each term's weight and owner; terms that too many documents hold weigh nothing.
    holding = index.join(terms, "term", "left_semi").groupBy("term").agg(F.sum(F.size("slots")).alias("df"))
    weighted = holding.select(
        "term",
        sum((F.col("df") > share * documents).cast("int") for share in OWNERS).alias("owner"),
        F.floor(1000 * F.ln(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).alias("weight"),
    ).where("weight > 0")
    path = new_run_dir(spark, "lexical_search")
    weighted.write.parquet(path)
    weighted = spark.read.parquet(path)

    # An item gets a bundle in every block that holds one of its terms.  A term adds most to the shortest documents.
    in_block = index.where("term IS NOT NULL").select("block", "term", F.array_max("counts").alias("n"))
    weight = F.col("weight") * F.col("times")
    most = weight * F.expr(f"({_SCALE} * n) div (1000 * n + 200)")
    item_blocks = -(-items.count() // BLOCK_ITEMS)
    nothing = F.array().cast("array<bigint>")
    bundles = asked.join(weighted, "term").join(in_block, "term").groupBy("block", "item").agg(
        F.collect_list(F.struct("owner", "term", weight.alias("weight"), most.alias("most"))).alias("terms")
    ).select(F.pmod(F.xxhash64("item"), F.lit(item_blocks)).cast("int").alias("items"), "block", "item", "terms", nothing.alias("slots"), nothing.alias("scores"))

    def pass_on(owner: int):
        def serve(bundles: pa.Table, held: pa.Table) -> pa.Table:
            if not bundles.num_rows:
                return bundles
            _, slots, scores, _ = zip(*serve_terms(bundles, held, owner, k, documents, all_terms))
            ends = pa.array(np.r_[0, np.cumsum([len(s) for s in slots])].astype(np.int32))
            for name, values in (("slots", slots), ("scores", scores)):
                bundles = bundles.set_column(bundles.schema.get_field_index(name), name, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))))
            return bundles

        return serve

    def select_best(bundles: pa.Table, held: pa.Table) -> pa.Table:
        rows, found, scores = [], [], []
        if bundles.num_rows:
            for row, near, reached, ids in serve_terms(bundles, held, len(OWNERS), k, documents, all_terms):
                best = np.lexsort((ids[near], -reached))[:k]
                rows.append(np.full(len(best), row))
                found.append(ids[near][best])
                scores.append(reached[best])
        rows, found, scores = (np.concatenate([np.zeros(0, np.int64), *a]) for a in (rows, found, scores))
        return pa.table({"item": bundles["item"].take(pa.array(rows)), "id": pa.array(found), "score": pa.array(scores)})

    key = ["items", "block"]
    owned = spark.read.parquet(index_path).join(weighted.select("term", "owner"), "term", "left").withColumn("items", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
    for owner in range(len(OWNERS) + 1):
        held = owned.where((F.col("owner") == owner) | F.col("term").isNull()).select(*key, "term", "slots", "counts").groupBy(*key)
        if owner < len(OWNERS):
            bundles = bundles.groupBy(*key).cogroup(held).applyInArrow(pass_on(owner), bundles.schema)
    best = bundles.groupBy(*key).cogroup(held).applyInArrow(select_best, f"item {item_kind}, id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
