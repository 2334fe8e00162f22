"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  The leaves of one group (a source of documents, say) are hashed together
in runs of `FANOUT` until one digest is left, and the digests of all groups are hashed
together in the same way.  Each level is a slot pivot: conditional aggregates spread the
children of a parent over one column a slot.  All columns together hash to the parent, and
the columns other than a child's own are its siblings.  The proof of a row is its siblings
on every level; folding them around the row's digest must give the dataset's.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

FANOUT = 3
_SLOTS = [f"_slot{i}" for i in range(FANOUT)]
_NO_SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and its text; `-` for null."""

    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded(digest: Column | str, siblings: Column | str) -> Column:
    """The dataset's digest as it follows from a row's digest and its siblings."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(siblings, digest, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def siblings_text(siblings: Column | str) -> Column:
    """All siblings of a row in one text, from its own level up and left to right."""
    return F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), "")


def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "manifest")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `_at`, the place of each row (from 0) within its `_tree`, and `_size`, the rows of that tree.

    Rows are dealt out by ranges of (`_tree`, `order`), so a large tree lies in many partitions;
    the places follow from one count for each tree in each partition.
    """
    keys = ["_tree", *order]
    first_bits = (1 << 33) - 1  # the row's number in its partition
    laid_out = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(first_bits).alias("_row")
    )
    laid_out = _written(spark, laid_out)
    tree = Window.partitionBy("_tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = laid_out.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    runs = runs.select(
        "_tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size")
    )
    return laid_out.join(runs, ["_tree", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _levels(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """Every level above the leaves: `_tree, _at, _size, _digest` and the children's digests by slot."""
    levels, below = [], leaves
    most = leaves.agg(F.max("_size")).first()[0] or 0
    while most > 1:
        pivot = [F.max(F.when(F.col("_at") % FANOUT == i, F.col("_digest"))).alias(c) for i, c in enumerate(_SLOTS)]
        parents = below.where("_size > 1").groupBy("_tree", F.expr(f"_at div {FANOUT}").alias("_at")).agg(F.max("_size").alias("_size"), *pivot)
        below = _written(spark, parents.withColumns({
            "_size": F.ceil(F.col("_size") / FANOUT),
            "_digest": F.sha2(F.concat_ws("", *_SLOTS), 256),
        }))
        levels.append(below)
        most = -(-most // FANOUT)
    return levels


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with `_siblings`, their own on every level and then those in `tops`.

    `tops` has a row for each tree; its other columns are handed down to the leaves, level
    by level, so that no join brings all rows of a large tree together.
    """
    handed = [c for c in tops.columns if c not in ("_tree", "_siblings")]
    slot = F.col("_at") % FANOUT

    def beside(is_other) -> Column:
        return F.concat_ws("", *[F.when(is_other(i), F.col(f"_beside{i}")) for i in range(FANOUT)])

    own = F.struct(beside(lambda i: slot > i).alias("before"), beside(lambda i: slot < i).alias("after"))
    above = None
    for nodes in [*reversed(levels), leaves]:
        found = nodes.where("_size = 1").join(tops, "_tree").select(*nodes.columns, "_siblings", *handed)
        if above is not None:
            slots = [F.col(c).alias(f"_beside{i}") for i, c in enumerate(_SLOTS)]
            parents = above.select("_tree", F.col("_at").alias("_parent"), *slots, F.col("_siblings").alias("_higher"), *handed)
            inner = nodes.where("_size > 1").withColumn("_parent", F.expr(f"_at div {FANOUT}")).join(parents, ["_tree", "_parent"])
            found = found.unionByName(inner.select(*nodes.columns, F.concat(F.array(own), "_higher").alias("_siblings"), *handed))
        above = found
    return above


def build_manifest(
    spark: SparkSession, rows: DataFrame, digest: Column, group: str = "source", order: str = "doc_id", keep: dict[str, Column] | None = None
) -> DataFrame:
    """Each row's `leaf` digest, its group's `subroot`, the dataset's `root` and the row's `siblings`.

    Also returns `group`, `order` and the columns of `keep`.  Leaves go by `order` within
    their group and groups by the bytes of their text, nulls first.  Rows with the same
    `order` go by their digest, so the manifest doesn't depend on how rows are stored;
    repeated rows are leaves of their own.  An empty table gives no rows.
    """
    keep = keep or {}
    value = F.col(f"`{group}`")
    # Nulls sort first and are a group like any other.
    tree = F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value.cast("string")))
    # The row's number parts equal rows, however many there are, between ranges.
    hashed = _written(spark, rows.select(
        tree.alias("_tree"), value.alias("_group"), F.col(f"`{order}`").alias("_order"), digest.alias("_digest"),
        F.monotonically_increasing_id().alias("_nth"), *[column.alias(f"_kept_{name}") for name, column in keep.items()],
    ))
    leaves = _numbered(spark, hashed, ["_order", "_digest", "_nth"])
    levels = _levels(spark, leaves)

    def last(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
        ends = [nodes.where("_size = 1").select("_tree", "_digest") for nodes in (leaves, *levels)]
        return functools.reduce(DataFrame.unionByName, ends)

    groups = _numbered(spark, last(leaves, levels).select(F.lit("").alias("_tree"), F.col("_tree").alias("_of"), "_digest"), ["_of"])
    group_levels = _levels(spark, groups)
    root = last(groups, group_levels).select("_tree", F.array().cast(_NO_SIBLINGS).alias("_siblings"), F.col("_digest").alias("_root"))
    subroots = _proofs(groups, group_levels, root).select(F.col("_of").alias("_tree"), "_siblings", F.col("_digest").alias("_subroot"), "_root")
    return _proofs(leaves, levels, _written(spark, subroots)).select(
        F.col("_group").alias(group), F.col("_order").alias(order), F.col("_digest").alias("leaf"), F.col("_subroot").alias("subroot"),
        F.col("_root").alias("root"), F.col("_siblings").alias("siblings"), *[F.col(f"_kept_{name}").alias(name) for name in keep],
    )
