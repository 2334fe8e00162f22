"""Packing tokenized documents into sequences of equal length by concatenating and cutting.

Two passes, neither of which sorts or shuffles documents.  The first tokenizes and
writes each document's ids with its position inside its partition.  Sums of the
partition totals then give every partition its place in one endless run of tokens,
and the second pass cuts the documents where the fixed windows of that run end.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

# Splits text into the units that byte pairs are merged in.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# No unit holds white space after another character, so a text may be cut before any
# white space that follows something else; the cut parts repeat and are remembered.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
REMEMBERED_PARTS = 500_000  # per Python worker; then the memory starts afresh
REMEMBERED_LENGTH = 64


class ByteTokenizer:
    """Byte-pair ids of a text as 32-bit integers."""

    def __init__(self, ranks: bytes):
        pairs = dict(line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs.items()}
        self.library = tiktoken.Encoding(
            "byte_pairs", pat_str=UNITS, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
        )
        self.remembered: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        known = self.remembered
        if len(known) > REMEMBERED_PARTS:
            known.clear()
        parts = PARTS.findall(text)
        try:
            return b"".join(map(known.__getitem__, parts))
        except KeyError:
            pass
        out = []
        for part in parts:
            ids = known.get(part)
            if ids is None:
                ids = array("I", self.library.encode(part, allowed_special="all")).tobytes()
                if len(part) <= REMEMBERED_LENGTH:
                    known[part] = ids
            out.append(ids)
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's bytes, by default `byte_bpe_50k.tiktoken` in the folder `TOKENIZER_DIR` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def tokenize_with_positions(
    docs: DataFrame, ranks: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids, closed by `end_id`, and its first position in its partition.

    Columns: part, first (position), n_tokens, the id column and `ids` (little-endian
    32-bit integers).
    """
    closing = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, first = _tokenizer(ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows: list[tuple[int, int, int, object, bytes]] = []
            size = 0
            keys = batch.column(0)
            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + closing
                rows.append((part, first, len(ids) // 4, keys[i], ids))
                first += len(ids) // 4
                size += len(ids)
                if size > 16_000_000 or i + 1 == len(keys):
                    parts, firsts, counts, ids_of, data = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts, pa.int32()), pa.array(firsts, pa.int64()), pa.array(counts, pa.int64()),
                         keys.slice(i + 1 - len(ids_of), len(ids_of)), pa.array(data, pa.binary())],
                        names=["part", "first", "n_tokens", id_col, "ids"],
                    )
                    rows, size = [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(f"`{id_col}`", f"`{text_col}`").mapInArrow(
        run, f"part int, first bigint, n_tokens bigint, `{id_col}` {kind}, ids binary"
    )


def pack(
    spark: SparkSession,
    docs: DataFrame,
    ranks: bytes,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut the concatenated documents into sequences of `length` tokens; one row per piece.

    Columns: the id column, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence), ids (binary, little-endian 32-bit
    integers).  Every sequence but the last is full.  Null and empty texts are a lone
    `end_id`; repeated rows are packed each time; an empty table gives no pieces.
    """
    path = new_run_dir(spark, "packing")
    tokenize_with_positions(docs, ranks, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    # One row per partition of the first pass, however many documents there are.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(places), "part").withColumn("at", F.col("before") + F.col("first"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("n_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
        )

    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("n_tokens") - 1) / length))
    return placed.select(f"`{id_col}`", F.inline(F.transform(windows, piece)))
