"""Packing tokenized documents into few sequences without cutting what fits into one.

Only the number of documents of each length matters for the plan, so it is made from one
count a length, however many documents there are.  Sequences are filled one after another
with the least slack: beside the longest document left, a subset-sum search over the lengths
in stock finds the fullest combination that fits.  It is taken out as often as the stock
allows, which uses up at least one length, so there are no more plans than lengths.  Every
document then finds its place by its number among the documents of its length.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

# Tokens never reach across white space, so a text may be cut there.
PARTS = re.compile(r"[^ \n\t\r]+")
# Text of these characters needs no normalization beyond lower case; it is split into these words.
PLAIN = re.compile(r"[ \n\t\r!-~À-ÖØ-öø-įı-ž]*")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9 \n\t\r]+")
# How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}
END_MARK = "\0"  # closes a word; plain text never holds it
BATCH_BYTES = 16_000_000


def is_plain(text: str) -> bool:
    return PLAIN.fullmatch(text) is not None and "<|" not in text  # these open the names of special tokens


class WordTokenizer:
    """Ids of a text as 32-bit integers, for byte-pair tokenizers that close each word with an end mark.

    Plain Latin text goes through tiktoken, which merges the same pairs several times as
    fast once the end mark is a byte of its own; other parts go through the tokenizers library.
    """

    def __init__(self, model: bytes):
        self.library = tokenizers.Tokenizer.from_buffer(model)
        end = json.loads(model)["model"]["end_of_word_suffix"]
        special = {token.content for token in self.library.get_added_tokens_decoder().values()}
        ranks = {}
        for token, rank in self.library.get_vocab().items():
            if token not in special:
                word = token.removesuffix(end)
                ranks[bytes(map(BYTE_OF.__getitem__, word)) + END_MARK.encode() * (word != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={})

    def encode_plain(self, text: str) -> bytes:
        words = END_MARK.join(WORDS.findall(text.lower()))
        return array("I", self.merges.encode_ordinary(words + END_MARK) if words else []).tobytes()

    def encode(self, text: str) -> bytes:
        if is_plain(text):
            return self.encode_plain(text)
        encoded = []
        for plain, parts in itertools.groupby(PARTS.findall(text), key=is_plain):
            run = " ".join(parts)
            encoded.append(self.encode_plain(run) if plain else array("I", self.library.encode(run, add_special_tokens=False).ids).tobytes())
        return b"".join(encoded)


@functools.lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> WordTokenizer:
    return WordTokenizer(model)


def read_tokenizer(path: str | None = None) -> bytes:
    """A tokenizer file's bytes, by default `word_bpe_49k.json` in the folder `TOKENIZER_DIR` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def fullest_combination(stock: dict[int, int], room: int) -> Counter[int]:
    """The lengths in stock with the largest sum of at most `room`; long ones are preferred."""
    reachable, steps = 1, []  # bit n: some combination has the sum n
    within = (1 << (room + 1)) - 1
    for length in sorted(stock, reverse=True):
        copies = min(stock[length], room // length)
        if not copies:
            continue
        steps.append((length, copies, reachable))
        together = 1
        while copies:  # in powers of two, so many copies take few steps
            together = min(together, copies)
            reachable |= (reachable << (length * together)) & within
            copies -= together
            together *= 2
        if reachable >> room:
            break
    left, taken = reachable.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        used = next(n for n in range(copies + 1) if left >= n * length and before >> (left - n * length) & 1)
        if used:
            taken[length] = used
            left -= used * length
    return taken


def plan_sequences(stock: dict[int, int], capacity: int) -> tuple[dict[int, np.ndarray], int]:
    """Where the documents of each length go, and the number of sequences.

    A length's rows are (first document, documents in a sequence, first sequence, offset):
    from its first document on, a row's documents fill its sequences one after another.
    """
    stock = Counter(stock)
    rows, given, sequences = defaultdict(list), Counter(), 0
    while stock:
        longest = max(stock)
        rest = stock - Counter([longest])
        taken = fullest_combination(rest, capacity - longest) + Counter([longest])
        times = min(stock[length] // used for length, used in taken.items())
        offset = 0
        for length, used in sorted(taken.items(), reverse=True):
            rows[length].append((given[length], used, sequences, offset))
            offset += used * length
            given[length] += used * times
            stock[length] -= used * times
            if not stock[length]:
                del stock[length]
        sequences += times
    return {length: np.array(found, dtype=np.int64) for length, found in rows.items()}, sequences


def tokenize(docs: DataFrame, model: bytes, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids closed by `end_id`, with its number among those of its length in its partition.

    `part`, `n_tokens`, `full` (whole sequences in earlier documents), `last` (length of what is left
    after its own whole sequences), `nth` (earlier documents with the same `last`), ids.
    """
    closing = array("I", [end_id]).tobytes()
    names = ["part", "n_tokens", "full", "last", "nth", id_col, "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(model), TaskContext.get().partitionId()
        full, seen = 0, Counter()
        for batch in batches:
            rows, size = [], 0
            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + closing
                whole, last = divmod(len(ids) // 4, capacity)
                rows.append((part, len(ids) // 4, full, last, seen[last], ids))
                full += whole
                seen[last] += 1
                size += len(ids)
                if size > BATCH_BYTES or i + 1 == batch.num_rows:
                    parts, lengths, fulls, lasts, nths, data = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts, pa.int32()), pa.array(lengths, pa.int64()), pa.array(fulls, pa.int64()), pa.array(lasts, pa.int32()), pa.array(nths, pa.int64()),
                         batch.column(0).slice(i + 1 - len(rows), len(rows)), pa.array(data, pa.binary())],
                        names=names,
                    )
                    rows, size = [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(f"`{id_col}`", f"`{text_col}`").mapInArrow(run, f"part int, n_tokens bigint, full bigint, last int, nth bigint, `{id_col}` {kind}, ids binary")


def pack_best_fit(
    spark: SparkSession, docs: DataFrame, model: bytes, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack documents into few sequences of at most `capacity` tokens; one row per piece.

    Columns: the id column, piece (from 0), start (tokens of the document before the piece),
    length, sequence_id, offset (in the sequence), ids (binary, little-endian 32-bit
    integers).  Only documents longer than `capacity` are cut, into full pieces and a last
    one.  Null and empty texts are a lone `end_id`; repeated rows are packed each time; an
    empty table gives no pieces.
    """
    path = new_run_dir(spark, "best_fit")
    tokenize(docs, model, capacity, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    # Counts of each length in each partition give every document its number among all of its length.
    # They are written, so that Spark knows their size when it plans the join: the ids move only if it is large.
    before = Window.partitionBy("last").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    path = new_run_dir(spark, "best_fit")
    counts = tokens.groupBy("part", "last").agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr(f"n_tokens div {capacity}")).alias("full"))
    counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).write.parquet(path)
    counts = spark.read.parquet(path)
    stock = {r["last"]: r["n"] for r in counts.where("last > 0").groupBy("last").agg(F.sum("n").alias("n")).collect()}  # a row for each length
    plan, sequences = plan_sequences(stock, capacity)
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    whole = counts.groupBy("part").agg(F.sum("full").alias("n")).select("part", F.coalesce(F.sum("n").over(parts), F.lit(0)).alias("whole"))
    numbered = tokens.join(counts.select("part", "last", "earlier"), ["part", "last"]).join(F.broadcast(whole), "part").select(
        "last", (F.col("nth") + F.col("earlier")).alias("nth"), (F.col("full") + F.col("whole") + sequences).alias("first_full"), "n_tokens", f"`{id_col}`", "ids"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, nth = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sequence, offset = np.full(len(last), -1), np.zeros(len(last), np.int64)
            for length in np.unique(last[last > 0]):
                of_length = np.flatnonzero(last == length)
                rows = plan[length]
                first, used, first_sequence, at = rows[np.searchsorted(rows[:, 0], nth[of_length], side="right") - 1].T
                number = nth[of_length] - first
                sequence[of_length] = first_sequence + number // used
                offset[of_length] = at + number % used * length
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(offset)], names=[*batch.schema.names, "sequence", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    placed = numbered.mapInArrow(place, f"last int, nth bigint, first_full bigint, n_tokens bigint, `{id_col}` {kind}, ids binary, sequence bigint, offset bigint")

    def piece(number):
        start = number * capacity
        length = F.least(F.col("n_tokens") - start, F.lit(capacity))
        is_last = length < capacity
        return F.struct(
            number.cast("int").alias("piece"),
            start.cast("long").alias("start"),
            length.cast("long").alias("length"),
            F.when(is_last, F.col("sequence")).otherwise(F.col("first_full") + number).alias("sequence_id"),
            F.when(is_last, F.col("offset")).otherwise(F.lit(0)).cast("long").alias("offset"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        )

    return placed.select(f"`{id_col}`", F.inline(F.transform(F.sequence(F.lit(0), F.expr(f"(n_tokens - 1) div {capacity}")), piece)))
