"""Running a function over text in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are handed to the function in slices of at most this many characters
# (a single longer text makes a slice of its own), so memory follows the longest
# text, not the number of rows Spark puts in a batch.
SLICE_CHARS = 4_000_000


def text_slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive slices of at most `most` characters, or of one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def add_text_columns(
    rows: DataFrame,
    text_col: str,
    fields: list[T.StructField],
    compute: Callable[[list[str]], list[pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """Add `fields`, computed from whole texts by `compute`, one Arrow array per field.

    A null text reaches `compute` as an empty string.  A column of `rows` with the
    name of a new field is replaced by it.  With `keep_text=False` the text column
    does not travel back from Python.
    """
    new = [f.name for f in fields]
    kept = [f for f in rows.schema.fields if f.name not in new and (keep_text or f.name != text_col)]
    source = "_text"
    while source in rows.columns:
        source += "_"
    sent = rows.select(*[F.col(f"`{f.name}`") for f in kept], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias(source))
    names = [f.name for f in kept] + new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            for start, end in text_slices(texts):
                old = [batch.column(i).slice(start, end - start) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *compute(texts[start:end])], names=names)

    return sent.mapInArrow(run, T.StructType([*kept, *fields]))
