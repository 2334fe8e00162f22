"""SimHash fingerprints of documents, and the search for close ones.

Every term votes on each bit of the fingerprint with its weight, for 1 where its hash
has the bit set and against it elsewhere.  A term is a pair of neighbouring words and
weighs as often as it occurs.  Everything runs in Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
_WORDS = r"[^\p{L}\p{N}]+"
# Two counters share a long: the votes of bit i in the upper half, of bit i + 32 in the lower.
_PAIR = (1 << 32) | 1


def _terms(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.lower(text), _WORDS, " ")), " ")
    # The last word is paired with nothing, so a text of one word has a term too.
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def fingerprints(docs: DataFrame, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per distinct key with `fingerprint`, 128 bits as 32 hex digits.

    Each key must name one text.  Equal texts have equal fingerprints; a null text counts as empty, and a text
    without letters or digits has the fingerprint of an empty one.  An empty table gives
    no rows, and columns other than the keys are left out.
    """
    keys = [F.col(f"`{c}`") for c in key_cols]
    term = docs.select(*keys, F.explode(_terms(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))).alias("_term"))
    hashed = term.select(*keys, F.col("_term").alias("_low"), F.xxhash64("_term").alias("_high"))
    votes = [
        F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(_PAIR))).alias(f"_{half}{bit}")
        for half in ("_high", "_low")
        for bit in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *votes)

    def half_of(half: str) -> Column:
        bits = F.lit(0).cast("long")
        for bit in range(32):
            both = F.col(f"_{half}{bit}")
            low, high = both.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(both, 32)
            for place, count in ((bit, low), (bit + 32, high)):
                one = F.shiftleft(F.lit(1).cast("long"), place)
                bits = bits.bitwiseOR(F.when(count * 2 > F.col("_n"), one).otherwise(F.lit(0).cast("long")))
        return F.lpad(F.lower(F.hex(bits)), 16, "0")

    return counted.select(*keys, F.concat(half_of("_high"), half_of("_low")).alias("fingerprint"))


def _block(fingerprint: Column, i: int) -> Column:
    """The i-th of four blocks of 32 bits, as a long."""
    return F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    bits = [F.bit_count(_block(a, i).bitwiseXOR(_block(b, i))) for i in range(4)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def find_close(queries: DataFrame, prints: DataFrame, key_col: str, radius: int = 3) -> DataFrame:
    """All fingerprints within `radius` bits of each query's: query_id, the key column, distance.

    Both tables hold `fingerprint`.  It is cut into one block more than `radius`, and a table
    for each keeps the fingerprints by that block.  Two fingerprints that differ in at most
    `radius` bits agree in a block, so no pair is missed; one found in several tables is kept
    from the first.  The larger the radius, the shorter the blocks and the more pairs are
    compared.  A row isn't close to itself, nor to rows with its key.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1}")
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]

    def cut(fingerprint: Column) -> Column:
        bits = F.concat(*[F.lpad(F.bin(_block(fingerprint, i)), 32, "0") for i in range(4)])
        return F.transform(F.array(bits), lambda b: F.array(*[F.substring(b, start + 1, end - start) for start, end in zip(edges, edges[1:])]))[0]

    def tables(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select(F.col(f"`{key_col}`").alias(key), F.col("fingerprint").alias(name), F.posexplode(cut(F.col("fingerprint"))).alias("table", "block"))

    left, right = tables(queries, "query_id", "_asked"), tables(prints, "_found_id", "_found")
    asked, found = F.col("_asked"), F.col("_found")
    first = F.array_position(F.zip_with(cut(asked), cut(found), lambda a, b: a == b), True) - 1
    near = left.join(right, ["table", "block"]).where(
        (F.col("query_id") != F.col("_found_id")) & (distance(asked, found) <= radius) & (F.col("table") == first)
    )
    return near.select("query_id", F.col("_found_id").alias(key_col), distance(asked, found).alias("distance"))
