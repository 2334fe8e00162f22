"""Finding personal data: fixed kinds by their form, further identifiers by their context.

E-mail addresses, IPv4 addresses, card numbers and phone numbers are found by form.
They then serve as seeds.  The two words before a seed are a lexical pattern; patterns
and the identifier-like strings that follow them form a graph.  A pattern is trusted as
far as what follows it is known to be personal data, a string as far as its best pattern
is, and after a few rounds of this the strings behind trusted patterns are found too.
Everything is DataFrame operations, and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import new_run_dir

KINDS = ("email", "ip", "card", "phone")
# The lookbehinds and possessive quantifiers change no match; they keep the time linear.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Without these a text can't hold a match, and most texts don't.
_HINTS = {
    "email": r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"(?:[0-9][\x20-]?){11}[0-9]",
    "phone": r"\+[0-9]",
}
# Codes, which may be identifiers of an unknown kind.  They end on a letter or digit; a sign
# that makes one part of an address or name is taken along, so that the time stays linear.
_CANDIDATE = r"(?<![A-Za-z0-9+@._-])[A-Za-z]{0,3}[0-9][0-9A-Za-z]*+(?:[/.-]++[0-9A-Za-z]++)*+[@_]?+"
_LEAST_DIGITS = 5
TRUSTED = 0.6  # least confidence of a pattern that finds identifiers
LEAST_SEEDS = 3  # different known identifiers a pattern must have been seen with
ROUNDS = 3


def _running(values: Column, field: str, combine: Callable[[Column, Column], Column]) -> Column:
    """An array of structs whose field is combined with that of all earlier ones.

    Each pass combines over twice the distance of the one before it, so n values take
    n log n steps; adding to an array value by value would copy it every time.
    """

    def passes(given: Column) -> Column:
        distances = F.slice(F.array(*[F.lit(1 << bit) for bit in range(31)]), 1, F.length(F.bin(F.size(given))))
        return F.aggregate(
            distances,
            given,
            lambda done, distance: F.transform(
                done, lambda x, i: x.withField(field, combine(x[field], F.coalesce(F.get(done, i - distance)[field], F.lit(0))))
            ),
        )

    return F.transform(F.array(values), passes)[0]  # so that the values are computed once


def _located(text: Column, pattern: str, hint: str, kind: str) -> Column:
    """All leftmost matches as an array of (start, end, value, kind, gap), counted in code points.

    The gap is the text between a match and the one before it.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"), (F.length(gap) + F.coalesce(F.length(value), F.lit(0))).cast("long").alias("end")),
    )
    matches = F.filter(_running(pieces, "end", lambda own, earlier: own + earlier), lambda piece: piece["value"].isNotNull())
    spans = F.transform(
        matches,
        lambda m: F.struct((m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"), F.lit(kind).alias("kind"), m["gap"].alias("gap")),
    )
    return F.when(text.rlike(hint), spans).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string,kind:string,gap:string>>"))


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = F.transform(
        F.split(digits, ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)),
    )
    return F.length(digits).between(12, 19) & (F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0)


def _valid(kind: str, spans: Column) -> Column:
    """The spans whose value passes the checks of their kind."""
    return F.filter(spans, lambda span: _checks(kind, span["value"]))


def _checks(kind: str, value: Column) -> Column:
    if kind == "ip":
        # A part of more than three digits may still be small when it begins with zeros.
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(value).between(12, 37) & _passes_luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def known_spans(text: Column) -> Column:
    """Spans of the four fixed kinds by start, then kind: array of (start, end, value, kind, gap)."""
    text = F.coalesce(text, F.lit(""))
    found = [_valid(k, _located(text, _PATTERNS[k], _HINTS[k], k)) for k in KINDS]
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    keyed = F.transform(F.concat(*found), lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def _apart(codes: Column, known: Column) -> Column:
    """The codes that share no character with a known span; codes don't overlap each other."""
    both = F.concat(
        F.transform(known, lambda k: F.struct(k["start"].alias("start"), F.lit(False).alias("is_code"), k["end"].alias("reach"), k.alias("span"))),
        F.transform(codes, lambda c: F.struct(c["start"].alias("start"), F.lit(True).alias("is_code"), F.lit(0).cast("long").alias("reach"), c.alias("span"))),
    )
    ordered = _running(F.array_sort(both), "reach", F.greatest)

    def free(own: Column) -> Column:
        # Known spans that begin before a code end before it, and what comes next begins after it.
        return F.filter(
            own, lambda x, i: x["is_code"] & (x["reach"] <= x["start"]) & F.coalesce(F.get(own, i + 1)["start"] >= x["span"]["end"], F.lit(True))
        )

    return F.transform(F.transform(F.array(ordered), free)[0], lambda x: x["span"])


def _with_pattern(spans: Column) -> Column:
    """Each span with the two words before it, in lower case and without digits; empty if there are fewer."""

    def pattern(span: Column) -> Column:
        # A match right before the gap belongs to the gap's first word; the digit keeps that word out.
        before = F.when(span["start"] > F.length(span["gap"]), F.concat(F.lit("0"), span["gap"])).otherwise(span["gap"])
        return F.regexp_extract(F.lower(before), r"(?:^|\s)([^\s0-9]++\s++[^\s0-9]++)[\s(\"']*+$", 1)

    return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["value"], s["kind"], pattern(s).alias("pattern")))


def _bare(span: Column) -> Column:
    return F.struct(span["start"], span["end"], span["value"], span["kind"])


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that mostly precede personal data, from distinct rows of (pattern, value, known).

    A pattern's confidence is the mean score of the different values behind it, with one
    unknown value added.  A known value scores 1, another the confidence of the best
    trusted pattern before it.  So what a trusted pattern finds vouches in the next round
    for the other patterns it is seen with, and for nothing if no pattern is trusted.
    """
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for step in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("confidence"), F.count_if(F.col("score") >= TRUSTED).alias("seeds")
        )
        trusted = patterns.where((F.col("confidence") >= TRUSTED) & (F.col("seeds") >= LEAST_SEEDS))
        if step < ROUNDS - 1:
            best = edges.join(trusted, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            score = F.when(F.col("known"), F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0)))
            scored = edges.join(best, "value", "left").withColumn("score", score)
    return trusted.select("pattern")


def find_personal_data(spark: SparkSession, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row: the key column, `known` and `discovered`.

    Both are arrays of (start, end, value, kind) by start, in code points with the end
    exclusive; a discovered identifier has the kind `identifier` and touches no known
    one.  Null and empty texts have empty arrays, repeated rows stay, other columns are
    left out, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    codes = F.filter(
        _located(text, _CANDIDATE, "[0-9]", "identifier"),
        lambda s: ~s["value"].rlike("[@_]$") & (F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= _LEAST_DIGITS),
    )
    found = docs.select(F.col(f"`{key_col}`").alias("key"), text.alias("text"), known_spans(text).alias("known"), codes.alias("codes"))
    path = new_run_dir(spark, "personal_data")
    found.select(
        "key", F.xxhash64("text").alias("text_hash"), _with_pattern(F.col("known")).alias("known"), _with_pattern(_apart(F.col("codes"), F.col("known"))).alias("codes")
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    seeds = rows.select(F.explode("known").alias("s")).select("s.pattern", "s.value", F.lit(True).alias("known"))
    unknown = rows.select("key", "text_hash", F.explode("codes").alias("s")).where("s.pattern <> ''")
    occurrences = seeds.where("pattern <> ''").unionByName(unknown.select("s.pattern", "s.value", F.lit(False).alias("known")))
    edges_path = new_run_dir(spark, "personal_data_edges")
    occurrences.groupBy("pattern", "value").agg(F.max("known").alias("known")).write.parquet(edges_path)
    trusted = trusted_patterns(spark.read.parquet(edges_path))
    discovered = (
        unknown.withColumn("pattern", F.col("s.pattern"))
        .join(trusted, "pattern", "left_semi")
        .groupBy(F.col("key").alias("its_key"), F.col("text_hash").alias("its_hash"))
        .agg(F.array_sort(F.collect_set(_bare(F.col("s")))).alias("discovered"))
    )
    return rows.join(discovered, F.col("key").eqNullSafe(F.col("its_key")) & (F.col("text_hash") == F.col("its_hash")), "left").select(
        F.col("key").alias(key_col),
        F.transform("known", _bare).alias("known"),
        F.coalesce("discovered", F.array().cast("array<struct<start:bigint,end:bigint,value:string,kind:string>>")).alias("discovered"),
    )
