"""Splitting and typing the 17-field tab-separated event record.

A line is valid when, after its trailing tabs are dropped, it splits on tab
into exactly 17 fields and every numeric field is an optional sign followed by
ASCII digits that fits its type.  Anything else is left to the caller to drop
or report; nothing here raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schema import EVENT_FIELDS, INT_FIELDS, LONG_FIELDS, NUMERIC_FIELDS

FIELD_COUNT = len(EVENT_FIELDS)
_POSITION = {name: i for i, name in enumerate(EVENT_FIELDS)}

# An optional sign and ASCII digits only: no spaces, decimal points or other digit forms.
# `\z` (end of input), not `$`: in Java regexes `$` also matches before a final "\r".
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def split_fields(line: Column | str) -> Column:
    """Drop trailing tabs, then split on tab, keeping empty fields in between."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def with_fields(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """`keep` columns plus `_fields`, the split line, computed once per row.

    The split goes through a one-element `explode`.  Catalyst cannot push a
    filter below a generator, so the line is split once; otherwise the
    validity filter is pushed below the split and re-splits the line for
    every field it tests, which made parsing an order of magnitude slower.
    """
    return df.select(*keep, F.explode(F.array(split_fields(line))).alias("_fields"))


def field(fields: Column, name: str) -> Column:
    """The text of one named field; NULL when the array is too short."""
    return F.get(fields, _POSITION[name])


def strict_integer(text: Column, type_name: str) -> Column:
    """Parse signed ASCII digits into `int` or `bigint`; NULL when malformed or out of range."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def _typed(fields: Column, name: str) -> Column:
    raw = field(fields, name)
    if name in INT_FIELDS:
        return strict_integer(raw, "int")
    if name in LONG_FIELDS:
        return strict_integer(raw, "bigint")
    return raw


def record_columns(fields: Column) -> list[Column]:
    """The 17 record columns, typed, in record order."""
    return [_typed(fields, name).alias(name) for name in EVENT_FIELDS]


def numbers_are_valid(fields: Column) -> Column:
    """True when every numeric field parses (only meaningful for 17-field arrays)."""
    ok = F.lit(True)
    for name in NUMERIC_FIELDS:
        ok = ok & _typed(fields, name).isNotNull()
    return ok


def record_is_valid(fields: Column) -> Column:
    """Exactly 17 fields and every numeric field well formed."""
    return (F.size(fields) == FIELD_COUNT) & numbers_are_valid(fields)
