"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions.days import days_old, local_day
from clickflow.functions.records import record_columns, record_is_valid, split_fields, strict_integer

VALID = "\t".join([
    "u1", "name", "F", "2", "0", "android", "auto", "4G", "27.129.32.0", "18700008451",
    "1", "300", "1555603200", "1555603300", "1.0", "endVideo", "1555603200",
])


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("line,count", [
    (VALID, 17),
    (VALID + "\t\t\t", 17),               # extra trailing tabs are dropped
    (VALID.rsplit("\t", 1)[0] + "\t", 16),  # an empty last field counts as missing
    ("", 1),
    ("   ", 1),
    (VALID + "\textra", 18),
    (VALID + "\r", 17),                   # a trailing carriage return stays in the last field
])
def test_field_count(spark, line, count):
    assert _one(spark, line, F.size(split_fields(F.col("v")))) == count


@pytest.mark.parametrize("text,kind,expected", [
    ("2", "int", 2), ("+5", "int", 5), ("007", "int", 7), ("-2147483648", "int", -2147483648),
    ("2147483648", "int", None), ("2147483648", "bigint", 2147483648),
    ("x", "int", None), ("1.5", "int", None), ("1.0", "int", None), (" 2", "int", None),
    ("2 ", "int", None), ("１", "int", None), ("3e2", "int", None), ("1711.0", "bigint", None),
    ("12\r", "bigint", None), ("", "int", None), ("+", "int", None),
    ("9223372036854775807", "bigint", 9223372036854775807), ("9223372036854775808", "bigint", None),
])
def test_strict_integer(spark, text, kind, expected):
    assert _one(spark, text, strict_integer(F.col("v"), kind)) == expected


def test_record_typing_and_validity(spark):
    bad_level = VALID.replace("\t2\t0\t", "\tx\t0\t", 1)
    df = spark.createDataFrame([(VALID,), (bad_level,)], "v string")
    fields = split_fields(F.col("v"))
    rows = df.select(record_is_valid(fields).alias("ok"), *record_columns(fields)).collect()
    assert [r.ok for r in rows] == [True, False]
    good = rows[0]
    assert (good.uid, good.level, good.start_video_time, good.event_key) == ("u1", 2, 1555603200, "endVideo")
    assert rows[1].level is None


@pytest.mark.parametrize("seconds,day", [
    (1555084800, "20190413"), (1555171199, "20190413"), (1555171200, "20190414"),
    (1555603200, "20190419"), (-1, "19700101"), (253402041601, None),
])
def test_local_day_at_utc_plus_8(spark, seconds, day):
    assert _one(spark, seconds, local_day(F.col("v")), "v bigint") == day


def test_local_day_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _one(spark, 1555171199, local_day(F.col("v")), "v bigint") == "20190413"
        assert _one(spark, 1555171200, local_day(F.col("v"), "Asia/Shanghai"), "v bigint") == "20190414"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("day,age", [
    ("20190425", -2), ("20190411", 12), ("20190410", 13), ("20190320", 34), ("20180423", 365),
])
def test_days_old_counts_calendar_days(spark, day, age):
    assert _one(spark, day, days_old(F.col("v"), F.lit(dt.date(2019, 4, 23)))) == age
