"""Local days and window starts against Python's datetime on random and boundary seconds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickflow.functions.days import MAX_SECONDS, MIN_SECONDS, local_day
from clickflow.operators.monitors import epoch_window_start

UTC8 = dt.timezone(dt.timedelta(hours=8))


def _seconds():
    rng = random.Random(3)
    values = [rng.randrange(-10**10, 10**10) for _ in range(1500)]
    values += [k * 86400 - 28800 + d for k in range(-3, 4) for d in (-1, 0, 1)]  # local midnights
    values += [MIN_SECONDS, MAX_SECONDS, 0, -1]
    return values


def test_local_day_matches_python(spark):
    values = _seconds()
    df = spark.createDataFrame([(v,) for v in values], "t bigint")
    got = {r.t: r.d for r in df.select("t", local_day("t").alias("d")).collect()}
    for v in values:
        day = dt.datetime.fromtimestamp(v, UTC8)
        assert got[v] == f"{day.year:04d}{day.month:02d}{day.day:02d}", v


def test_day_window_start_matches_python(spark):
    values = [v for v in _seconds() if -10**10 <= v <= 10**10]
    df = spark.createDataFrame([(v,) for v in values], "t bigint")
    got = {
        r.t: r.w for r in df.select("t", F.unix_seconds(epoch_window_start(F.col("t"), 86400)).alias("w")).collect()
    }
    for v in values:
        assert got[v] == v - v % 86400, v  # Python's % floors, like an epoch-aligned window
