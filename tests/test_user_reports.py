"""Study time, peaks, return and percentiles on small made-up rows."""

import random

import pytest

from clickflow.operators import delays, users, watching
from clickflow.schema import USER_BEHAVIOR_SCHEMA


def _events(spark, rows):
    names = USER_BEHAVIOR_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], USER_BEHAVIOR_SCHEMA)


def _viewing(uid, start, end, video="v", dt="20240301"):
    return {"uid": uid, "dt": dt, "video_id": video, "start_video_time": start, "end_video_time": end, "event_key": "endVideo", "event_time": end}


def test_overlapping_touching_nested_and_repeated_viewings_count_once(spark):
    rows = [_viewing("a", 0, 10), _viewing("a", 0, 10), _viewing("a", 10, 15, "w"), _viewing("a", 2, 5, None), _viewing("a", 20, 24), _viewing("a", 9, 9), _viewing("b", 5, None)]
    found = watching.study_time_per_day(_events(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("a", "20240301", 19, 15, 2)]


def test_peak_counts_a_user_on_two_devices_once_and_splits_viewings_at_midnight(spark):
    midnight = 1709308800  # 2024-03-02 00:00 at UTC+8
    rows = [_viewing("a", midnight - 10, midnight + 10), _viewing("a", midnight - 5, midnight + 5), _viewing("b", midnight + 2, midnight + 4), _viewing("c", 0, 90000)]
    found = sorted(map(tuple, watching.peak_viewers_per_day(_events(spark, rows)).collect()))
    assert found == [("20240301", 1, midnight - 10), ("20240302", 2, midnight + 2)]


def test_days_without_visitors_are_rows_with_zero(spark):
    rows = [{"uid": u, "dt": dt, "channel": c, "event_key": "login", "event_time": 1}
            for u, dt, c in [("a", "20240228", None), ("a", "20240302", "x"), ("b", "20240228", None), ("b", "20240228", "x"), ("c", "20240302", "x")]]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in users.new_user_retention(_events(spark, rows)).collect()}
    assert [found["20240228", None, n] for n in range(4)] == [(2, 2), (2, 0), (2, 0), (2, 1)]  # over the leap day
    assert [found["20240228", "x", n] for n in range(4)] == [(1, 1), (1, 0), (1, 0), (1, 0)]
    assert found["20240302", "x", 0] == (1, 1) and len(found) == 9


def test_profiles_need_one_shuffle(spark):
    plan = users.user_profiles(_events(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("spread", [3, 5000, 10**11])
def test_percentiles_are_exact(spark, spread):
    chance = random.Random(spread)
    values = {key: [chance.randint(-spread, spread) for _ in range(size)] for key, size in (("a", 1), ("b", 2), ("c", 999))}
    rows = spark.createDataFrame([(k, v) for k, found in values.items() for v in found], "key string, value long").groupBy("key", "value").count()
    found = {(r.key, r.percent): r.value for r in delays.exact_percentiles(rows.withColumnRenamed("count", "n"), ["key"], [50, 99, 100]).collect()}
    for key, all_values in values.items():
        for percent in (50, 99, 100):
            assert found[key, percent] == sorted(all_values)[-(-len(all_values) * percent // 100) - 1]
