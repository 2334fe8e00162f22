"""Chances of an order: who gets one, and how well they foretell the week that was held back."""

import os

from clickflow.operators import order_chances
from clickflow.sources.tables import read_table

SCHEMA = "uid string, event_key string, dt string"


def test_chances_rank_as_well_as_activity_and_match_the_share_of_buyers(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    events, members = (read_table(spark, tables, name) for name in ("user_behavior", "vip_users"))
    found = order_chances.chances_in_hindsight(events, members).first()
    assert found.users > 1000 and found.by_chance >= found.by_rows - 0.02
    assert found.ordered / 2 <= found.mean_chance <= 2 * found.ordered


def test_every_non_member_gets_one_chance(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "odd"), "user_behavior")
    members = read_table(spark, os.path.join(data_root, "odd"), "vip_users")
    rows = order_chances.order_chances(events, members).collect()
    expected = {r.uid for r in events.select("uid").distinct().collect()} - {r.uid for r in members.collect()}
    assert len(rows) == len(expected) and {r.uid for r in rows} == expected
    assert all(0 <= r.chance <= 1 for r in rows)


def test_short_tables(spark):
    members = spark.createDataFrame([("m",)], "uid string")
    week = spark.createDataFrame([("a", "login", "20240301"), ("a", "login", "20240307"), ("m", "login", "20240307")], SCHEMA)
    assert [tuple(r) for r in order_chances.order_chances(week, members).collect()] == [("a", order_chances.UNKNOWN)]
    assert order_chances.order_chances(week.limit(0), members).collect() == []
    assert order_chances.chances_in_hindsight(week, members).collect() == []
    nobody = week.union(spark.createDataFrame([("b", "login", "20240310")], SCHEMA))  # no order to learn from
    assert {r.uid: r.chance for r in order_chances.order_chances(nobody, members).collect()} == {"a": 0.0, "b": 0.0}
