"""The incremental new-user report equals the report over the full history."""

import os

from clickflow.operators import reports
from clickflow.plans import warehouse_reports
from clickflow.sources.tables import read_table


def _counts(df):
    return sorted((r.channel, r.new_user_count) for r in df.collect())


def test_day_by_day_updates_match_full_history(spark, tables_dir, scratch):
    events = read_table(spark, tables_dir, "user_behavior")
    days = sorted(r.dt for r in events.select("dt").distinct().collect())
    path = os.path.join(scratch, "first_seen")
    warehouse_reports.build_first_seen(spark, events, path, before=days[0])
    for day in days:
        warehouse_reports.add_first_seen_day(spark, events, path, day)
    warehouse_reports.add_first_seen_day(spark, events, path, days[3])  # a rerun changes nothing
    first_seen = spark.read.schema(warehouse_reports.FIRST_SEEN_SCHEMA).parquet(path)
    expected = {r.uid: r.first_dt for r in reports.first_seen_days(events).collect()}
    assert {r.uid: r.first_dt for r in first_seen.collect()} == expected
    for day in (days[0], days[1], days[-1]):
        assert _counts(reports.new_users_by_channel_from_first_seen(events, first_seen, day)) == _counts(
            reports.new_users_by_channel(events, day)
        )
