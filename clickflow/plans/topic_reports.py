"""Batch forms of the order monitors over the whole event topic.

Used for backfills and to check the streaming monitors: each reads the topic
table once and gives the result the monitor would reach after consuming it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import monitors
from clickflow.operators.geo import RegionLookup
from clickflow.plans import sql_fragments
from clickflow.schema import REGION_TOTALS_SCHEMA, UID_SCHEMA
from clickflow.session import new_run_dir
from clickflow.sinks.batches import BatchStore, TableSpec
from clickflow.sources.tables import read_table
from clickflow.sources.topics import from_stored_positions

# The sample run compares days with this date; pass `as_of=` (or None for today) otherwise.
SAMPLE_AS_OF = _dt.date(2024, 4, 8)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _lookup(spark: SparkSession, tables_dir: str) -> RegionLookup:
    return RegionLookup.build(read_table(spark, tables_dir, "ip_ranges"))


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vip_users")


def orders_by_region_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-order messages per province and day over the whole topic."""
    return monitors.orders_by_region(_messages(spark, tables_dir), _lookup(spark, tables_dir))


def orders_by_region_recent(
    spark: SparkSession, tables_dir: str, as_of: _dt.date | None = SAMPLE_AS_OF, max_age_days: int = 12
) -> DataFrame:
    """Order totals of days at most `max_age_days` before `as_of` (later days pass)."""
    return monitors.orders_by_region(
        _messages(spark, tables_dir), _lookup(spark, tables_dir), as_of=as_of, max_age_days=max_age_days
    )


def order_events_with_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completed-order message with its province and local day."""
    return monitors.order_events_with_region(_messages(spark, tables_dir), _lookup(spark, tables_dir))


def non_member_order_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-page messages of non-members, one row per message."""
    rows = monitors.order_page_messages(_messages(spark, tables_dir))
    kept = monitors.without_members(rows, _members(spark, tables_dir))
    return kept.select("topic", "part_id", "offset", "uid", "broker_time")


def order_page_visits_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-page messages per non-member over the whole topic."""
    return monitors.order_page_visits(_messages(spark, tables_dir), _members(spark, tables_dir))


def abnormal_order_users_daily(spark: SparkSession, tables_dir: str, min_visits: int = 3) -> DataFrame:
    """Non-members with `min_visits` order-page events in one UTC day window of event time."""
    return monitors.order_page_bursts(
        _messages(spark, tables_dir), _members(spark, tables_dir),
        time_col="event_time", window_seconds=86400, min_visits=min_visits,
    )


def stream_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a consumer without a checkpoint starts, per stored partition."""
    return monitors.stream_start_positions(read_table(spark, tables_dir, "topic_offset"), _messages(spark, tables_dir))


def orders_by_region_from_stored_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals when the monitor starts fresh from the stored positions."""
    messages = from_stored_positions(_messages(spark, tables_dir), read_table(spark, tables_dir, "topic_offset"))
    return monitors.orders_by_region(messages, _lookup(spark, tables_dir))


def abnormal_order_users_from_stored_offsets(
    spark: SparkSession, tables_dir: str, min_visits: int = 3, interval_seconds: int = 5
) -> DataFrame:
    """Users the order-page monitor flags when it starts fresh from the stored positions."""
    messages = from_stored_positions(_messages(spark, tables_dir), read_table(spark, tables_dir, "topic_offset"))
    bursts = monitors.order_page_bursts(
        messages, _members(spark, tables_dir),
        time_col="broker_time", window_seconds=interval_seconds, min_visits=min_visits,
    )
    return bursts.select("uid").distinct()


def upsert_region_totals(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge fresh order totals into `vip_increment_analysis` by `(province, dt)`; returns the table."""
    spec = {"vip_increment_analysis": TableSpec(REGION_TOTALS_SCHEMA, ("province", "dt"))}
    store = BatchStore(spark, store_path or new_run_dir(spark, "region_totals"), spec)
    store.create({"vip_increment_analysis": read_table(spark, tables_dir, "vip_increment_analysis")})
    store.commit(0, {"vip_increment_analysis": orders_by_region_batch(spark, tables_dir)})
    return store.read("vip_increment_analysis")


def insert_flagged_users(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Add the users of the daily order-page check to `unpayment_record`; returns the set."""
    spec = {"unpayment_record": TableSpec(UID_SCHEMA, ("uid",))}
    store = BatchStore(spark, store_path or new_run_dir(spark, "flagged_users"), spec)
    store.create({"unpayment_record": read_table(spark, tables_dir, "unpayment_record")})
    flagged = abnormal_order_users_daily(spark, tables_dir).select("uid").distinct()
    store.commit(0, {"unpayment_record": flagged})
    return store.read("unpayment_record")


# Expected results as DuckDB SQL over the same tables (registered as views), used by the tests.

ORDERS_BY_REGION_BATCH_SQL = f"""
WITH {sql_fragments.labelled_orders()}
SELECT province, dt, count(*) AS cnt FROM labelled GROUP BY province, dt
"""

ORDERS_BY_REGION_RECENT_SQL = f"""
WITH {sql_fragments.labelled_orders()}
SELECT province, dt, count(*) AS cnt FROM labelled
WHERE {sql_fragments.recent('dt', '2024-04-08', 12)}
GROUP BY province, dt
"""

ORDER_EVENTS_WITH_REGION_SQL = f"""
WITH {sql_fragments.labelled_orders()}
SELECT topic, part_id, "offset", uid, ip, event_time, province, dt FROM labelled
"""

NON_MEMBER_ORDER_PAGE_EVENTS_SQL = f"""
WITH {sql_fragments.order_page_messages()}
SELECT topic, part_id, "offset", uid, broker_time FROM non_member
"""

ORDER_PAGE_VISITS_PER_USER_SQL = f"""
WITH {sql_fragments.order_page_messages()}
SELECT uid, count(*) AS visits FROM non_member GROUP BY uid
"""

ABNORMAL_ORDER_USERS_DAILY_SQL = f"""
WITH {sql_fragments.order_page_messages()},
timed AS (
  SELECT uid, TRY_CAST(event_text AS BIGINT) AS t FROM non_member
  WHERE regexp_full_match(event_text, '{sql_fragments.INTEGER_TEXT}') AND TRY_CAST(event_text AS BIGINT) IS NOT NULL
)
SELECT uid, make_timestamp((t - ((t % 86400) + 86400) % 86400) * 1000000) AS window_start, count(*) AS visits
FROM timed GROUP BY 1, 2 HAVING count(*) >= 3
"""

STREAM_START_POSITIONS_SQL = """
SELECT s.topic, s.part_id, s."offset" AS start_offset,
       min(m."offset") AS first_offset, count(m."offset") AS messages
FROM topic_offset s
LEFT JOIN topic_messages m ON m.topic = s.topic AND m.part_id = s.part_id AND m."offset" >= s."offset"
GROUP BY s.topic, s.part_id, s."offset"
"""

ORDERS_BY_REGION_FROM_STORED_OFFSETS_SQL = f"""
WITH {sql_fragments.labelled_orders(sql_fragments.STORED_POSITIONS)}
SELECT province, dt, count(*) AS cnt FROM labelled GROUP BY province, dt
"""

ABNORMAL_ORDER_USERS_FROM_STORED_OFFSETS_SQL = f"""
WITH {sql_fragments.order_page_messages(sql_fragments.STORED_POSITIONS)}
SELECT DISTINCT uid FROM (
  SELECT uid, epoch_us(broker_time) // 5000000 AS slot FROM non_member GROUP BY 1, 2 HAVING count(*) >= 3
)
"""

UPSERT_REGION_TOTALS_SQL = f"""
WITH {sql_fragments.labelled_orders()},
fresh AS (SELECT province, dt, count(*) AS cnt FROM labelled GROUP BY province, dt)
SELECT * FROM vip_increment_analysis v
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.province = v.province AND f.dt = v.dt)
UNION ALL
SELECT * FROM fresh
"""

INSERT_FLAGGED_USERS_SQL = f"""
WITH {sql_fragments.order_page_messages()},
timed AS (
  SELECT uid, TRY_CAST(event_text AS BIGINT) AS t FROM non_member
  WHERE regexp_full_match(event_text, '{sql_fragments.INTEGER_TEXT}') AND TRY_CAST(event_text AS BIGINT) IS NOT NULL
),
flagged AS (
  SELECT uid FROM timed GROUP BY uid, t - ((t % 86400) + 86400) % 86400 HAVING count(*) >= 3
)
SELECT uid FROM unpayment_record UNION SELECT uid FROM flagged
"""
