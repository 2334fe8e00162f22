"""Reports over the warehouse table `user_behavior`.

The default days are those of the sample schedule over March 2024; pass
`day=` for any other run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import geo, monitors, privacy, reports
from clickflow.plans import sql_fragments
from clickflow.session import new_run_dir
from clickflow.sinks.warehouse import read_warehouse, write_warehouse
from clickflow.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior")


def study_feedback(spark: SparkSession, tables_dir: str, day: str = "20240315") -> DataFrame:
    """Users who started a video and users who completed one on `day` (one row)."""
    return reports.study_feedback(_events(spark, tables_dir), day)


def study_feedback_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study feedback report for every day of the table."""
    return reports.study_feedback_all_days(_events(spark, tables_dir))


def users_by_version(spark: SparkSession, tables_dir: str, day: str = "20240315") -> DataFrame:
    """Distinct users per operating system and app version on `day`."""
    return reports.users_by_version(_events(spark, tables_dir), day)


def users_by_version_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per day, operating system and app version."""
    return reports.users_by_version_all_days(_events(spark, tables_dir))


def approx_users_by_version_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day, operating system and app version."""
    return reports.approx_users_by_version_all_days(_events(spark, tables_dir))


def new_users_by_channel(spark: SparkSession, tables_dir: str, day: str = "20240310") -> DataFrame:
    """Users first seen on `day`, per download channel."""
    return reports.new_users_by_channel(_events(spark, tables_dir), day)


def new_users_by_channel_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per channel for every day, each user on their first day."""
    return reports.new_users_by_channel_all_days(_events(spark, tables_dir))


def new_users_on_day(spark: SparkSession, tables_dir: str, day: str = "20240310") -> DataFrame:
    """The users first seen on `day`, with their rows that day."""
    return reports.new_users_on_day(_events(spark, tables_dir), day)


def first_seen_day_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first day and rows on it."""
    return reports.first_seen_days(_events(spark, tables_dir))


FIRST_SEEN_SCHEMA = "uid string, first_dt string"


def build_first_seen(spark: SparkSession, events: DataFrame, path: str, before: str | None = None) -> None:
    """Write the first-seen table (`uid, first_dt`, partitioned by `first_dt`) from the history.

    With `before`, only days earlier than it are used; later days are then
    added one at a time with `add_first_seen_day`.
    """
    history = events.where(F.col("dt") < F.lit(before)) if before else events
    first = history.groupBy("uid").agg(F.min("dt").alias("first_dt"))
    first.hint("rebalance", "first_dt").write.mode("errorifexists").partitionBy("first_dt").parquet(path)


def add_first_seen_day(spark: SparkSession, events: DataFrame, path: str, day: str) -> None:
    """Add the users first seen on `day`; rerunning a day replaces only its own partition.

    Reads the day's rows and the users first seen before it, never the event history.
    """
    table = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(path)
    known = table.where(F.col("first_dt") < F.lit(day))
    fresh = reports.first_seen_on(events, known, day)
    (
        fresh.select("uid", "first_dt").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("first_dt").parquet(path)
    )


def new_users_by_channel_incremental(
    spark: SparkSession, tables_dir: str, day: str = "20240310", first_seen_path: str | None = None
) -> DataFrame:
    """New users per channel on `day`, kept up with a first-seen table.

    A daily schedule passes a maintained `first_seen_path`; the run then
    reads only `day`'s rows and the first-seen table.  Without one, the table
    is first built from the days before `day` in a fresh folder.
    """
    events = _events(spark, tables_dir)
    if first_seen_path is None:
        first_seen_path = new_run_dir(spark, "first_seen")
        build_first_seen(spark, events, first_seen_path, before=day)
    add_first_seen_day(spark, events, first_seen_path, day)
    first_seen = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(first_seen_path)
    return reports.new_users_by_channel_from_first_seen(events, first_seen, day)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and rows per day."""
    return reports.daily_active_users(_events(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day (HyperLogLog++, about 1% standard error)."""
    return reports.approx_daily_active_users(_events(spark, tables_dir))


def unmasked_phone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rows and users still holding an unmasked mobile number."""
    return privacy.unmasked_phone_audit(_events(spark, tables_dir))


def mask_behavior_phones(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the table again, partitioned by day, with every phone masked; returns the new table.

    The masked table goes to a new location (`table_path`, which must not
    exist); pointing readers at it replaces the old version without deleting it.
    """
    target = table_path or new_run_dir(spark, "masked_user_behavior")
    write_warehouse(privacy.mask_behavior_phones(_events(spark, tables_dir)), target)
    return read_warehouse(spark, target)


def resolve_ip_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address of the table with its IPv4 number and region."""
    lookup = geo.RegionLookup.build(read_table(spark, tables_dir, "ip_ranges"))
    return geo.resolve_ip_regions(_events(spark, tables_dir), lookup)


def validate_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed, out-of-range and overlapping IP ranges."""
    return geo.validate_ip_ranges(read_table(spark, tables_dir, "ip_ranges"))


def orders_by_region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders per province and day over the warehouse history."""
    lookup = geo.RegionLookup.build(read_table(spark, tables_dir, "ip_ranges"))
    return monitors.orders_by_region_from_rows(_events(spark, tables_dir), lookup)


def abnormal_order_users_history(spark: SparkSession, tables_dir: str, min_visits: int = 3) -> DataFrame:
    """Non-members with at least `min_visits` order-page rows on one warehouse day."""
    members = read_table(spark, tables_dir, "vip_users")
    return monitors.order_page_days_from_rows(_events(spark, tables_dir), members, min_visits)


# Expected results as DuckDB SQL over the same tables (registered as views), used by the tests.

STUDY_FEEDBACK_SQL = """
SELECT count(DISTINCT CASE WHEN event_key = 'startVideo' THEN uid END) AS watch_video_count,
       count(DISTINCT CASE WHEN event_key = 'endVideo'
                            AND end_video_time - start_video_time >= video_length THEN uid END)
         AS complete_video_count
FROM user_behavior WHERE dt = '20240315'
"""

STUDY_FEEDBACK_ALL_DAYS_SQL = """
SELECT dt,
       count(DISTINCT CASE WHEN event_key = 'startVideo' THEN uid END) AS watch_video_count,
       count(DISTINCT CASE WHEN event_key = 'endVideo'
                            AND end_video_time - start_video_time >= video_length THEN uid END)
         AS complete_video_count
FROM user_behavior GROUP BY dt
"""

USERS_BY_VERSION_SQL = """
SELECT os, version, count(DISTINCT uid) AS user_count
FROM user_behavior WHERE dt = '20240315' GROUP BY os, version
"""

USERS_BY_VERSION_ALL_DAYS_SQL = """
SELECT dt, os, version, count(DISTINCT uid) AS user_count FROM user_behavior GROUP BY dt, os, version
"""

NEW_USERS_BY_CHANNEL_SQL = """
SELECT t.channel, count(DISTINCT t.uid) AS new_user_count
FROM user_behavior t
WHERE t.dt = '20240310'
  AND NOT EXISTS (SELECT 1 FROM user_behavior h WHERE h.uid = t.uid AND h.dt < '20240310')
GROUP BY t.channel
"""

NEW_USERS_BY_CHANNEL_ALL_DAYS_SQL = """
WITH first AS (SELECT uid, min(dt) AS first_dt FROM user_behavior GROUP BY uid)
SELECT b.dt, b.channel, count(DISTINCT b.uid) AS new_user_count
FROM user_behavior b JOIN first f ON b.uid = f.uid AND b.dt = f.first_dt
GROUP BY b.dt, b.channel
"""

NEW_USERS_BY_CHANNEL_INCREMENTAL_SQL = NEW_USERS_BY_CHANNEL_SQL

NEW_USERS_ON_DAY_SQL = """
SELECT t.uid, count(*) AS rows_on_day
FROM user_behavior t
WHERE t.dt = '20240310'
  AND NOT EXISTS (SELECT 1 FROM user_behavior h WHERE h.uid = t.uid AND h.dt < '20240310')
GROUP BY t.uid
"""

FIRST_SEEN_DAY_PER_USER_SQL = """
WITH first AS (SELECT uid, min(dt) AS first_dt FROM user_behavior GROUP BY uid)
SELECT f.uid, f.first_dt, count(*) AS first_rows
FROM user_behavior b JOIN first f ON b.uid = f.uid AND b.dt = f.first_dt
GROUP BY f.uid, f.first_dt
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT dt, count(DISTINCT uid) AS users, count(*) AS rows FROM user_behavior GROUP BY dt
"""

UNMASKED_PHONE_AUDIT_SQL = """
SELECT dt, count(*) AS rows, count(DISTINCT uid) AS users
FROM user_behavior WHERE regexp_matches(phone, '[0-9]{11}') GROUP BY dt
"""

MASK_BEHAVIOR_PHONES_SQL = f"""
SELECT * REPLACE ({sql_fragments.mask('phone')} AS phone) FROM user_behavior
"""

RESOLVE_IP_REGIONS_SQL = f"""
WITH ips AS (SELECT DISTINCT ip FROM user_behavior WHERE ip IS NOT NULL),
numbered AS (SELECT ip, {sql_fragments.ip_number('ip')} AS ip_number FROM ips)
SELECT n.ip, n.ip_number, coalesce(r.region, '未知') AS region
FROM numbered n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
"""

VALIDATE_IP_RANGES_SQL = """
SELECT ip_start, ip_end, 'reversed' AS problem FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT ip_start, ip_end, 'out_of_range' FROM ip_ranges
WHERE least(ip_start, ip_end) < 0 OR greatest(ip_start, ip_end) > 4294967295
UNION ALL
SELECT * FROM (
  WITH numbered AS (SELECT *, row_number() OVER () AS id FROM ip_ranges WHERE ip_start <= ip_end)
  SELECT a.ip_start, a.ip_end, 'overlap' AS problem FROM numbered a
  WHERE EXISTS (SELECT 1 FROM numbered b
                WHERE b.id <> a.id AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end)
)
"""

ORDERS_BY_REGION_HISTORY_SQL = f"""
WITH orders AS (
  SELECT dt, {sql_fragments.ip_number('ip')} AS ip_number FROM user_behavior WHERE event_key = 'completeOrder'
)
SELECT coalesce(r.region, '未知') AS province, o.dt, count(*) AS cnt
FROM orders o LEFT JOIN ip_ranges r ON o.ip_number BETWEEN r.ip_start AND r.ip_end
GROUP BY 1, 2
"""

ABNORMAL_ORDER_USERS_HISTORY_SQL = """
SELECT uid, dt, count(*) AS visits
FROM user_behavior b
WHERE event_key = 'enterOrderPage' AND NOT EXISTS (SELECT 1 FROM vip_users v WHERE v.uid = b.uid)
GROUP BY uid, dt HAVING count(*) >= 3
"""
