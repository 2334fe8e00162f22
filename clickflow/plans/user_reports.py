"""Reports on what users do over days: study time, return, ways to an order, and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import delays, order_chances, recommendations, users, watching
from clickflow.plans import sql_fragments
from clickflow.sources.tables import read_table


def study_time_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each user really studied per day; overlapping and repeated viewings count once."""
    return watching.study_time_per_day(read_table(spark, tables_dir, "user_behavior"))


def peak_viewers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most users watching at the same moment of each day, to plan video capacity."""
    return watching.peak_viewers_per_day(read_table(spark, tables_dir, "user_behavior"))


def videos_before_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's viewers and the orders that followed it."""
    return watching.videos_before_orders(read_table(spark, tables_dir, "user_behavior"))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest known attributes and activity."""
    return users.user_profiles(read_table(spark, tables_dir, "user_behavior"))


def new_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users won per day and channel come back on each later day."""
    return users.new_user_retention(read_table(spark, tables_dir, "user_behavior"))


def order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, users who start a video, then open the order page, then order, within a week."""
    return users.order_funnel(read_table(spark, tables_dir, "user_behavior"))


def event_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach each topic partition, to choose watermarks and find wrong clocks."""
    return delays.event_delay_report(read_table(spark, tables_dir, "topic_messages"))


def recommend_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new videos for every user, learned from what all users have started."""
    starts = recommendations.video_starts(read_table(spark, tables_dir, "user_behavior"))
    return recommendations.recommend_videos(spark, starts)


def recommendation_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a hidden video is among a user's ten recommended ones, beside the ten most-started ones."""
    return recommendations.hit_rates(spark, recommendations.video_starts(read_table(spark, tables_dir, "user_behavior")))


# Expected results as DuckDB SQL over the same tables (registered as views), used by the tests.

def order_chance_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-member's chance of an order in the coming week, to decide whom to approach."""
    return order_chances.order_chances(read_table(spark, tables_dir, "user_behavior"), read_table(spark, tables_dir, "vip_users"))


def order_chances_in_hindsight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well last week's chances foretold the orders since, beside a ranking by activity alone."""
    return order_chances.chances_in_hindsight(read_table(spark, tables_dir, "user_behavior"), read_table(spark, tables_dir, "vip_users"))


_VIEWINGS = "SELECT * FROM user_behavior WHERE event_key = 'endVideo' AND start_video_time < end_video_time"

STUDY_TIME_PER_DAY_SQL = f"""
WITH viewing AS ({_VIEWINGS}),
longest AS (SELECT uid, dt, start_video_time AS s, max(end_video_time) AS e FROM viewing GROUP BY ALL),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY uid, dt ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM longest
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY uid, dt ORDER BY s) AS stretch FROM marked),
stretches AS (SELECT uid, dt, max(e) - min(s) AS seconds FROM numbered GROUP BY uid, dt, stretch)
SELECT uid, dt, sum(seconds) AS study_seconds, max(seconds) AS longest_seconds,
       (SELECT count(DISTINCT video_id) FROM viewing v WHERE v.uid = s.uid AND v.dt = s.dt) AS videos
FROM stretches s GROUP BY uid, dt
"""

# Viewers can only rise where a viewing starts or a day begins, so only those seconds are counted.
PEAK_VIEWERS_PER_DAY_SQL = f"""
WITH viewing AS (SELECT DISTINCT uid, start_video_time AS s, end_video_time AS e FROM ({_VIEWINGS}) WHERE end_video_time - start_video_time <= 86400),
moment AS (
  SELECT s AS t FROM viewing UNION
  SELECT (e - 1 + 28800) // 86400 * 86400 - 28800 FROM viewing WHERE (e - 1 + 28800) // 86400 > (s + 28800) // 86400
),
watching AS (SELECT t, count(DISTINCT uid) AS n FROM moment JOIN viewing ON s <= t AND t < e GROUP BY t)
SELECT {sql_fragments.local_day('t')} AS dt, max(n) AS peak_viewers, arg_min(t, (-n, t)) AS peak_time FROM watching GROUP BY dt
"""

VIDEOS_BEFORE_ORDERS_SQL = """
WITH starts AS (
  SELECT uid, event_time, min(video_id) AS video_id FROM user_behavior
  WHERE event_key = 'startVideo' AND video_id IS NOT NULL GROUP BY uid, event_time
),
orders AS (SELECT DISTINCT uid, event_time FROM user_behavior WHERE event_key = 'completeOrder'),
credited AS (SELECT o.uid, s.video_id FROM orders o ASOF LEFT JOIN starts s ON o.uid = s.uid AND o.event_time >= s.event_time),
viewers AS (
  SELECT video_id, count(DISTINCT uid) AS viewers FROM user_behavior WHERE event_key = 'startVideo' AND video_id IS NOT NULL GROUP BY video_id
),
buyers AS (SELECT video_id, count(*) AS orders, count(DISTINCT uid) AS buyers FROM credited GROUP BY video_id)
SELECT coalesce(v.video_id, b.video_id) AS video_id, coalesce(viewers, 0) AS viewers, coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers
FROM viewers v FULL JOIN buyers b ON v.video_id = b.video_id
"""

_LATEST = ", ".join(f"arg_max({c}, (event_time, {c})) FILTER ({c} IS NOT NULL) AS {c}" for c in users.PROFILE_ATTRIBUTES)

USER_PROFILES_SQL = f"""
SELECT uid, {_LATEST}, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days
FROM (SELECT * REPLACE ({sql_fragments.mask('phone')} AS phone) FROM user_behavior) GROUP BY uid
"""

NEW_USER_RETENTION_SQL = """
WITH first AS (SELECT uid, min(dt) AS first_dt FROM user_behavior GROUP BY uid),
member AS (SELECT DISTINCT uid, first_dt, channel FROM user_behavior JOIN first USING (uid) WHERE dt = first_dt),
cohort AS (SELECT first_dt, channel, count(*) AS new_users FROM member GROUP BY ALL),
calendar AS (
  SELECT *, unnest(generate_series(0, date_diff('day', strptime(first_dt, '%Y%m%d'), (SELECT strptime(max(dt), '%Y%m%d') FROM user_behavior)))) AS days_after
  FROM cohort
)
SELECT first_dt, channel, days_after::INTEGER AS days_after, new_users,
       (SELECT count(DISTINCT u.uid) FROM member m JOIN user_behavior u USING (uid)
        WHERE m.first_dt = c.first_dt AND m.channel IS NOT DISTINCT FROM c.channel
          AND u.dt = strftime(strptime(c.first_dt, '%Y%m%d') + to_days(c.days_after::INTEGER), '%Y%m%d')) AS returned_users
FROM calendar c
"""

ORDER_FUNNEL_SQL = """
WITH starter AS (SELECT dt, uid, min(event_time) AS s FROM user_behavior WHERE event_key = 'startVideo' GROUP BY dt, uid),
page AS (
  SELECT starter.dt, uid, s, min(event_time) AS p FROM starter JOIN user_behavior u USING (uid)
  WHERE u.event_key = 'enterOrderPage' AND u.event_time BETWEEN s AND s + 604800 GROUP BY ALL
),
buyer AS (
  SELECT DISTINCT page.dt, uid FROM page JOIN user_behavior u USING (uid)
  WHERE u.event_key = 'completeOrder' AND u.event_time BETWEEN p AND s + 604800
)
SELECT dt, count(*) AS starters, (SELECT count(*) FROM page WHERE page.dt = starter.dt) AS page_users,
       (SELECT count(*) FROM buyer WHERE buyer.dt = starter.dt) AS order_users
FROM starter GROUP BY dt
"""

EVENT_DELAY_REPORT_SQL = f"""
WITH {sql_fragments.split_messages()},
delayed AS (
  SELECT topic, part_id, CASE WHEN len(f) = 17 AND regexp_full_match(f[17], '[+-]?[0-9]{{1,12}}')
    THEN epoch_us(broker_time) // 1000000 - CAST(f[17] AS BIGINT) END AS delay
  FROM msg
)
SELECT topic, part_id, count(*) AS messages, count(*) - count(delay) AS undated, count(*) FILTER (delay < 0) AS ahead,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM delayed GROUP BY topic, part_id
"""
