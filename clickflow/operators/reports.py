"""Daily usage reports over the warehouse table `user_behavior`.

Each report takes the table as a DataFrame; single-day forms filter on the
partition column `dt` so only that day's files are read.  Distinct user counts
are computed as a per-user pre-aggregation followed by a count, which Spark
combines map-side: a busy shared account collapses to one row per task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schema import END_VIDEO, START_VIDEO


def _started(df: DataFrame) -> Column:
    return df["event_key"] == F.lit(START_VIDEO)


def _completed(df: DataFrame) -> Column:
    # NULL in any operand means "not completed".
    watched = df["end_video_time"] - df["start_video_time"]
    return F.coalesce(
        (df["event_key"] == F.lit(END_VIDEO)) & (watched >= df["video_length"]), F.lit(False)
    )


def _feedback_flags(events: DataFrame, *keys: str) -> DataFrame:
    started = F.coalesce(_started(events), F.lit(False)).cast("int")
    completed = _completed(events).cast("int")
    return events.groupBy(*keys, "uid").agg(
        F.max(started).alias("_started"), F.max(completed).alias("_completed")
    )


def _count_flags(per_user: DataFrame, *keys: str) -> DataFrame:
    return per_user.groupBy(*keys).agg(
        F.count(F.when(F.col("_started") == 1, 1)).alias("watch_video_count"),
        F.count(F.when(F.col("_completed") == 1, 1)).alias("complete_video_count"),
    )


def study_feedback(events: DataFrame, day: str) -> DataFrame:
    """Users who started a video and users who completed one on `day`.

    Exactly one row; `(0, 0)` for a day without rows.  The counts are
    independent: a completer needs no `startVideo` row.
    """
    watched = F.col("event_key").isin(START_VIDEO, END_VIDEO)
    return _count_flags(_feedback_flags(events.where((F.col("dt") == F.lit(day)) & watched)))


def study_feedback_all_days(events: DataFrame) -> DataFrame:
    """`study_feedback` for every `dt` of the table, in one pass."""
    return _count_flags(_feedback_flags(events, "dt"), "dt")


def nightly_report(events: DataFrame, day: str) -> DataFrame:
    """The day's `study_feedback` with its active users and those without a row on an earlier day; always one row."""
    today = _feedback_flags(events.where(F.col("dt") == F.lit(day)))
    earlier = events.where(F.col("dt") < F.lit(day)).select("uid").distinct().withColumn("_known", F.lit(True))
    return today.join(earlier, "uid", "left").agg(
        F.lit(day).alias("dt"),
        F.count(F.when(F.col("_started") == 1, 1)).alias("watch_video_count"),
        F.count(F.when(F.col("_completed") == 1, 1)).alias("complete_video_count"),
        F.count("uid").alias("active_users"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("new_users"),
    )


def users_by_version(events: DataFrame, day: str) -> DataFrame:
    """Distinct users per `(os, version)` on `day`, over all event types."""
    day_rows = events.where(F.col("dt") == F.lit(day))
    return day_rows.groupBy("os", "version").agg(F.count_distinct("uid").alias("user_count"))


def users_by_version_all_days(events: DataFrame) -> DataFrame:
    """Distinct users per `(dt, os, version)` for every day, in one pass."""
    return events.groupBy("dt", "os", "version").agg(F.count_distinct("uid").alias("user_count"))


def approx_users_by_version_all_days(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per `(dt, os, version)`.

    One hash aggregation with fixed-size sketches: no distinct-uid shuffle,
    which is what makes it cheaper than the exact form on very large days.
    """
    return events.groupBy("dt", "os", "version").agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("user_estimate")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and rows (repeats included) per day."""
    per_user = events.groupBy("dt", "uid").agg(F.count(F.lit(1)).alias("_rows"))
    return per_user.groupBy("dt").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_rows").alias("rows")
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (relative std. error `rsd`)."""
    return events.groupBy("dt").agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("users_estimate")
    )


def first_seen_days(events: DataFrame) -> DataFrame:
    """First day (`first_dt`) per uid and its number of rows that day (`first_rows`)."""
    per_day = events.groupBy("uid", "dt").agg(F.count(F.lit(1)).alias("_rows"))
    first = per_day.groupBy("uid").agg(F.min(F.struct("dt", "_rows")).alias("_first"))
    return first.select(
        "uid", F.col("_first.dt").alias("first_dt"), F.col("_first._rows").alias("first_rows")
    )


def new_users_on_day(events: DataFrame, day: str) -> DataFrame:
    """Users with a row on `day` and none before it, with their row count that day.

    Earlier days are reduced to distinct uids before the anti join; the join
    strategy (broadcast or shuffle) is left to adaptive execution, which sees
    the real size of both sides.
    """
    today = events.where(F.col("dt") == F.lit(day)).groupBy("uid").agg(
        F.count(F.lit(1)).alias("rows_on_day")
    )
    earlier = events.where(F.col("dt") < F.lit(day)).select("uid").distinct()
    return today.join(earlier, "uid", "left_anti")


def new_users_by_channel(events: DataFrame, day: str) -> DataFrame:
    """Users first seen on `day`, counted per channel they used that day."""
    day_rows = events.where(F.col("dt") == F.lit(day)).select("uid", "channel").distinct()
    earlier = events.where(F.col("dt") < F.lit(day)).select("uid").distinct()
    new_rows = day_rows.join(earlier, "uid", "left_anti")
    return new_rows.groupBy("channel").agg(F.count(F.lit(1)).alias("new_user_count"))


def new_users_by_channel_all_days(events: DataFrame) -> DataFrame:
    """For every day, users whose first day it is, counted per channel used that day.

    First days come from a per-uid aggregation; the day's channels from a
    distinct `(uid, dt, channel)` set.  Both are much smaller than the table
    and are joined on `(uid, dt)`, which spreads a busy uid over its days.
    """
    first = events.groupBy("uid").agg(F.min("dt").alias("dt"))
    channels = events.select("uid", "dt", "channel").distinct()
    return (
        channels.join(first, ["uid", "dt"], "left_semi")
        .groupBy("dt", "channel")
        .agg(F.count(F.lit(1)).alias("new_user_count"))
    )


def first_seen_on(day_rows: DataFrame, known_users: DataFrame, day: str) -> DataFrame:
    """The day's users not among `known_users`: new rows `(uid, first_dt)` of a first-seen table.

    `known_users` holds the uids first seen before `day`, one row each, so the
    anti join compares the day's distinct users with the user base instead of
    with every earlier event.
    """
    today = day_rows.where(F.col("dt") == F.lit(day)).select("uid").distinct()
    return today.join(known_users.select("uid"), "uid", "left_anti").withColumn("first_dt", F.lit(day))


def new_users_by_channel_from_first_seen(day_rows: DataFrame, first_seen: DataFrame, day: str) -> DataFrame:
    """`new_users_by_channel` for `day` from a first-seen table instead of the full history."""
    channels = day_rows.where(F.col("dt") == F.lit(day)).select("uid", "channel").distinct()
    new_uids = first_seen.where(F.col("first_dt") == F.lit(day)).select("uid")
    return (
        channels.join(new_uids, "uid", "left_semi")
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("new_user_count"))
    )
