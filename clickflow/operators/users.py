"""What becomes of users: their latest attributes, their return, and their way to an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.phones import mask_phone
from clickflow.schema import COMPLETE_ORDER, ENTER_ORDER_PAGE, START_VIDEO

PROFILE_ATTRIBUTES = ["username", "gender", "level", "is_vip", "os", "channel", "phone", "version"]
DAY = 86400


def user_profiles(events: DataFrame) -> DataFrame:
    """Each user's latest known attributes, first and last day, and number of active days.

    Every attribute is the newest value that isn't NULL, the largest of those at the same
    time.  All of it is one aggregation, so the table is shuffled once.
    """
    masked = events.withColumn("phone", mask_phone("phone"))

    def latest(name: str) -> Column:
        value = F.when(F.col(name).isNotNull(), F.struct("event_time", name))
        return F.max(value)[name].alias(name)

    days = F.collect_set("dt")  # bounded by the calendar
    return masked.groupBy("uid").agg(
        *[latest(name) for name in PROFILE_ATTRIBUTES], F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.size(days).cast("bigint").alias("active_days")
    )


def new_user_retention(events: DataFrame) -> DataFrame:
    """For the users won per day and channel, how many have a row on each later calendar day of the table.

    Days without visitors count 0.  A user of two channels on the first day is in both cohorts.
    """
    active = events.select("uid", "dt").distinct()
    first = active.groupBy("uid").agg(F.min("dt").alias("dt"))
    members = events.select("uid", "dt", "channel").distinct().join(first, ["uid", "dt"], "left_semi").withColumnRenamed("dt", "first_dt")
    returned = members.join(active, "uid").groupBy("first_dt", "channel", "dt").agg(F.count(F.lit(1)).alias("returned_users"))
    # On the first day itself everyone returns, so the cohorts and their sizes are there.
    cohorts = returned.where("dt = first_dt").select("first_dt", "channel", F.col("returned_users").alias("new_users"))
    latest = events.agg(F.max("dt")).first()[0]
    day = F.to_date("first_dt", "yyyyMMdd")
    after = F.sequence(F.lit(0), F.datediff(F.to_date(F.lit(latest), "yyyyMMdd"), day))
    calendar = cohorts.select("*", F.explode(after).alias("days_after")).withColumn("_dt", F.date_format(F.date_add(day, F.col("days_after")), "yyyyMMdd"))
    visits = returned.select(F.col("first_dt").alias("_first"), F.col("channel").alias("_channel"), F.col("dt").alias("_visited"), "returned_users")
    same = (F.col("first_dt") == F.col("_first")) & F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("_dt") == F.col("_visited"))
    return calendar.join(visits, same, "left").select(
        "first_dt", "channel", "days_after", "new_users", F.coalesce("returned_users", F.lit(0)).cast("bigint").alias("returned_users")
    )


def order_funnel(events: DataFrame, seconds: int = 7 * DAY) -> DataFrame:
    """Per day, the users who start a video, those who then open the order page, and those who go on to order.

    Each user's time runs for `seconds` from their first start of the day.  Events are
    matched by user and day, so a busy user's events are spread over tasks.
    """
    starts = events.where(F.col("event_key") == START_VIDEO).groupBy("dt", "uid").agg(F.min("event_time").alias("begin"))
    starts = starts.withColumn("until", F.col("begin") + seconds)

    def day(second: str) -> Column:
        return F.floor(F.col(second) / DAY)

    def with_first(rows: DataFrame, event_key: str, since: str, name: str) -> DataFrame:
        """Add the time of the first such event from `since` to `until`, NULL if there is none."""
        wanted = events.where(F.col("event_key") == event_key).select("uid", day("event_time").alias("_day"), "event_time").distinct()
        days = rows.where(F.col(since).isNotNull()).withColumn("_day", F.explode(F.sequence(day(since), day("until"))))
        found = days.join(wanted, ["uid", "_day"]).where(F.col("event_time").between(F.col(since), F.col("until")))
        return rows.join(found.groupBy("dt", "uid").agg(F.min("event_time").alias(name)), ["dt", "uid"], "left")

    # An order counts from the first visit of the page on, so later visits need no look.
    followed = with_first(with_first(starts, ENTER_ORDER_PAGE, "begin", "page"), COMPLETE_ORDER, "page", "order")
    return followed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("starters"), F.count("page").alias("page_users"), F.count("order").alias("order_users")
    )
