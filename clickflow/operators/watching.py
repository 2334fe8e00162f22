"""How long, how many at once, and before which orders users watch videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.days import fixed_offset_seconds, local_day
from clickflow.schema import APP_TIME_ZONE, COMPLETE_ORDER, END_VIDEO, START_VIDEO

DAY = 86400


def viewings(events: DataFrame) -> DataFrame:
    """Finished viewings with a positive length: `uid, dt, video_id, start, end` (end exclusive)."""
    rows = events.where((F.col("event_key") == END_VIDEO) & (F.col("start_video_time") < F.col("end_video_time")))
    return rows.select("uid", "dt", "video_id", F.col("start_video_time").alias("start"), F.col("end_video_time").alias("end"))


def covered_stretches(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The time covered by at least one span of each key, as stretches without a gap; touching spans are one stretch.

    Of spans that start together only the longest counts.  They are reduced before the
    shuffle, so a key has at most one row a second, however many spans it has.
    """
    longest = spans.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    numbered = longest.withColumn("_begins", begins.cast("int")).withColumn("_stretch", F.sum("_begins").over(so_far))
    return numbered.groupBy(*keys, "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_stretch")


def study_time_per_day(events: DataFrame) -> DataFrame:
    """Seconds that each user really watched per `dt`, the longest stretch without a gap, and the number of videos."""
    watched, key = viewings(events), ["uid", "dt"]
    length = F.col("end") - F.col("start")
    times = covered_stretches(watched, key).groupBy(*key).agg(F.sum(length).alias("study_seconds"), F.max(length).alias("longest_seconds"))
    return times.join(watched.groupBy(*key).agg(F.count_distinct("video_id").alias("videos")), key)


def peak_viewers_per_day(events: DataFrame, tz: str = APP_TIME_ZONE, longest: int = DAY) -> DataFrame:
    """The most users watching in the same second of each local day, and the first such second.

    `tz` is a fixed offset.  Viewings over `longest` seconds are clock errors.  Each is split
    at midnight, so days are counted independently of each other.
    """
    offset = fixed_offset_seconds(tz)
    sound = viewings(events).where(F.col("end") - F.col("start") <= longest)

    def day_number(second: Column) -> Column:
        return F.floor((second + offset) / DAY)

    days = sound.select("uid", "start", "end", F.explode(F.sequence(day_number(F.col("start")), day_number(F.col("end") - 1))).alias("day"))
    midnight = F.col("day") * DAY - offset
    clipped = days.select("uid", "day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + DAY).alias("end"))
    stretches = covered_stretches(clipped, ["uid", "day"])
    changes = stretches.select("day", F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")), F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"))
    )))
    per_second = changes.groupBy("day", "second").agg(F.sum("change").alias("change"))  # at most one row a second
    so_far = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    watching = per_second.select("day", "second", F.sum("change").over(so_far).alias("viewers"))
    peak = watching.groupBy("day").agg(F.max(F.struct("viewers", (-F.col("second")).alias("earliest"))).alias("peak"))
    return peak.select(
        local_day(F.col("day") * DAY - offset, tz).alias("dt"), F.col("peak.viewers").alias("peak_viewers"), (-F.col("peak.earliest")).alias("peak_time")
    )


def videos_before_orders(events: DataFrame) -> DataFrame:
    """Viewers of each video, and the orders (and buyers) whose user had started it last before the order.

    A row without a video holds the orders before any start.  A user's last start is looked
    for on the order's own day first and then among the last starts of earlier days, so a
    busy user's events are never sorted in one task.
    """
    day = F.floor(F.col("event_time") / DAY).alias("day")
    started = events.where((F.col("event_key") == START_VIDEO) & F.col("video_id").isNotNull())
    starts = started.groupBy("uid", day, "event_time").agg(F.min("video_id").alias("video_id"))
    orders = events.where(F.col("event_key") == COMPLETE_ORDER).select("uid", day, "event_time").distinct()
    # At the same second a start comes before the order.
    both = starts.withColumn("is_order", F.lit(False)).unionByName(orders.withColumn("is_order", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("uid", "day").orderBy("event_time", "is_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_today", F.last("video_id", ignorenulls=True).over(before)).where("is_order")
    earlier = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_starts = both.groupBy("uid", "day").agg(F.max_by("video_id", F.when(~F.col("is_order"), F.col("event_time"))).alias("_last"))
    last_starts = last_starts.withColumn("_earlier", F.last("_last", ignorenulls=True).over(earlier))
    credited = found.drop("video_id").join(last_starts, ["uid", "day"]).withColumn("video_id", F.coalesce("_today", "_earlier"))

    def per_video(rows: DataFrame, count: str, users: str) -> DataFrame:
        per_user = rows.groupBy("video_id", "uid").agg(F.count(F.lit(1)).alias("_n"))
        return per_user.groupBy("video_id").agg(F.sum("_n").alias(count), F.count(F.lit(1)).alias(users))

    viewers = per_video(started, "starts", "viewers").withColumns({"orders": F.lit(0), "buyers": F.lit(0)})
    buyers = per_video(credited, "orders", "buyers").withColumns({"starts": F.lit(0), "viewers": F.lit(0)})
    return viewers.unionByName(buyers).groupBy("video_id").agg(*[F.sum(c).alias(c) for c in ("viewers", "orders", "buyers")])
