"""The order monitors' logic, shared by their batch and streaming forms.

Messages carry the raw 17-field line in `value`.  The monitors only look at
the fields they need: duplicates count again and a bad number in an unused
field does not matter, so the cleaning job is deliberately not put in front.
Every function here works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.days import MAX_SECONDS, MIN_SECONDS, days_old, local_day, local_today
from clickflow.functions.ipv4 import ipv4_number
from clickflow.functions.records import FIELD_COUNT, field, strict_integer, with_fields
from clickflow.operators.geo import RegionLookup
from clickflow.schema import APP_TIME_ZONE, COMPLETE_ORDER, ENTER_ORDER_PAGE

MESSAGE_ID = ["topic", "part_id", "offset"]


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message with the fields the monitors use, split once.

    Adds `uid`, `ip`, `event_key` (NULL unless the value has exactly 17
    fields) and `event_time` (NULL when malformed); drops `value` and `msg_key`.
    """
    fields = F.col("_fields")
    right_count = F.size(fields) == FIELD_COUNT
    return with_fields(messages, "value", messages.columns).select(
        *[c for c in messages.columns if c not in ("value", "msg_key")],
        field(fields, "uid").alias("uid"),
        field(fields, "ip").alias("ip"),
        F.when(right_count, field(fields, "event_key")).alias("event_key"),
        strict_integer(field(fields, "event_time"), "bigint").alias("event_time"),
    )


def is_order(parsed: DataFrame) -> Column:
    """A counted completed-order message: exact event key and a well-formed event time."""
    return F.coalesce(
        (parsed["event_key"] == F.lit(COMPLETE_ORDER)) & parsed["event_time"].isNotNull(), F.lit(False)
    )


def is_order_page(parsed: DataFrame, need_time: bool = False) -> Column:
    """An order-page message; with `need_time`, only those with a well-formed event time."""
    hit = parsed["event_key"] == F.lit(ENTER_ORDER_PAGE)
    if need_time:
        hit = hit & parsed["event_time"].isNotNull()
    return F.coalesce(hit, F.lit(False))


def order_messages(messages: DataFrame) -> DataFrame:
    """Completed-order messages with a well-formed `event_time`: ids, `uid`, `ip`, `event_time`."""
    parsed = parsed_messages(messages)
    return parsed.where(is_order(parsed)).drop("event_key")


def order_page_messages(messages: DataFrame, need_time: bool = False) -> DataFrame:
    """Order-page messages: ids, `broker_time`, `uid`, `ip` and `event_time` (NULL if malformed)."""
    parsed = parsed_messages(messages)
    return parsed.where(is_order_page(parsed, need_time)).drop("event_key")


def without_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Drop rows whose `uid` equals a member uid as exact text; no members excludes nobody."""
    return df.join(members.select("uid"), "uid", "left_anti")


def order_events_with_region(messages: DataFrame, lookup: RegionLookup, tz: str = APP_TIME_ZONE) -> DataFrame:
    """One row per counted order message with its `province` and local day `dt`."""
    orders = order_messages(messages).withColumn("_ip_number", ipv4_number("ip"))
    labelled = lookup.label(orders, "_ip_number")
    return labelled.select(
        *MESSAGE_ID, "uid", "ip", "event_time", "province", local_day("event_time", tz).alias("dt")
    )


def orders_by_region(
    messages: DataFrame,
    lookup: RegionLookup,
    tz: str = APP_TIME_ZONE,
    as_of: _dt.date | None = None,
    max_age_days: int | None = None,
) -> DataFrame:
    """Counted order messages per `(province, dt)`.

    Messages are first counted per `(ip, dt)` (combined map-side), so the
    region lookup joins one row per address and day instead of one per
    message.  With `max_age_days`, only days at most that old relative to
    `as_of` (default: today in `tz`) are kept; the filter runs before the lookup.
    """
    orders = order_messages(messages).select("ip", local_day("event_time", tz).alias("dt"))
    if max_age_days is not None:
        orders = orders.where(recent_day(F.col("dt"), as_of, max_age_days, tz))
    per_ip = orders.groupBy("ip", "dt").agg(F.count(F.lit(1)).alias("_n"))
    labelled = lookup.label(per_ip.withColumn("_ip_number", ipv4_number("ip")), "_ip_number")
    return labelled.groupBy("province", "dt").agg(F.sum("_n").alias("cnt"))


def recent_day(dt: Column, as_of: _dt.date | None, max_age_days: int, tz: str = APP_TIME_ZONE) -> Column:
    """True for days at most `max_age_days` before `as_of`; later days always pass."""
    as_of_day = F.lit(as_of) if as_of is not None else local_today(tz)
    return days_old(dt, as_of_day) <= max_age_days


def orders_by_region_from_rows(events: DataFrame, lookup: RegionLookup) -> DataFrame:
    """Order rows of the warehouse table per `(province, dt)`, repeats counting each time."""
    orders = events.where(F.col("event_key") == F.lit(COMPLETE_ORDER))
    per_ip = orders.groupBy("ip", "dt").agg(F.count(F.lit(1)).alias("_n"))
    labelled = lookup.label(per_ip.withColumn("_ip_number", ipv4_number("ip")), "_ip_number")
    return labelled.groupBy("province", "dt").agg(F.sum("_n").alias("cnt"))


def order_page_visits(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Order-page messages per non-member uid (`uid, visits`).

    Counted first, then the members removed, so the anti join sees one row
    per user rather than one per message.
    """
    per_user = order_page_messages(messages).groupBy("uid").agg(F.count(F.lit(1)).alias("visits"))
    return without_members(per_user, members)


def order_page_bursts(
    messages: DataFrame,
    members: DataFrame,
    *,
    time_col: str,
    window_seconds: int,
    min_visits: int = 3,
) -> DataFrame:
    """Non-members with at least `min_visits` order-page messages in one window.

    Windows are epoch-aligned tumbling intervals of `window_seconds` over
    `time_col`: `broker_time` for arrival intervals (the monitor's batches) or
    `event_time` (epoch seconds) for event-time windows.  Returns
    `uid, window_start, visits`.
    """
    need_time = time_col == "event_time"
    rows = order_page_messages(messages, need_time=need_time)
    if need_time:
        start = epoch_window_start(F.col("event_time"), window_seconds)
    else:
        start = arrival_interval_start(time_col, window_seconds)
    windows = rows.select("uid", start.alias("window_start"))
    # Times that no timestamp can hold have no window to share.
    counted = windows.where(F.col("window_start").isNotNull()).groupBy("uid", "window_start").agg(F.count(F.lit(1)).alias("visits"))
    return without_members(counted.where(F.col("visits") >= min_visits), members)


def arrival_interval_start(time_col: str, seconds: int) -> Column:
    """Start of the epoch-aligned interval that holds the timestamp."""
    micros = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def epoch_window_start(epoch_seconds: Column, window_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding the second (NULL if unrepresentable)."""
    start = epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    return F.when(epoch_seconds.between(MIN_SECONDS, MAX_SECONDS), F.timestamp_seconds(start))


def order_page_days_from_rows(events: DataFrame, members: DataFrame, min_visits: int = 3) -> DataFrame:
    """Warehouse rows: non-members with at least `min_visits` order-page rows on one `dt`."""
    rows = events.where(F.col("event_key") == F.lit(ENTER_ORDER_PAGE))
    counted = rows.groupBy("uid", "dt").agg(F.count(F.lit(1)).alias("visits"))
    return without_members(counted.where(F.col("visits") >= min_visits), members)


def stream_start_positions(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per stored partition: stored offset, first offset to read and messages remaining."""
    start = positions.select(
        "topic", "part_id", F.col("offset").alias("start_offset")
    )
    read = messages.select("topic", "part_id", "offset").join(start, ["topic", "part_id"]).where(
        F.col("offset") >= F.col("start_offset")
    )
    per_part = read.groupBy("topic", "part_id").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("messages")
    )
    return start.join(per_part, ["topic", "part_id"], "left").select(
        "topic", "part_id", "start_offset", "first_offset",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
    )


def next_offsets(messages: DataFrame) -> DataFrame:
    """Per partition read, the next offset to read: the largest offset + 1."""
    return messages.groupBy("topic", "part_id").agg((F.max("offset") + 1).alias("offset"))
