"""Record layout and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw event record: 17 tab-separated fields, in this order.
EVENT_FIELDS = [
    "uid", "username", "gender", "level", "is_vip", "os", "channel", "net_config", "ip",
    "phone", "video_id", "video_length", "start_video_time", "end_video_time", "version",
    "event_key", "event_time",
]

# Fields parsed as 32-bit integers and as 64-bit integers; every other field is text.
INT_FIELDS = ("level", "is_vip", "video_length")
LONG_FIELDS = ("start_video_time", "end_video_time", "event_time")
NUMERIC_FIELDS = INT_FIELDS + LONG_FIELDS

# The key that identifies one event; the cleaning job keeps one row per key.
EVENT_KEY = ["uid", "event_key", "event_time"]

# Event types the reports and monitors look at (compared exactly, case and spaces matter).
START_VIDEO = "startVideo"
END_VIDEO = "endVideo"
ENTER_ORDER_PAGE = "enterOrderPage"
COMPLETE_ORDER = "completeOrder"

# Region label for addresses that match no IP range.
UNKNOWN_REGION = "未知"

# The app's local day is the calendar day at UTC+8.
APP_TIME_ZONE = "+08:00"


def _field_type(name: str) -> T.DataType:
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in LONG_FIELDS:
        return T.LongType()
    return T.StringType()


EVENT_SCHEMA = T.StructType([T.StructField(n, _field_type(n)) for n in EVENT_FIELDS])

# The warehouse table: the event record plus its local day, the partition column.
USER_BEHAVIOR_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("dt", T.StringType())])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One message of the event topic, as a consumer sees it.
TOPIC_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_id", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Next offset to read per topic partition.
TOPIC_OFFSET_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_id", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

IP_RANGES_SCHEMA = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("region", T.StringType()),
])

UID_SCHEMA = T.StructType([T.StructField("uid", T.StringType())])

REGION_TOTALS_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("cnt", T.LongType()),
])

TABLE_SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "user_behavior": USER_BEHAVIOR_SCHEMA,
    "topic_messages": TOPIC_MESSAGE_SCHEMA,
    "topic_offset": TOPIC_OFFSET_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "vip_users": UID_SCHEMA,
    "unpayment_record": UID_SCHEMA,
    "vip_increment_analysis": REGION_TOTALS_SCHEMA,
}
