"""Builders for small made-up event lines and topic messages used by the tests."""

import datetime as dt

from clickflow.schema import EVENT_FIELDS

BASE = {
    "uid": "u1", "username": "name", "gender": "F", "level": "2", "is_vip": "0", "os": "android",
    "channel": "auto", "net_config": "4G", "ip": "1.0.0.1", "phone": "18700008451", "video_id": "1",
    "video_length": "300", "start_video_time": "1555603200", "end_video_time": "1555603300",
    "version": "1.0", "event_key": "endVideo", "event_time": "1555603200",
}


def line(**fields) -> str:
    """A 17-field tab-separated event line; keyword arguments replace fields."""
    values = {**BASE, **{k: str(v) for k, v in fields.items()}}
    return "\t".join(values[name] for name in EVENT_FIELDS)


def message(offset, broker_time, part_id=0, topic="app_events", **fields):
    """One topic message row: (topic, part_id, offset, broker_time, msg_key, value)."""
    return (topic, part_id, offset, broker_time, None, line(**fields))


T0 = dt.datetime(2024, 3, 26, 1, 0, 0, tzinfo=dt.timezone.utc)
