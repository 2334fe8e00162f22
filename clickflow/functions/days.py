"""Local calendar days of epoch seconds, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.schema import APP_TIME_ZONE

# Epoch seconds whose local day has a four-digit year (0001-01-02 .. 9999-12-30);
# outside this span the day is NULL instead of an overflow error.
MIN_SECONDS = -62135510400
MAX_SECONDS = 253402041600

_EPOCH_DATE = _dt.date(1970, 1, 1)
_FIXED_OFFSET = re.compile(r"^([+-])(\d{2}):(\d{2})$")


def fixed_offset_seconds(tz: str) -> int | None:
    """Offset of a fixed-offset zone such as `+08:00` or `UTC`; None for region zones."""
    if tz in ("UTC", "Z", "GMT"):
        return 0
    m = _FIXED_OFFSET.match(tz)
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def local_day(epoch_seconds: Column | str, tz: str = APP_TIME_ZONE) -> Column:
    """`yyyyMMdd` of the calendar day in `tz` at the given epoch second.

    A fixed-offset zone (the default, UTC+8) is pure integer arithmetic plus
    date parts, several times cheaper than formatting a timestamp; a region
    zone such as `Asia/Shanghai` goes through `convert_timezone` so its
    historical offsets apply.
    """
    secs = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    offset = fixed_offset_seconds(tz)
    if offset is None:
        # A text literal cast to TIMESTAMP_NTZ does not depend on any time zone.
        epoch_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        utc_wall = F.timestamp_add("SECOND", secs, epoch_wall)
        day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))
    else:
        shifted = secs + F.lit(offset)
        days = (shifted - F.pmod(shifted, F.lit(86400))) / F.lit(86400)
        day = F.date_add(F.lit(_EPOCH_DATE), days.cast("int"))
    text = F.lpad((F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("string"), 8, "0")
    return F.when(secs.between(MIN_SECONDS, MAX_SECONDS), text)


def local_today(tz: str = APP_TIME_ZONE) -> Column:
    """Today's date in `tz`, evaluated once per query."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), F.current_timestamp().cast("timestamp_ntz")))


def days_old(day_text: Column | str, as_of: Column) -> Column:
    """Whole calendar days from a `yyyyMMdd` day to `as_of`; negative for future days."""
    day_text = F.col(day_text) if isinstance(day_text, str) else day_text
    return F.datediff(as_of, F.try_to_date(day_text, "yyyyMMdd"))
