"""Time helpers that never depend on the session time zone.

Trip times are ``timestamp_ntz``: wall-clock values with no zone. Every
literal and parsed value here is zone-less too, so a filter or a calendar part
gives the same answer in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_ntz(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value.strip()
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def parse_timestamp(text: Column, fmt: str) -> Column:
    """Parse text in ``fmt`` into a zone-less timestamp; bad text gives null."""
    # try_to_timestamp only validates here; the value itself is parsed
    # straight to timestamp_ntz so no zone (or daylight-saving gap) touches it.
    valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, cut toward zero; null if either is."""
    return F.timestamp_diff("SECOND", start, end)


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(ts)
