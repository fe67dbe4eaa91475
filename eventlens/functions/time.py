"""Event time, durations and UTC rendering.

Every expression here works on epoch arithmetic, so results do not depend on
the session time zone: a window end, a UTC day or a rendered timestamp is the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_DURATION = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def duration_micros(text: str | int) -> int:
    """``"5 minutes"`` -> 300000000.  Integers are taken as microseconds."""
    if isinstance(text, int):
        return text
    match = _DURATION.match(text.lower())
    if not match or match.group(2) not in _UNIT_MICROS:
        raise ValueError(f"not a duration: {text!r}")
    return int(match.group(1)) * _UNIT_MICROS[match.group(2)]


def duration_seconds(text: str | int) -> int:
    micros = duration_micros(text)
    if micros % MICROS_PER_SECOND:
        raise ValueError(f"{text!r} is not a whole number of seconds")
    return micros // MICROS_PER_SECOND


def event_time_seconds(col: str | Column) -> Column:
    """Epoch seconds to an event-time timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def event_time_millis(col: str | Column) -> Column:
    """Epoch milliseconds to an event-time timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def utc_date(epoch_seconds: str | Column, utc_offset_hours: int = 0) -> Column:
    """Calendar date of an epoch second at a fixed UTC offset.

    With ``utc_offset_hours=8`` the day changes at 16:00 UTC.
    """
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    shifted = col + F.lit(utc_offset_hours * 3600)
    return F.date_from_unix_date(F.floor(shifted / SECONDS_PER_DAY).cast("int"))


def utc_text(ts: str | Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.S`` in UTC.

    The digit after the point is tenths of a second, so a whole-second window
    end reads ``2026-02-02 01:05:00.0``.  The instant is shifted onto a
    zone-less timestamp by interval arithmetic, so the session zone plays no
    part.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_micros(col) / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    local = F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss.S")


_EPOCH = "1970-01-01 00:00:00"


# A web-log time stamp: day, numeric month, year, then hour, minute, second.
LOG_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\z"


def log_time(field: str | Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as UTC; NULL unless it is a real instant.

    One anchored regex checks the fixed-width shape; the parts are then plain
    substrings.  Month names, day 32, February 30th, hour 24 and second 60
    all give NULL.
    """
    col = F.col(field) if isinstance(field, str) else field

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    day, month, year = part(1, 2), part(4, 2), part(7, 4)
    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    in_range = (hour < 24) & (minute < 60) & (second < 60)
    stamp = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(col.rlike(LOG_TIME_PATTERN) & in_range, stamp)
