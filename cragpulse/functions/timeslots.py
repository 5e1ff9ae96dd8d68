"""Time expressions: parsing stored text, Berlin local time, 20-minute slots.

All timestamps are ``timestamp_ntz`` wall-clock values. Only NTZ-safe
functions are used (``timestamp_add``, ``timestamp_diff``, ``make_timestamp_ntz``),
so results never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Berlin"
SLOT_MINUTES = 20

# Stored history text: year/month/day hour:minute, hour and minute may be unpadded.
_LOG_TIME_RE = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})$"
_HHMM_RE = re.compile(r"^(\d{1,2}):(\d{2})$")


def parse_log_time(text: Column) -> Column:
    """Parse ``yyyy/M/d H:m`` text to a timestamp; anything else gives null."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _LOG_TIME_RE, i).cast("int")

    return F.when(
        text.rlike(_LOG_TIME_RE),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def format_log_time(ts: Column) -> Column:
    """Write a timestamp in the stored text format, always two-digit fields."""
    return F.date_format(ts, "yyyy/MM/dd HH:mm")


def to_local_time(utc_ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall-clock to local wall-clock with the zone's daylight-saving rules."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's date, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def second_of_day(ts: Column) -> Column:
    return minute_of_day(ts) * 60 + F.second(ts).cast("int")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, ts)


def snap_to_slot(local_ts: Column) -> Column:
    """Nearest of :00, :20, :40 within the same hour, ties down, seconds dropped.

    Minutes 51-59 stay in their hour at :40; the slot never rolls over.
    """
    minute = F.minute(local_ts)
    snapped = F.least(F.lit(40), F.floor((minute + 9) / 20).cast("int") * 20)
    hour_start = F.timestamp_add("HOUR", F.hour(local_ts), day_start(local_ts))
    return F.timestamp_add("MINUTE", snapped, hour_start)


def next_slot(ts: Column, step_minutes: int = SLOT_MINUTES) -> Column:
    """Smallest time at or after ``ts`` on the step grid from midnight."""
    sod = second_of_day(ts)
    up = F.pmod(-sod, F.lit(step_minutes * 60))
    # Rebuild from whole seconds so sub-second parts never leak into the slot.
    return F.timestamp_add("SECOND", sod + up, day_start(ts))


def weekday_number(ts: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(ts)


def weekday_name(ts: Column) -> Column:
    """English weekday name with a capital first letter."""
    return F.date_format(ts, "EEEE")


def hhmm(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def decimal_hour(ts: Column) -> Column:
    """Hour plus minute / 60, rounded half-even to two places; seconds ignored."""
    return F.bround(F.hour(ts) + F.minute(ts) / 60.0, 2)


def parse_hhmm(text: str) -> int:
    """Minute of day of an ``HH:MM`` parameter; raises ``ValueError`` if malformed."""
    m = _HHMM_RE.match(text or "")
    if not m:
        raise ValueError(f"time of day must be HH:MM, got {text!r}")
    hour, minute = int(m.group(1)), int(m.group(2))
    if hour > 23 or minute > 59:
        raise ValueError(f"time of day out of range: {text!r}")
    return hour * 60 + minute


def check_hours(start: str, end: str) -> tuple[int, int]:
    """Validate an inclusive time-of-day range; start must not follow end."""
    a, b = parse_hhmm(start), parse_hhmm(end)
    if a > b:
        raise ValueError(f"start {start} follows end {end}")
    return a, b


def check_grid(start: str, end: str, step_minutes: int) -> tuple[int, int]:
    """Validate grid bounds: a positive step that divides 24 hours, start <= end."""
    if step_minutes <= 0 or (24 * 60) % step_minutes != 0:
        raise ValueError(f"step of {step_minutes} minutes does not divide a day")
    return check_hours(start, end)
