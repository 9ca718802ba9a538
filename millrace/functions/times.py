"""Arithmetic on epoch milliseconds, always in UTC."""

from datetime import date, datetime, timedelta, timezone

from millrace.functions.text import matches

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Components of an ISO 8601 timestamp.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def duration_ms(duration: timedelta) -> int:
    """Convert a Python timedelta to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def epoch_ms(instant: datetime) -> int:
    """Convert a Python datetime to epoch milliseconds, treating naive datetimes as UTC."""
    return duration_ms(instant.replace(tzinfo=instant.tzinfo or timezone.utc) - _EPOCH)


def epoch_ms_to_date(ms: int) -> date:
    """Convert epoch milliseconds to a Python date in UTC."""
    return (_EPOCH + timedelta(milliseconds=ms)).date()


# A telemetry timestamp outside the years 2000-2099 indicates a missing clock or the wrong time unit.
FIRST_PLAUSIBLE_MS = epoch_ms(datetime(2000, 1, 1))
LAST_PLAUSIBLE_MS = epoch_ms(datetime(2100, 1, 1)) - 1

# SQL timestamps support the years 1-9999.
FIRST_CALENDAR_MS = epoch_ms(datetime.min)
LAST_CALENDAR_MS = epoch_ms(datetime.max)


def is_plausible_time(ms: str) -> str:
    """Check whether the timestamp falls in the years 2000-2099."""
    return f"({ms} >= {FIRST_PLAUSIBLE_MS} AND {ms} <= {LAST_PLAUSIBLE_MS})"


def is_in_calendar_range(ms: str) -> str:
    """Check whether the timestamp falls in the years 1-9999."""
    return f"({ms} >= {FIRST_CALENDAR_MS} AND {ms} <= {LAST_CALENDAR_MS})"


def floor_to_interval(ms: str, interval_ms: int) -> str:
    """Round the timestamp down to a multiple of `interval_ms`. Also correct for negative timestamps."""
    return f"({ms} - pmod({ms}, {interval_ms}))"


def utc_hour(ms: str) -> str:
    """Convert epoch milliseconds to a timestamp truncated to the UTC hour."""
    return f"timestamp_millis({floor_to_interval(ms, HOUR_MS)})"


def utc_date(ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(int({floor_to_interval(ms, DAY_MS)} div {DAY_MS}))"


def hour_of_day(ms: str) -> str:
    """Extract the UTC hour (0-23) from epoch milliseconds."""
    return f"int(pmod({ms}, {DAY_MS}) div {HOUR_MS})"


def parse_iso_instant_ms(text: str) -> str:
    """Parse an ISO timestamp with a time zone, flooring to epoch milliseconds. Return null for any other input."""
    return f"CASE WHEN {matches(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN)} THEN {_cast_to_epoch_ms(text)} END"


def parse_iso_date_ms(text: str) -> str:
    """Parse like `parse_iso_instant_ms`, but default the time zone to UTC and the time of day to midnight."""
    return _cast_to_epoch_ms(
        f"""CASE WHEN {matches(text, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN)} THEN {text}
                 WHEN {matches(text, _DATE_PATTERN + _TIME_PATTERN)} THEN concat({text}, 'Z')
                 WHEN {matches(text, _DATE_PATTERN)} THEN concat({text}, 'T00:00:00Z') END"""
    )


def _cast_to_epoch_ms(text: str) -> str:
    return f"unix_millis(try_cast({text} AS TIMESTAMP_LTZ))"
