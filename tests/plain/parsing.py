"""Helpers for loading tables as lists and parsing strict JSON while preserving numeric literals."""

import json
import re
from collections import namedtuple
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache

import pyarrow.parquet as pq

from tests.support import DAY, collect_dicts

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PLAUSIBLE_MS_RANGE = range(946684800000, 4102444800000)
CALENDAR_MS_RANGE = range(-62135596800000, 253402300800000)
INT64_RANGE = range(-(2**63), 2**63)

MALFORMED = object()


class Event(namedtuple("Event", "segment_id event_offset ingest_ts payload")):
    @property
    def position(self):
        return self.segment_id, self.event_offset

    @property
    def write_order(self):
        return self.ingest_ts, *self.position

    @property
    def text(self):
        return None if self.payload is None else self.payload.decode(errors="replace")

    @property
    def is_utf8(self):
        return self.payload is not None and self.text.encode() == self.payload


class JsonNumber:
    def __init__(self, spelling):
        self.spelling = spelling
        # Integers have no negative zero, so "-0" parses as 0.0.
        self.double = 0.0 if spelling == "-0" else float(spelling)
        self.is_integer = re.fullmatch(r"-?[0-9]+", spelling) is not None
        self.int64 = in_range_or_none(int(Decimal(spelling)), INT64_RANGE)


def in_range_or_none(number, valid_range):
    """Return the number if it is non-null and within the range, otherwise None."""
    return number if number is not None and number in valid_range else None


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_constant
)


@cache
def table(data_dir, name):
    return collect_dicts(pq.read_table(f"{data_dir}/{name}.parquet"))


def stream(data_dir, name):
    return [Event(**row) for row in table(data_dir, name)]


def make_before_cut_predicate(data_dir, stream_name, cut_name):
    """Return a predicate that checks whether an event precedes a saved stream cut."""
    rows = [
        row
        for row in table(data_dir, "stream_cuts")
        if row["stream_name"] == stream_name
    ]
    cut_offsets = {
        row["segment_id"]: row["cut_offset"]
        for row in rows
        if row["cut_name"] == cut_name
    }
    return (
        lambda event: event.segment_id in cut_offsets
        and event.event_offset < cut_offsets[event.segment_id]
    )


def parse_first_json_value(text):
    try:
        return _DECODER.raw_decode((text or "").lstrip(" \t\r\n"))[0]
    except ValueError:
        return MALFORMED


def parse_json_object(text):
    try:
        return instance_or_none(_DECODER.decode(text or ""), dict)
    except ValueError:
        return None


def instance_or_none(value, expected_type):
    return value if isinstance(value, expected_type) else None


def parse_iso_ms(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)
    except ValueError:
        return None


def ms_to_date(ms):
    return date(1970, 1, 1) + timedelta(days=ms // DAY)


def escape(text):
    return re.sub(r"[\\,= ]", r"\\\g<0>", text)


def build_series_key(measurement, tags):
    return measurement + "".join(
        f",{escape(key)}={escape(value)}" for key, value in sorted(tags.items())
    )
