"""Reference implementations of the device reading plans."""

import json
import re
from collections import namedtuple
from functools import cache

from tests.plain.parsing import (
    CALENDAR_MS_RANGE,
    INT64_RANGE,
    PLAUSIBLE_MS_RANGE,
    JsonNumber,
    parse_first_json_value,
    stream,
    table,
)
from tests.support import HOUR, group_by_key

Reading = namedtuple(
    "Reading",
    "tag_name device_name device_id register_id reading success time_ms datatype description",
)


def as_text(value):
    if isinstance(value, (dict, list)):
        raise ValueError(value)
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else getattr(value, "spelling", value)
    )


def as_long(value):
    if value is None:
        return 0
    if isinstance(value, JsonNumber) and value.int64 is not None:
        return value.int64
    if (
        isinstance(value, str)
        and re.fullmatch(r"[+-]?[0-9]+", value)
        and int(value) in INT64_RANGE
    ):
        return int(value)
    raise ValueError(value)


def as_boolean(value):
    if isinstance(value, JsonNumber) and value.is_integer:
        return value.double != 0
    if value in (None, True, False, "true", "false"):
        return value in (True, "true")
    raise ValueError(value)


CONVERSIONS = {
    "tagName": as_text,
    "deviceName": as_text,
    "deviceID": as_text,
    "registerId": as_text,
    "value": as_long,
    "success": as_boolean,
    "timestamp": as_long,
    "datatype": as_text,
    "description": as_text,
}


def decode(event):
    root = parse_first_json_value(event.text)
    if not event.is_utf8 or not isinstance(root, dict):
        return None
    try:
        return Reading(
            *(convert(root.get(key)) for key, convert in CONVERSIONS.items())
        )
    except ValueError:
        return None


@cache
def good_readings(data_dir):
    return [
        (event, reading)
        for event in stream(data_dir, "reading_stream")
        if (reading := decode(event))
    ]


def to_table_row(r):
    if r and r.time_ms in CALENDAR_MS_RANGE:
        return (
            int(r.time_ms / 1000) * 10**6,
            r.tag_name,
            r.device_name,
            r.device_id,
            float(r.reading),
            r.success,
        )
    return None


def get_storable_rows(data_dir):
    """Return (event, row) pairs for the readings that fit the six-column table schema."""
    return [
        (event, row)
        for event, reading in good_readings(data_dir)
        if (row := to_table_row(reading))
    ]


def replay_quarantine(data_dir):
    for event in stream(data_dir, "reading_stream"):
        text = re.sub(r"(?s)\A\[(.*)\]\Z", r"\1", event.text or "")
        repaired = event._replace(
            payload=(text if '"' in text else text.replace("'", '"')).encode()
        )
        rows = {
            "stored": to_table_row(decode(event)),
            "recovered": to_table_row(decode(repaired)),
            "quarantined": (None,) * 6,
        }
        yield next(
            (*event.position, outcome, *row) for outcome, row in rows.items() if row
        )


def decode_records(data_dir):
    for event in stream(data_dir, "reading_stream"):
        reading = decode(event)
        yield *event.position, reading is not None, *(reading or [None] * 9)


def readings_to_rows(data_dir):
    return [(*event.position, *row) for event, row in get_storable_rows(data_dir)]


def ingest_readings(data_dir):
    return [row for _, row in get_storable_rows(data_dir)]


sink_jdbc = ingest_readings


def upsert_readings(data_dir):
    latest = {}
    for event, r in sorted(
        good_readings(data_dir), key=lambda pair: pair[0].write_order
    ):
        if None not in (r.device_id, r.tag_name) and r.time_ms > 0:
            untruncated_value = float(
                as_text(parse_first_json_value(event.text).get("value")) or 0
            )
            latest[r.device_id, r.tag_name, r.time_ms] = (
                r.device_name,
                untruncated_value,
                r.success,
                event.ingest_ts,
            )
    return [(*key, *value) for key, value in latest.items()]


def stream_reading_windows(data_dir):
    in_range_readings = [
        r for _, r in good_readings(data_dir) if r.time_ms in PLAUSIBLE_MS_RANGE
    ]
    keyed_readings = [
        r for r in in_range_readings if None not in (r.device_id, r.tag_name)
    ]
    for key, group in group_by_key(
        keyed_readings,
        lambda r: (r.device_id, r.tag_name, r.time_ms // HOUR * HOUR * 1000),
    ).items():
        values = [r.reading for r in group if r.success]
        stats = (
            (min(values), max(values), sum(values) / len(values))
            if values
            else (None,) * 3
        )
        yield *key, len(group), len(group) - len(values), *stats


def export_json(data_dir):
    for row in table(data_dir, "device_readings"):
        text = json.dumps(
            dict(zip(CONVERSIONS, Reading(**row))),
            ensure_ascii=False,
            separators=(",", ":"),
        )
        yield (
            re.sub(
                r"\\(?:u(....)|.)",
                lambda m: rf"\u{m[1].upper()}" if m[1] else m[0],
                text,
            ),
        )


def resolve_device_identities(data_dir):
    rows = [
        (row["device_id"], row["device_name"])
        for row in table(data_dir, "device_readings")
        if row["device_id"]
    ]
    by_id = group_by_key(rows, lambda row: row[0])
    by_name = group_by_key(set(rows), lambda row: row[1])
    unvisited = set(by_id)
    while unvisited:
        ids, names = [unvisited.pop()], set()
        for device_id in ids:
            names |= {name for _, name in by_id[device_id] if name}
            connected_ids = {
                other_id for name in names for other_id, _ in by_name[name]
            } & unvisited
            ids += connected_ids
            unvisited -= connected_ids
        row_count = sum(len(by_id[device_id]) for device_id in ids)
        yield from (
            (device_id, min(ids), len(ids), len(names), row_count) for device_id in ids
        )
