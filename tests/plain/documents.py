"""Reference implementations of the document stream plans."""

import re
from collections import namedtuple
from functools import cache
from statistics import fmean

import numpy as np

from tests.plain import points, readings
from tests.plain.parsing import (
    CALENDAR_MS_RANGE,
    JsonNumber,
    parse_iso_ms,
    parse_json_object,
    stream,
    in_range_or_none,
)
from tests.support import DAY, HOUR, MINUTE, START_MS, group_by_key

Document = namedtuple("Document", "event id t v unfit")


def as_keyword(value):
    return None if isinstance(value, (dict, list)) else readings.as_text(value)


def as_date(value):
    ms = None
    if isinstance(value, JsonNumber) and value.is_integer:
        ms = value.int64
    elif isinstance(value, str) and re.fullmatch("[0-9]+", value):
        ms = int(value)
    elif isinstance(value, str):
        candidates = (
            parse_iso_ms(value + suffix) for suffix in ("", "Z", "T00:00:00Z")
        )
        ms = next(
            (parsed_ms for parsed_ms in candidates if parsed_ms is not None), None
        )
    return None if in_range_or_none(ms, CALENDAR_MS_RANGE) is None else ms * 1000


def as_float(value):
    text = value.spelling if isinstance(value, JsonNumber) else value
    if isinstance(text, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
    ):
        return (
            float(np.float32(text))
            if abs(float(text)) <= float(np.finfo(np.float32).max)
            else None
        )
    return None


@cache
def indexed(data_dir):
    documents = []
    for event in stream(data_dir, "document_stream"):
        if (body := parse_json_object(event.text)) is not None:
            mapped = {
                "id": as_keyword(body.get("id")),
                "t": as_date(body.get("t")),
                "v": as_float(body.get("v")),
            }
            has_mapping_error = any(
                value is None and body.get(key) is not None
                for key, value in mapped.items()
            )
            documents.append(Document(event, unfit=has_mapping_error, **mapped))
    return documents


def get_keyed_documents(data_dir):
    return [
        document
        for document in indexed(data_dir)
        if None not in (document.id, document.t)
    ]


def index_documents(data_dir):
    return [
        (*d.event.position, d.id, d.t, d.v, d.unfit, d.event.text)
        for d in indexed(data_dir)
    ]


sink_documents = index_documents


def ingest_documents(data_dir):
    return [
        (*d.event.position, "stream", "event", d.event.text) for d in indexed(data_dir)
    ]


def fan_out_documents(data_dir):
    points_by_event = {
        p.event: (p.time_ms, len(p.fields))
        for p in points.delivered(data_dir, "document_stream")
    }
    indexed_events = {document.event for document in indexed(data_dir)}
    for event in stream(data_dir, "document_stream"):
        yield *event.position, event in points_by_event, event in indexed_events, *points_by_event.get(
            event, (None, None)
        )


def search_documents(data_dir):
    time_range = range((START_MS + DAY) * 1000, (START_MS + 5 * DAY) * 1000)
    hits = [
        d
        for d in indexed(data_dir)
        if in_range_or_none(d.t, time_range) and d.v is not None and d.v >= 50
    ]
    for rank, d in enumerate(
        sorted(hits, key=lambda d: (-d.t, d.event.position))[:100], start=1
    ):
        yield rank, *d.event.position, d.id, d.t, d.v, d.event.text, len(hits)


def document_histogram(data_dir):
    docs_by_hour = group_by_key(
        [d for d in indexed(data_dir) if d.t is not None], lambda d: d.t // 1000 // HOUR
    )
    for day in {hour // 24 for hour in docs_by_hour}:
        for hour in range(day * 24, day * 24 + 24):
            group = docs_by_hour.get(hour, [])
            values = [d.v for d in group if d.v is not None]
            stats = (min(values), max(values), fmean(values)) if values else (None,) * 3
            yield hour * HOUR * 1000, len(group), len(
                {d.id for d in group} - {None}
            ), len(values), *stats


def stream_latest_documents(data_dir):
    for group in group_by_key(get_keyed_documents(data_dir), lambda d: d.id).values():
        latest = max(group, key=lambda d: (d.t, d.event.write_order))
        yield latest.id, latest.t, latest.v, latest.event.text, *latest.event.position


def stream_document_context(data_dir):
    by_device = group_by_key(
        (reading for _, reading in readings.good_readings(data_dir)),
        lambda r: r.device_id,
    )
    for d in get_keyed_documents(data_dir):
        matches = [
            r
            for r in by_device.get(d.id, [])
            if 0 <= d.t // 1000 - r.time_ms <= 10 * MINUTE
        ]
        latest_ms = max((r.time_ms for r in matches), default=None)
        yield *d.event.position, d.id, d.t, len(matches), sum(
            not r.success for r in matches
        ), latest_ms
