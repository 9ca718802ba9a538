"""Reference implementations of the point stream plans."""

import math
from collections import Counter
from functools import cache
from statistics import fmean

from tests.plain.parsing import (
    MALFORMED,
    PLAUSIBLE_MS_RANGE,
    JsonNumber,
    make_before_cut_predicate,
    parse_first_json_value,
    parse_iso_ms,
    instance_or_none,
    build_series_key,
    stream,
    in_range_or_none,
)
from tests.support import DAY, HOUR, group_by_key

TIME_KEYS = ("timestamp", "t", "Timestamp")


class Point:
    def __init__(self, event, root):
        self.event = event
        self.members = instance_or_none(root, dict) or {}
        self.all_tags = {}
        self.fields = {}
        event_time_ms = None
        for key, value in self.members.items():
            if isinstance(value, JsonNumber) and key in TIME_KEYS:
                event_time_ms = value.int64
            elif isinstance(value, JsonNumber):
                self.fields[key] = (value.double, None)
            elif isinstance(value, bool):
                self.fields[key] = (None, value)
            elif isinstance(value, str):
                self.all_tags[key] = value
        self.timed = event_time_ms is not None
        self.time_ms = event_time_ms if self.timed else event.ingest_ts // 1000
        self.tags = {key: value for key, value in self.all_tags.items() if value}
        self.series = build_series_key("plant/telemetry", self.tags)

    @property
    def reason(self):
        keys = [*self.tags, *self.fields]
        if not self.fields:
            return "no_fields"
        if any(math.isinf(number or 0) for number, _ in self.fields.values()):
            return "infinite_number"
        if "" in keys or {"\r", "\n"} & set("".join([*keys, *self.tags.values()])):
            return "bad_text"
        return None


@cache
def all_points(data_dir, stream_name="point_stream"):
    parsed = (
        (event, parse_first_json_value(event.text))
        for event in stream(data_dir, stream_name)
    )
    return [Point(event, root) for event, root in parsed if root is not MALFORMED]


def delivered(data_dir, stream_name="point_stream"):
    return [
        point for point in all_points(data_dir, stream_name) if point.reason is None
    ]


def stored(data_dir):
    """Yield (last written point, field key, write count) for each series, timestamp and field."""
    writes = [(point, key) for point in delivered(data_dir) for key in point.fields]
    for group in group_by_key(
        writes, lambda write: (write[0].series, write[0].time_ms, write[1])
    ).values():
        yield *max(group, key=lambda write: write[0].event.write_order), len(group)


def backup_restore_points(data_dir):
    restored = {}
    writes = sorted(delivered(data_dir), key=lambda point: point.event.write_order)
    for day in (1, 2, 3):
        backup_ms = parse_iso_ms(f"2025-04-0{day}T00:00:00Z")
        for point in writes:
            if (
                point.event.ingest_ts < backup_ms * 1000
                and point.time_ms >= backup_ms - 2 * DAY
            ):
                for key, value in point.fields.items():
                    restored[point.series, point.time_ms, key] = (
                        *value,
                        f"2025040{day}000000",
                    )
    return [(*key, *value) for key, value in restored.items()]


def decode_text(data_dir):
    for event in stream(data_dir, "point_stream"):
        decoded = (
            (None,) * 3
            if event.payload is None
            else (event.text, not event.is_utf8, len(event.payload))
        )
        yield *event.position, event.ingest_ts, *decoded


tap_raw = decode_text


def drop_malformed(data_dir):
    return [(*point.event.position, point.event.text) for point in all_points(data_dir)]


def point_time(data_dir):
    return [
        (*point.event.position, point.time_ms, point.timed)
        for point in all_points(data_dir)
    ]


def point_tags(data_dir):
    return [
        (*point.event.position, *tag)
        for point in all_points(data_dir)
        for tag in point.all_tags.items()
    ]


def point_fields(data_dir):
    for point in all_points(data_dir):
        yield from (
            (*point.event.position, key, *value) for key, value in point.fields.items()
        )


def json_to_points(data_dir):
    for point in all_points(data_dir):
        entries = [
            ("tag", key, value, None, None) for key, value in point.all_tags.items()
        ]
        for key, (number, flag) in point.fields.items():
            entries.append(
                ("number" if flag is None else "boolean", key, None, number, flag)
            )
        for entry in entries or [("empty", "", None, None, None)]:
            yield *point.event.position, point.time_ms, *entry


def ingest_points(data_dir):
    for point in delivered(data_dir):
        for key, value in point.fields.items():
            yield *point.event.position, point.series, point.time_ms, key, *value


def backfill_points(data_dir):
    is_before_start, is_before_end = (
        make_before_cut_predicate(data_dir, "point_stream", name)
        for name in ("backfill_start", "backfill_end")
    )
    for point in delivered(data_dir):
        if is_before_end(point.event) and not is_before_start(point.event):
            yield *point.event.position, point.series, point.time_ms, len(point.fields)


def point_rejects(data_dir):
    reasons = {point.event: point.reason for point in all_points(data_dir)}
    for event in stream(data_dir, "point_stream"):
        if event.payload is None:
            yield *event.position, event.ingest_ts, "null_payload", None
        elif reason := reasons.get(event, "malformed"):
            yield *event.position, event.ingest_ts, reason, event.payload.hex().upper()


def merge_points(data_dir):
    return [
        (point.series, point.time_ms, key, *point.fields[key], count)
        for point, key, count in stored(data_dir)
    ]


def apply_retention(data_dir):
    return [row[:-1] for row in merge_points(data_dir) if row[1] >= 1743400800000]


def stream_point_store(data_dir):
    max_ingest_ms = max(
        (event.ingest_ts // 1000 for event in stream(data_dir, "point_stream")),
        default=0,
    )
    for point, key, _ in stored(data_dir):
        if point.time_ms >= max_ingest_ms - 2 * DAY:
            yield point.series, point.time_ms, key, *point.fields[
                key
            ], *point.event.position


def downsample_points(data_dir):
    values = [
        (
            (point.tags.get("site", ""), key, point.time_ms // HOUR * HOUR * 1000),
            point.series,
            point.fields[key][0],
        )
        for point, key, _ in stored(data_dir)
        if point.fields[key][0] is not None and point.time_ms in PLAUSIBLE_MS_RANGE
    ]
    for key, group in group_by_key(values, lambda value: value[0]).items():
        _, series, numbers = zip(*group)
        yield *key, len(group), len(set(series)), min(numbers), max(numbers), fmean(
            numbers
        )


def payload_schema_profile(data_dir):
    type_names = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    roles_by_type = {"string": "tag", "number": "field", "boolean": "field"}
    entries = [
        (key, type_names[type(value)], point.event.ingest_ts)
        for point in all_points(data_dir)
        for key, value in point.members.items()
    ]
    groups = group_by_key(entries, lambda entry: entry[:2])
    type_counts = Counter(key for key, _ in groups)
    for (key, type_name), group in groups.items():
        role = (
            "time"
            if type_name == "number" and key in TIME_KEYS
            else roles_by_type.get(type_name, "skipped")
        )
        yield key, type_name, role, len(group), min(group)[2], max(group)[
            2
        ], type_counts[key]


def skipped_nested_values(data_dir):
    def iter_leaves(value, path):
        if isinstance(value, (dict, list)):
            for key, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from iter_leaves(
                    child, [*path, str(key).replace("~", "~0").replace("/", "~1")]
                )
        elif value is not None and len(path) > 1:
            number = value.double if isinstance(value, JsonNumber) else None
            yield "/" + "/".join(path), instance_or_none(
                value, str
            ), number, instance_or_none(value, bool)

    return [
        (*point.event.position, *leaf)
        for point in all_points(data_dir)
        for leaf in iter_leaves(point.members, [])
    ]


def field_type_conflicts(data_dir):
    first_seen_by_field = {}
    for point in sorted(delivered(data_dir), key=lambda point: point.event.write_order):
        for key, (_, flag) in point.fields.items():
            field_type = "number" if flag is None else "boolean"
            first_seen = first_seen_by_field.setdefault(
                key, (field_type, point.event.ingest_ts)
            )
            if field_type != first_seen[0]:
                yield *point.event.position, key, point.series, field_type, *first_seen


def tag_cardinality(data_dir):
    occurrences = [
        (key, point.tags) for point in delivered(data_dir) for key in point.tags
    ]
    for key, group in group_by_key(
        occurrences, lambda occurrence: occurrence[0]
    ).items():
        value_counts = Counter(tags[key] for _, tags in group)
        series = {frozenset(tags.items()) for _, tags in group}
        series_without_tag = {
            frozenset(tag for tag in tags if tag[0] != key) for tags in series
        }
        top_value = min(value_counts, key=lambda value: (-value_counts[value], value))
        yield key, len(group), len(value_counts), len(series), len(
            series_without_tag
        ), top_value


def frequent_tag_values(data_dir):
    points = delivered(data_dir)
    counts = Counter(tag for point in points for tag in point.tags.items())
    return [
        (*tag, count, len(points))
        for tag, count in counts.items()
        if count * 100 >= len(points)
    ]


def repair_point_times(data_dir):
    for point in all_points(data_dir):
        ms = point.time_ms
        candidates = (
            [(ms * 1000, "s"), (ms, "ms"), (ms // 1000, "us"), (ms // 10**6, "ns")]
            if point.timed
            else []
        )
        candidates += [
            (parse_iso_ms(point.all_tags.get(key)), "text") for key in TIME_KEYS
        ]
        plausible = (
            candidate
            for candidate in candidates
            if in_range_or_none(candidate[0], PLAUSIBLE_MS_RANGE)
        )
        yield *point.event.position, ms, *next(
            plausible, (point.event.ingest_ts // 1000, "ingest")
        )


def ingest_lag(data_dir):
    for hour, points in group_by_key(
        all_points(data_dir), lambda point: point.event.ingest_ts // 1000 // HOUR
    ).items():
        timestamped = [point for point in points if point.timed]
        lags = [
            point.event.ingest_ts // 1000 - point.time_ms
            for point in timestamped
            if point.time_ms in PLAUSIBLE_MS_RANGE
        ]
        valid_lags = sorted(lag for lag in lags if lag >= 0)
        counts = (
            len(points) - len(timestamped),
            len(timestamped) - len(lags),
            len(lags) - len(valid_lags),
            len(valid_lags),
        )
        ranks = (
            math.ceil(len(valid_lags) * percentile / 100)
            for percentile in (50, 99, 100)
        )
        yield hour * HOUR * 1000, len(points), *counts, *(
            valid_lags[rank - 1] if valid_lags else None for rank in ranks
        )


def out_of_order_points(data_dir):
    max_ms_by_segment = {}
    for point in sorted(all_points(data_dir), key=lambda point: point.event.position):
        event, ms = point.event, point.time_ms
        if (
            point.timed
            and ms in PLAUSIBLE_MS_RANGE
            and ms * 1000 <= event.ingest_ts + HOUR * 1000
        ):
            prev_max_ms = max_ms_by_segment.get(event.segment_id, ms)
            if prev_max_ms - ms > 1000:
                yield *event.position, ms, prev_max_ms, prev_max_ms - ms
            max_ms_by_segment[event.segment_id] = max(prev_max_ms, ms)
