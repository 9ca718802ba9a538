"""Reference implementations of the report stream plans."""

import math
import re
from collections import namedtuple
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from statistics import fmean

from tests.plain.parsing import (
    PLAUSIBLE_MS_RANGE,
    JsonNumber,
    make_before_cut_predicate,
    ms_to_date,
    parse_iso_ms,
    instance_or_none,
    build_series_key,
    parse_json_object,
    stream,
    table,
    in_range_or_none,
)
from tests.support import group_by_key

Sample = namedtuple(
    "Sample",
    "index report_id report_name host time_ms metric_id number text context_id label",
)


@cache
def readable_reports(data_dir):
    parsed = (
        (event, parse_json_object(event.text))
        for event in stream(data_dir, "report_stream")
        if event.is_utf8
    )
    return [(event, report) for event, report in parsed if report is not None]


def get_first_string(value, *keys):
    """Return the first string value among the given keys of a JSON object, or None."""
    candidates = ((instance_or_none(value, dict) or {}).get(key) for key in keys)
    return next(
        (candidate for candidate in candidates if isinstance(candidate, str)), None
    )


def get_sequence_number(report):
    number = instance_or_none(report.get("ReportSequence"), JsonNumber)
    return number.int64 if number and number.is_integer else None


def extract_samples(report):
    header = [get_first_string(report, key) for key in ("Id", "Name", "remote_addr")]
    for index, sample in enumerate(
        instance_or_none(report.get("MetricValues"), list) or []
    ):
        if not isinstance(sample, dict):
            continue
        text = get_first_string(sample, "MetricValue")
        raw_value = getattr(sample.get("MetricValue"), "spelling", text) or ""
        is_number = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", raw_value)
        value = (
            (float(raw_value), None)
            if is_number and math.isfinite(float(raw_value))
            else (None, text)
        )
        vendor = (instance_or_none(sample.get("Oem"), dict) or {}).get("Vendor")
        context = get_first_string(vendor, "ContextID", "ContextId"), get_first_string(
            vendor, "Label", "DisplayName"
        )
        time_ms = parse_iso_ms(get_first_string(sample, "Timestamp"))
        yield Sample(
            index,
            *header,
            time_ms,
            get_first_string(sample, "MetricId"),
            *value,
            *context,
        )


def load_all_samples(data_dir):
    return [
        (event, sample)
        for event, report in readable_reports(data_dir)
        for sample in extract_samples(report)
    ]


def as_decimal(number):
    if number is None or not abs(number) < 1e29:
        return None
    return Context(prec=50).plus(
        Decimal(repr(number)).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=50))
    )


def flatten_reports(data_dir):
    return [(*event.position, *sample) for event, sample in load_all_samples(data_dir)]


def ingest_reports(data_dir):
    assignments = [
        row
        for row in table(data_dir, "host_racks")
        if None not in (row["remote_addr"], row["valid_from"])
    ]
    assignments.sort(
        key=lambda row: (
            row["valid_from"],
            row["rack_label"] is not None,
            row["rack_label"] or "",
        )
    )
    rack_history = group_by_key(assignments, lambda row: row["remote_addr"])
    for _, s in load_all_samples(data_dir):
        if s.time_ms is not None:
            racks = [
                None,
                *(
                    row["rack_label"]
                    for row in rack_history.get(s.host, [])
                    if row["valid_from"] <= s.time_ms * 1000
                ),
            ]
            yield s.time_ms * 1000, s.host, as_decimal(s.number), s.metric_id, racks[
                -1
            ], s.context_id, s.report_id


def reports_to_points(data_dir):
    for event, report in readable_reports(data_dir):
        valid_samples = [
            s
            for s in extract_samples(report)
            if s.time_ms is not None and s.host and s.context_id and s.metric_id
        ]
        for (host, context_id, time_ms), group in group_by_key(
            valid_samples, lambda s: (s.host, s.context_id, s.time_ms)
        ).items():
            last_by_metric = {s.metric_id: s for s in group}
            tags = {key: s.text for key, s in last_by_metric.items() if s.text} | {
                "remote_addr": host,
                "context_id": context_id,
            }
            for key, s in last_by_metric.items():
                if s.number is not None:
                    yield *event.position, context_id, time_ms, key, s.number, build_series_key(
                        "plant/reports", tags
                    )


def report_sequence_gaps(data_dir):
    pairs = {
        (get_first_string(report, "remote_addr"), get_sequence_number(report))
        for _, report in readable_reports(data_dir)
    }
    sorted_pairs = sorted(pair for pair in pairs if None not in pair and pair[1] >= 0)
    for (host, number), (next_host, next_number) in zip(sorted_pairs, sorted_pairs[1:]):
        if host == next_host and next_number - number > 1:
            yield host, number + 1, next_number - 1, next_number - number - 1


def refresh_daily_rollup(data_dir):
    in_first_load = make_before_cut_predicate(data_dir, "report_stream", "stop")
    valid_samples = [
        (s, 1 if in_first_load(event) else 2)
        for event, s in load_all_samples(data_dir)
        if None
        not in (
            s.host,
            s.context_id,
            s.metric_id,
            s.number,
            in_range_or_none(s.time_ms, PLAUSIBLE_MS_RANGE),
        )
    ]
    valid_samples.sort(key=lambda pair: pair[0].number)
    daily_groups = group_by_key(
        valid_samples,
        lambda pair: (
            pair[0].host,
            pair[0].context_id,
            pair[0].metric_id,
            ms_to_date(pair[0].time_ms),
        ),
    )
    for key, group in daily_groups.items():
        values = {s.time_ms: s.number for s, _ in group}.values()
        yield *key, len(values), min(values), max(values), fmean(values), max(
            load_id for _, load_id in group
        )
