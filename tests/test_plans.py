"""Test every plan on full datasets against reference SQL, a Python reference implementation, or its invariants."""

import gzip
import hashlib
import re
from bisect import bisect_left, bisect_right
from math import isfinite
from pathlib import Path
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from millrace.plans import get_all_plans, equivalent_sql
from millrace.plans.dataset import TABLES
from millrace.session import get_checkpoint_dir
from tests.plain import documents, hardware, points, readings, reports
from tests.plain.parsing import PLAUSIBLE_MS_RANGE, ms_to_date, escape, stream, table
from tests.support import (
    DAY,
    HOUR,
    START_MS,
    assert_same_rows,
    group_by_key,
    collect_dicts,
    collect_tuples,
)

PLANS = get_all_plans()
REFERENCE_SQL = equivalent_sql()
REFERENCE_FUNCTIONS = {
    name: function
    for module in (points, readings, documents, reports, hardware)
    for name, function in vars(module).items()
    if name in PLANS
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def test_every_plan_has_test_coverage():
    assert {name for name in PLANS if f"test_{name}" not in globals()} == {
        *REFERENCE_SQL,
        *REFERENCE_FUNCTIONS,
    }


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_plan_matches_sql_reference(spark, data_dir, name):
    actual_df = PLANS[name](spark, data_dir)
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("name", REFERENCE_FUNCTIONS)
def test_plan_matches_python_reference(spark, data_dir, name):
    assert_same_rows(PLANS[name](spark, data_dir), REFERENCE_FUNCTIONS[name](data_dir))


def parse_line_protocol(line: str) -> tuple:
    """Parse a line protocol record into its series, its timestamp and the repr of its (field, value) pairs."""
    series, fields, time_ms = re.findall(r"(?:\\.|[^\\ ])+", line)
    pairs = re.findall(r"((?:\\.|[^\\,=])+)=([^,]+)", fields)
    values = [
        (key, text == "true" if text in ("true", "false") else float(text))
        for key, text in pairs
    ]
    return series, int(time_ms), repr(values)


def expected_line(point) -> tuple:
    fields = sorted(point.fields.items())
    values = [
        (escape(key), flag if number is None else number)
        for key, (number, flag) in fields
    ]
    return point.series, point.time_ms, repr(values)


def run_in_workspace(spark, name: str, data_dir: str) -> tuple[list[tuple], Path]:
    """Run a plan and return its rows and the workspace directory it created."""
    workspace_root = Path(get_checkpoint_dir(spark), "millrace")
    existing_dirs = set(workspace_root.glob(f"{name}_*"))
    rows = collect_tuples(PLANS[name](spark, data_dir))
    (output_dir,) = set(workspace_root.glob(f"{name}_*")) - existing_dirs
    return rows, output_dir


def test_sink_points(spark, data_dir):
    lines = [
        parse_line_protocol(line)
        for (line,) in collect_tuples(PLANS["sink_points"](spark, data_dir))
    ]
    assert_same_rows(lines, map(expected_line, points.delivered(data_dir)))


def test_export_point_lines(spark, data_dir):
    manifest, output_dir = run_in_workspace(spark, "export_point_lines", data_dir)
    written_lines = [
        line
        for file in output_dir.rglob("*.gz")
        for line in gzip.decompress(file.read_bytes()).split(b"\n")[:-1]
    ]
    assert sorted(written_lines) == sorted(row[-1].encode() for row in manifest)
    exported = [(*row, *parse_line_protocol(line)) for *row, line in manifest]
    expected = [
        (
            *p.event.position,
            p.series,
            p.time_ms,
            ",".join(map(escape, sorted(p.fields))),
            *expected_line(p),
        )
        for p in points.delivered(data_dir)
    ]
    assert_same_rows(exported, expected)


def test_export_bulk_requests(spark, data_dir):
    action = '{"index":{"_index":"stream","_type":"event"}}'
    expected = [
        (
            *d.event.position,
            action,
            re.sub("[\r\n]", " ", d.event.text),
            len((action + d.event.text).encode()) + 2,
        )
        for d in documents.indexed(data_dir)
    ]
    manifest, output_dir = run_in_workspace(spark, "export_bulk_requests", data_dir)
    assert_same_rows([row[:-1] for row in manifest], expected)
    written_lines = [
        (file.parent.name.removeprefix("request_id="), line.decode())
        for file in output_dir.rglob("*.txt")
        for line in file.read_bytes().split(b"\n")[:-1]
    ]
    assert sorted(written_lines) == sorted(
        (row[-1], line) for row in manifest for line in row[2:4]
    )


def test_stream_drop_resends(spark, data_dir):
    payloads = {
        event.position: event.payload for event in stream(data_dir, "reading_stream")
    }
    deduplicated_rows = collect_tuples(PLANS["stream_drop_resends"](spark, data_dir))
    assert sorted(payloads[row[2:]] for row in deduplicated_rows) == sorted(
        set(payloads.values()) - {None}
    )
    for row in deduplicated_rows:
        assert row[:2] == (
            hashlib.sha256(payloads[row[2:]]).hexdigest(),
            len(payloads[row[2:]]),
        )


def test_reject_rates(spark, data_dir):
    samples = reports.load_all_samples(data_dir)
    accepted = {
        "point_stream": {point.event for point in points.delivered(data_dir)},
        "reading_stream": {event for event, _ in readings.get_storable_rows(data_dir)},
        "document_stream": {document.event for document in documents.indexed(data_dir)},
    }
    unreadable = set(stream(data_dir, "report_stream")) - {
        event for event, _ in reports.readable_reports(data_dir)
    }
    outcomes = [
        (name, event, event not in accepted[name])
        for name in accepted
        for event in stream(data_dir, name)
    ]
    outcomes += [
        ("report_stream", event, sample.time_ms is None) for event, sample in samples
    ]
    outcomes += [("report_stream", event, True) for event in unreadable]
    daily_outcomes = group_by_key(
        outcomes, lambda outcome: (outcome[0], ms_to_date(outcome[1].ingest_ts // 1000))
    )
    expected = [
        (*key, sum(o[2] for o in group), fmean(o[2] for o in group))
        for key, group in daily_outcomes.items()
    ]
    actual_df = (
        PLANS["reject_rates"](spark, data_dir)
        .groupBy("stream_name", "ingest_day")
        .sum()
    )
    assert_same_rows(actual_df, [row for row in expected if row[2]])


def test_bundled_dashboards(spark, data_dir):
    panels = group_by_key(
        collect_tuples(PLANS["bundled_dashboards"](spark, data_dir)), lambda row: row[1]
    )
    values = [
        (p, key, *p.fields[key])
        for p, key, _ in points.stored(data_dir)
        if p.time_ms in PLAUSIBLE_MS_RANGE
    ]
    numbers, flags = (
        [(*value[:2], value[i]) for value in values if value[i] is not None]
        for i in (2, 3)
    )

    def compute_panel_rows(samples, bucket_hours, by_site, by_field, agg_func):
        def get_group_key(sample):
            point, key = sample[:2]
            start_ms = point.time_ms - point.time_ms % (bucket_hours * HOUR)
            return (
                point.tags.get("site", "") if by_site else "",
                key if by_field else "",
                start_ms * 1000,
            )

        groups = group_by_key(samples, get_group_key)
        return [
            (*group_key, float(agg_func([sample[2] for sample in group])))
            for group_key, group in groups.items()
        ]

    expected = {
        "Values stored": compute_panel_rows(values, 1, False, False, len),
        "Values stored by site": compute_panel_rows(values, 24, True, False, len),
        "Mean": compute_panel_rows(numbers, 1, False, True, fmean),
        "Daily low": compute_panel_rows(numbers, 24, True, True, min),
        "Daily high": compute_panel_rows(numbers, 24, True, True, max),
        "Share of samples on": compute_panel_rows(flags, 6, True, True, fmean),
    }
    assert set(panels) <= set(expected)
    for title, rows in expected.items():
        assert_same_rows([row[3:] for row in panels.get(title, [])], rows)


def test_unknown_cut_name_raises_lookup_error(spark, sample_dir):
    with pytest.raises(LookupError, match="backfil_end"):
        PLANS["scan_bounded"](spark, sample_dir, end_cut="backfil_end")


def test_approx_series_count(spark, data_dir):
    points_by_day = group_by_key(
        points.delivered(data_dir),
        lambda point: ms_to_date(point.event.ingest_ts // 1000),
    )
    rows = sorted(collect_tuples(PLANS["approx_series_count"](spark, data_dir)))
    seen = set()
    assert [row[:2] for row in rows] == [
        (day, len(points_by_day[day])) for day in sorted(points_by_day)
    ]
    for day, _, daily_count, cumulative_count in rows:
        series = {point.series for point in points_by_day[day]}
        seen |= series
        assert (daily_count, cumulative_count) == pytest.approx(
            (len(series), len(seen)), rel=0.05, abs=2
        )


def test_approx_metric_quantiles(spark, data_dir):
    numeric_rows = [
        r
        for r in table(data_dir, "flat_metrics")
        if None not in (r["metric_id"], r["metric_value"])
    ]
    finite_rows = [row for row in numeric_rows if isfinite(row["metric_value"])]
    groups = group_by_key(
        finite_rows, lambda row: (row["rack_label"] or "", row["metric_id"])
    )
    rows = collect_tuples(PLANS["approx_metric_quantiles"](spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for rack, metric, n, min_value, max_value, *estimates in rows:
        values = sorted(row["metric_value"] for row in groups[rack, metric])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * n - 1


def count_greedy_retained_samples(samples: list) -> int:
    """Count the samples retained by greedy piecewise linear compression with a one-degree error tolerance."""
    times, values = np.array(samples).T
    anchor, count = 0, min(len(samples), 2)
    for end in range(2, len(samples)):
        interpolated = np.interp(
            times[anchor:end], times[[anchor, end]], values[[anchor, end]]
        )
        if np.abs(interpolated - values[anchor:end]).max() > 1.000001:
            anchor, count = end - 1, count + 1
    return count


def test_compress_series(spark, data_dir):
    series = hardware.get_metric_series(data_dir, "IntakeCelsius")
    rows = sorted(collect_tuples(PLANS["compress_series"](spark, data_dir)))
    compressed = group_by_key(rows, lambda row: row[:2])
    assert set(compressed) == set(series) and len(set(rows)) == len(rows)
    for key, samples in series.items():
        retained = [(micros // 1000, value) for _, _, micros, value in compressed[key]]
        assert {samples[0], samples[-1]} <= set(retained) <= set(samples)
        times, values = np.array(samples).T
        assert (
            np.abs(np.interp(times, *np.array(retained).T) - values).max() <= 1.000001
        )
    max_rows = sum(
        2 * len({ms // DAY for ms, _ in samples})
        + 2 * count_greedy_retained_samples(samples)
        for samples in series.values()
    )
    assert len(rows) <= max_rows


def test_forecast_power(spark, data_dir):
    first_hour = (START_MS + 5 * DAY) // HOUR
    rows = collect_tuples(PLANS["forecast_power"](spark, data_dir))
    forecasts = {row[:3]: row[4] for row in rows}
    expected = []
    errors = []
    for key, samples in hardware.get_metric_series(data_dir, "OutputWatts").items():
        samples_by_hour = group_by_key(samples, lambda sample: sample[0] // HOUR)
        training_hours = [hour for hour in samples_by_hour if hour < first_hour]
        if len(training_hours) < 24:
            continue
        baseline = fmean(
            watts for hour in training_hours for _, watts in samples_by_hour[hour]
        )
        for hour in range(first_hour, first_hour + 24):
            expected.append((*key, hour * HOUR * 1000, len(training_hours)))
            if hour in samples_by_hour:
                actual = fmean(watts for _, watts in samples_by_hour[hour])
                errors.append(
                    (abs(forecasts[expected[-1][:3]] - actual), abs(baseline - actual))
                )
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(isfinite(watts) and watts >= 0 for watts in forecasts.values())
    if len(errors) >= 500:
        forecast_mae, baseline_mae = np.mean(errors, axis=0)
        assert forecast_mae <= 0.8 * baseline_mae


def test_cluster_load_profiles(spark, data_dir):
    series = hardware.get_metric_series(data_dir, "OutputWatts")
    samples = [
        (host, ms // HOUR % 24, watts)
        for (host, _), rows in series.items()
        for ms, watts in rows
    ]
    profiles, counts = {}, {}
    for host, host_samples in group_by_key(
        sorted(samples), lambda sample: sample[0]
    ).items():
        curve = np.array(
            [
                fmean(s[2] for s in group)
                for group in group_by_key(host_samples, lambda s: s[1]).values()
            ]
        )
        if len(curve) == 24 and curve.min() < curve.max():
            profiles[host], counts[host] = (curve - curve.mean()) / curve.std(), len(
                host_samples
            )

    rows = collect_tuples(PLANS["cluster_load_profiles"](spark, data_dir))
    assert_same_rows([row[:2] for row in rows], counts.items())
    clusters = group_by_key(rows, lambda row: row[2])
    centroids = {
        cluster: np.mean([profiles[row[0]] for row in members], axis=0)
        for cluster, members in clusters.items()
    }
    assert set(centroids) <= {0, 1, 2, 3}
    for host, _, cluster, distance in rows:
        distances = {
            label: np.linalg.norm(profiles[host] - centroid)
            for label, centroid in centroids.items()
        }
        assert (distances[cluster], min(distances.values())) == pytest.approx(
            (distance, distance), abs=1e-9
        )
    if len(rows) >= 20:
        assert (
            sum(row[3] ** 2 for row in rows)
            <= np.var(list(profiles.values()), axis=0).sum() * len(rows) / 2
        )


def test_predict_fan_wear(spark, data_dir):
    inspections = sorted(
        table(data_dir, "fan_inspections"),
        key=lambda r: (r["inspected_ts"] or 0, r["inspection_id"]),
    )
    labels = {
        (r["remote_addr"], r["context_id"]): r["worn"]
        for r in inspections
        if r["worn"] is not None
    }
    rows = collect_dicts(PLANS["predict_fan_wear"](spark, data_dir))
    assert_same_rows(
        [tuple(row.values())[:3] for row in rows],
        [
            (*fan, labels.get(fan))
            for fan in hardware.get_metric_series(data_dir, "FanRpm")
        ],
    )
    assert all(0 <= row["wear_score"] <= 1 for row in rows)
    positive_scores, negative_scores = (
        [row["wear_score"] for row in rows if row["worn"] is label]
        for label in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 50:
        assert (
            fmean(pos > neg for pos in positive_scores for neg in negative_scores)
            >= 0.8
        )
