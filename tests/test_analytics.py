"""Test analytics cases not covered by the full datasets: oversized series, extreme values and custom arguments."""

import json
import random
from datetime import date, datetime
from statistics import fmean, stdev

import pytest

from millrace.analytics.baselines import compute_sigma_clipped_baselines
from millrace.analytics.cardinality import (
    build_daily_series_sketches,
    estimate_series_between,
)
from millrace.analytics.charts import Panel, compute_panel_data
from millrace.analytics.levels import find_steady_segments
from millrace.analytics.rolling import find_rolling_outliers
from millrace.analytics.search import SearchQuery, get_latest_hits
from millrace.analytics.streams import to_saved_cuts, compute_midnight_cuts
from millrace.analytics.thinning import thin_samples
from millrace.operators.documents import IndexMapping, index_documents
from millrace.operators.metrics import get_component_samples
from millrace.operators.points import to_deliverable_points, explode_fields
from millrace.plans.dataset import Dataset
from millrace.sources.cuts import CutRange, StreamCut
from tests.plain import hardware
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    assert_same_rows,
    column,
    events,
    make_flat_samples,
    collect_tuples,
)


def make_half_hourly_samples(spark, values_by_host):
    samples = [
        (host, "c", "m", step * 30 * MINUTE, value)
        for host, values in values_by_host.items()
        for step, value in enumerate(values)
    ]
    return make_flat_samples(spark, samples).cache()


def test_sigma_clipping_matches_reference_for_oversized_series(spark):
    rng = random.Random(2)
    series = {
        "tails": [rng.gauss(20, 1) for _ in range(300)] + [30.0, 1e2, 1e4, 1e8, -1e3],
        "flat": [0.1] * 99 + [9.0],
        "small": [1.0, 2.0, 4.0],
        "single": [7.0],
    }
    assert_same_rows(
        compute_sigma_clipped_baselines(
            make_half_hourly_samples(spark, series), max_group_rows=50
        ),
        [(host, "c", "m", *hardware.clip(values)) for host, values in series.items()],
    )


@pytest.mark.parametrize("max_group_rows", [40, 1000])
def test_segmentation_matches_reference_for_oversized_series(spark, max_group_rows):
    rng = random.Random(4)
    series = {
        "steps": [
            level + rng.randrange(10) / 10
            for level in (20, 28, 22, 35)
            for _ in range(45)
        ],
        "tied": [20.1] * 20 + [24.1] * 5 + [28.1] * 20,
        "steady": [21.0] * 60,
        "just enough": [0.1] * 6 + [3.1] * 6,
        "too short": [0.0] * 5 + [9.0] * 6,
    }
    expected = [
        (host, "c", *segment)
        for host, values in series.items()
        for segment in hardware.segment_series(
            [(START_MS + n * 30 * MINUTE, value) for n, value in enumerate(values)]
        )
    ]
    assert_same_rows(
        find_steady_segments(
            make_half_hourly_samples(spark, series), "m", max_group_rows=max_group_rows
        ),
        expected,
    )


def test_rolling_baselines_keep_precision_after_extreme_outlier(spark):
    values = [1e6 + step % 3 / 10 for step in range(120)]
    values[20], values[69] = 1e15, 1e6 + 1
    outliers = sorted(
        collect_tuples(
            find_rolling_outliers(make_half_hourly_samples(spark, {"h": values}))
        )
    )
    assert [row[4] for row in outliers] == [1e15, 1e6 + 1]
    assert outliers[1][5:8] == pytest.approx(
        (48, fmean(values[21:69]), stdev(values[21:69])), rel=1e-7
    )


def test_thinning_preserves_state_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ramp_df = get_component_samples(
        make_half_hourly_samples(spark, {"h": range(96)}), "m"
    )
    assert column(thin_samples(ramp_df), "metric_value") == [0, 47, 48, 95]


def test_search_applies_range_filters_id_filter_and_page_size(spark):
    bodies = [
        {"id": doc_id, "t": START_MS + hour * HOUR, "v": hour / 10}
        for doc_id in "aA"
        for hour in range(10)
    ]
    docs_df = index_documents(
        events(spark, map(json.dumps, bodies)), IndexMapping.load()
    )
    query = SearchQuery(
        t_from=datetime(2025, 3, 27, 2),
        t_until=datetime(2025, 3, 27, 9),
        v_max=0.6,
        id="a",
    )
    hits_df = get_latest_hits(docs_df, query, page_size=2)
    assert collect_tuples(hits_df.select("hit_rank", "event_offset", "total_hits")) == [
        (1, 6, 5),
        (2, 5, 5),
    ]
    with pytest.raises(ValueError, match="page size"):
        get_latest_hits(docs_df, query, page_size=0)


def test_panel_groups_by_arbitrary_tag(spark):
    special_chars_value = "b\\,line=a \\"
    states = [
        ("a", True),
        ("a", False),
        ("a", False),
        ("a", False),
        (special_chars_value, True),
    ]
    payloads = [
        json.dumps(
            {
                "t": START_MS + n,
                "a,line": special_chars_value,
                "line": line,
                "on": is_on,
                "v": 1,
            }
        )
        for n, (line, is_on) in enumerate(states)
    ]
    panel = Panel("Plant", "Uptime", "true_share", 60, tag="line", per_field=True)
    result_df = compute_panel_data(
        explode_fields(to_deliverable_points(events(spark, payloads), "m")), [panel]
    )
    assert_same_rows(
        result_df.select("tag_value", "field_key", "value"),
        [("a", "on", 0.25), (special_chars_value, "on", 1.0)],
    )


def test_estimates_series_cardinality_for_date_range_from_daily_sketches(spark):
    points_df = spark.range(40_000).selectExpr(
        "'m' AS measurement",
        f"timestamp_millis({START_MS} + id div 10000 * {DAY}) AS ingest_ts",
        "string(id - id div 10000 * 5000) AS series",
    )
    result_df = estimate_series_between(
        build_daily_series_sketches(points_df), date(2025, 3, 28), date(2025, 3, 29)
    )
    assert collect_tuples(result_df) == [("m", 20_000, pytest.approx(15_000, rel=0.03))]


def test_saved_midnight_cut_skips_only_events_ingested_before_midnight(
    spark, sample_dir
):
    events_df = Dataset(spark, sample_dir).table("point_stream")
    cut = StreamCut.saved(
        to_saved_cuts(compute_midnight_cuts(events_df), "s"), "s", "2025-03-30"
    )
    skipped_df = CutRange(end=cut).select(events_df)
    assert not skipped_df.isEmpty()
    assert skipped_df.filter(
        f"unix_millis(ingest_ts) >= {START_MS + 3 * DAY}"
    ).isEmpty()
