"""Level shift (change point) detection using binary segmentation.

A segment is split at the point that minimizes the sum of squared errors (SSE), if the two means differ enough.
Let `excess` be the sum of the first k of n values' deviations from the segment mean. The two means then differ
by `|excess| * n / (k * (n - k))`, and the gain (SSE reduction) is `|excess|` times that, so a cumulative sum
finds the best split. Segments too large for one task are split using a distributed cumulative sum until they
fit or cannot be split further. All other segments are processed within a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.groups import MAX_GROUP_ROWS, split_by_size
from millrace.operators.joins import join_lookup, broadcast_if_small
from millrace.operators.metrics import (
    COMPONENT_KEY,
    distinct_samples,
    filter_numeric_rows,
)
from millrace.operators.ordered import BY_TIME, scan, series_sum, sum_before
from millrace.session import reliable_checkpoint

_SEGMENT_KEY = (*COMPONENT_KEY, "stretch_id")
_SEGMENT_STAT_COLUMNS = ("start_ms", "end_ms", "sample_count", "mean_value")
_SEGMENT_SCHEMA = "remote_addr STRING, context_id STRING, start_ms BIGINT, end_ms BIGINT, sample_count BIGINT, mean_value DOUBLE"

# Treat gains within this factor of the maximum as ties, to allow for floating-point error.
_TIE_TOLERANCE_FACTOR = 1 - 1e-11


@dataclass(frozen=True)
class LevelShiftRule:
    """Split criteria: at least `min_samples` on each side, and means that differ by at least `min_shift`."""

    min_samples: int = 6
    min_shift: float = 3


def find_steady_segments(
    flat_df: DataFrame,
    metric: str,
    rule: LevelShiftRule = LevelShiftRule(),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per steady segment for each series of `metric`. Ties are broken by the earliest split point."""
    samples_df = with_columns(filter_numeric_rows(flat_df, [metric]), stretch_id="0L")
    regular_df, oversized_df = split_by_size(samples_df, COMPONENT_KEY, max_group_rows)
    segment_dfs = [_segment_in_tasks(distinct_samples(regular_df, _SEGMENT_KEY), rule)]
    if oversized_df is not None:
        oversized_df = reliable_checkpoint(distinct_samples(oversized_df, _SEGMENT_KEY))
    while oversized_df is not None:
        segment_stats_df = broadcast_if_small(_find_best_splits(oversized_df, rule))
        segment_dfs.append(
            segment_stats_df.filter("split_ms IS NULL").select(
                *COMPONENT_KEY, *_SEGMENT_STAT_COLUMNS
            )
        )
        splits_df = segment_stats_df.filter("split_ms IS NOT NULL").select(
            *_SEGMENT_KEY, "split_ms"
        )
        subsegments_df = join_lookup(oversized_df, splits_df, _SEGMENT_KEY).selectExpr(
            *COMPONENT_KEY,
            "time_ms",
            "metric_value",
            "if(time_ms < split_ms, stretch_id, split_ms) AS stretch_id",
        )
        regular_df, oversized_df = split_by_size(
            reliable_checkpoint(subsegments_df), _SEGMENT_KEY, max_group_rows
        )
        segment_dfs.append(_segment_in_tasks(regular_df, rule))
    return union_all(segment_dfs).selectExpr(
        *COMPONENT_KEY,
        "timestamp_millis(start_ms) AS start_ts",
        "timestamp_millis(end_ms) AS end_ts",
        "sample_count",
        "mean_value",
    )


def _find_best_splits(samples_df: DataFrame, rule: LevelShiftRule) -> DataFrame:
    """Return each segment's statistics and `split_ms`: the start of its right subsegment, or null if not split."""
    sums_df = scan(
        samples_df,
        _SEGMENT_KEY,
        BY_TIME,
        k=sum_before("1"),
        left_sum=sum_before("metric_value"),
        n=series_sum("1"),
        total=series_sum("metric_value"),
    )
    excess = "abs(left_sum - k * (total / n))"
    shift = f"CASE WHEN least(k, n - k) >= {rule.min_samples} THEN {excess} * n / k / (n - k) END"
    candidates_df = reliable_checkpoint(
        sums_df.selectExpr(
            *_SEGMENT_KEY,
            "time_ms",
            "metric_value",
            f"{shift} AS shift",
            f"{excess} * {shift} AS saving",
        )
    )
    max_gain_df = broadcast_if_small(
        aggregate(candidates_df, _SEGMENT_KEY, best_saving="max(saving)")
    )
    split_expr = (
        f"CASE WHEN saving >= best_saving * {_TIE_TOLERANCE_FACTOR}d THEN time_ms END"
    )
    return aggregate(
        join_lookup(candidates_df, max_gain_df, _SEGMENT_KEY),
        _SEGMENT_KEY,
        start_ms="min(time_ms)",
        end_ms="max(time_ms)",
        sample_count="count(*)",
        mean_value="avg(metric_value)",
        split_ms=f"CASE WHEN round(min_by(shift, {split_expr}), 6) >= {rule.min_shift} THEN min({split_expr}) END",
    )


def _segment_in_tasks(samples_df: DataFrame, rule: LevelShiftRule) -> DataFrame:
    grouped_df = aggregate(
        samples_df,
        _SEGMENT_KEY,
        samples="sort_array(collect_list(struct(time_ms, metric_value)))",
    )
    return grouped_df.mapInArrow(partial(_segment_batches, rule=rule), _SEGMENT_SCHEMA)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], rule: LevelShiftRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        timestamps, values = (
            column.to_numpy() for column in batch["samples"].flatten().flatten()
        )
        series_ends = np.cumsum(batch["samples"].value_lengths().to_numpy())
        starts, ends = np.array(list(_segment_series(values, series_ends, rule))).T
        series_idx = np.searchsorted(series_ends, starts, side="right")
        yield pa.record_batch(
            {
                **{key: batch[key].take(series_idx) for key in COMPONENT_KEY},
                "start_ms": timestamps[starts],
                "end_ms": timestamps[ends - 1],
                "sample_count": ends - starts,
                "mean_value": [
                    values[start:end].mean() for start, end in zip(starts, ends)
                ],
            }
        )


def _segment_series(
    values: np.ndarray, series_ends: np.ndarray, rule: LevelShiftRule
) -> Iterator[tuple[int, int]]:
    """Yield the half-open index range of each final segment of the series concatenated in `values`."""
    pending = list(zip([0, *series_ends], series_ends))
    while pending:
        start, end = pending.pop()
        left_size = _find_best_split(values[start:end], rule)
        if left_size is None:
            yield start, end
        else:
            pending += [(start, start + left_size), (start + left_size, end)]


def _find_best_split(values: np.ndarray, rule: LevelShiftRule) -> int | None:
    n = len(values)
    k = np.arange(rule.min_samples, n - rule.min_samples + 1)
    if not len(k):
        return None
    excess = np.abs(np.cumsum(values - values.mean())[k - 1])
    shift = excess * n / k / (n - k)
    gain = excess * shift
    best_idx = np.argmax(gain >= gain.max() * _TIE_TOLERANCE_FACTOR)
    return k[best_idx] if round(float(shift[best_idx]), 6) >= rule.min_shift else None
