"""Baseline mean and standard deviation per series, using iterative outlier removal (sigma clipping).

Series that fit in one task are clipped in batches of thousands. Oversized series are clipped by
iterative distributed aggregation, which gives the same result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.numbers import is_finite
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.groups import MAX_GROUP_ROWS, split_by_size
from millrace.operators.joins import join_lookup, broadcast_if_small
from millrace.operators.metrics import SERIES_KEY, distinct_samples, filter_numeric_rows
from millrace.session import reliable_checkpoint

_BASELINE_SCHEMA = (
    "remote_addr STRING, context_id STRING, metric_id STRING, kept_count BIGINT, removed_count BIGINT, "
    "round_count INT, baseline_mean DOUBLE, baseline_stddev DOUBLE"
)

# Keeps floating-point error from clipping a value that is exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12


def compute_sigma_clipped_baselines(
    flat_df: DataFrame, num_stddevs: float = 3, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each series' mean and standard deviation, clipping until all values are within `num_stddevs` of the mean.

    `round_count` is the number of iterations that removed at least one value.
    """
    if num_stddevs < 1:
        raise ValueError("Clipping at less than one deviation could remove every value")
    limit = num_stddevs * _TOLERANCE_FACTOR
    regular_df, oversized_df = split_by_size(
        filter_numeric_rows(flat_df), SERIES_KEY, max_group_rows
    )
    grouped_df = aggregate(
        distinct_samples(regular_df, SERIES_KEY),
        SERIES_KEY,
        values="collect_list(metric_value)",
    )
    baselines_df = grouped_df.mapInArrow(
        partial(_clip_batches, limit=limit), _BASELINE_SCHEMA
    )
    if oversized_df is None:
        return baselines_df
    return union_all(
        [
            baselines_df,
            *_clip_distributed(distinct_samples(oversized_df, SERIES_KEY), limit),
        ]
    )


def _clip_batches(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Apply vectorized sigma clipping to each batch. `series_idx` maps each remaining value to its series."""
    for batch in batches:
        num_series = batch.num_rows
        value_lists = batch["values"]
        total_counts = value_lists.value_lengths().to_numpy()
        values = value_lists.flatten().to_numpy()
        series_idx = np.repeat(np.arange(num_series), total_counts)
        round_counts = np.zeros(num_series, np.int32)
        while True:
            kept_counts = np.bincount(series_idx, minlength=num_series)
            # Offset by each series' first value so a constant series has a standard deviation of exactly zero.
            first_values = values[np.cumsum(kept_counts) - kept_counts]
            mean = (
                first_values
                + np.bincount(series_idx, values - first_values[series_idx], num_series)
                / kept_counts
            )
            abs_deviation = np.abs(values - mean[series_idx])
            stddev = np.sqrt(
                np.bincount(series_idx, abs_deviation**2, num_series)
                / np.maximum(kept_counts - 1, 1)
            )
            is_outlier = (abs_deviation > limit * stddev[series_idx]) & (
                stddev[series_idx] > 0
            )
            if not is_outlier.any():
                break
            round_counts[np.unique(series_idx[is_outlier])] += 1
            values = values[~is_outlier]
            series_idx = series_idx[~is_outlier]
        yield pa.record_batch(
            {
                **{key: batch[key] for key in SERIES_KEY},
                "kept_count": kept_counts,
                "removed_count": total_counts - kept_counts,
                "round_count": round_counts,
                "baseline_mean": mean,
                "baseline_stddev": stddev,
            }
        )


def _clip_distributed(samples_df: DataFrame, limit: float) -> Iterator[DataFrame]:
    """Yield, for each iteration, the baselines of the series that converged (had no values removed).

    The remaining values of a series always form a range, so each iteration only updates its bounds.
    """
    samples_df = reliable_checkpoint(samples_df.drop("time_ms"))
    bounded_df = with_columns(
        samples_df, floor="double('-Infinity')", ceiling="double('Infinity')"
    )
    for round_count in count():
        stats_df = aggregate(
            with_columns(
                bounded_df,
                kept="CASE WHEN metric_value BETWEEN floor AND ceiling THEN metric_value END",
            ),
            SERIES_KEY,
            kept_count="count(kept)",
            removed_count="count_if(kept IS NULL)",
            mean="avg(kept)",
            stddev="coalesce(stddev_samp(kept), 0)",
            lowest="min(kept)",
            highest="max(kept)",
        )
        stats_df = with_columns(
            broadcast_if_small(stats_df),
            floor=f"greatest(lowest, mean - {limit}d * stddev)",
            ceiling=f"least(highest, mean + {limit}d * stddev)",
        )
        has_outliers = f"(stddev > 0 AND {is_finite('stddev')} AND (lowest < floor OR highest > ceiling))"
        yield stats_df.filter(f"NOT {has_outliers}").selectExpr(
            *SERIES_KEY,
            "kept_count",
            "removed_count",
            f"{round_count} AS round_count",
            "mean AS baseline_mean",
            "stddev AS baseline_stddev",
        )
        unconverged_df = stats_df.filter(has_outliers).select(
            *SERIES_KEY, "floor", "ceiling"
        )
        if unconverged_df.isEmpty():
            return
        bounded_df = join_lookup(samples_df, unconverged_df, SERIES_KEY)
