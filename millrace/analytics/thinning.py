"""Lossy time-series compression: drop samples that linear interpolation can reconstruct within a tolerance."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.times import DAY_MS, floor_to_interval
from millrace.operators.frames import with_columns
from millrace.operators.metrics import COMPONENT_KEY

_SAMPLE_COLUMNS = [*COMPONENT_KEY, "time_ms", "metric_value"]

# Samples examined per vectorized step: the total across all series-days, and the minimum per series-day.
_SAMPLES_PER_STEP, _LEAST_LOOKAHEAD = 512, 4


def thin_samples(samples_df: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Downsample each component's series, keeping the linear interpolation error within `tolerance`.

    Each UTC day of a series is processed independently and retains its first and last sample. Samples stream
    through the task in order, so a full day is never buffered in memory.
    """
    day_window = f"PARTITION BY {', '.join(COMPONENT_KEY)}, day_ms ORDER BY time_ms"
    sorted_df = with_columns(
        with_columns(samples_df, day_ms=floor_to_interval("time_ms", DAY_MS)),
        opens_day=f"lag(time_ms) OVER ({day_window}) IS NULL",
        next_ms=f"lead(time_ms, 1, time_ms) OVER ({day_window})",
        next_value=f"lead(metric_value, 1, metric_value) OVER ({day_window})",
    ).sortWithinPartitions(*COMPONENT_KEY, "day_ms", "time_ms")
    return sorted_df.mapInArrow(
        partial(_thin_batches, tolerance=tolerance),
        samples_df.select(*_SAMPLE_COLUMNS).schema,
    )


def _thin_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Keep a sample when a line from the last retained sample (the anchor) to the next one would exceed `tolerance`.

    All series-days in a batch are processed together, one chunk of samples at a time. A cumulative max and min give
    `min_slope` and `max_slope`, the bounds of the slopes within tolerance of every sample since the anchor.
    """
    carryover_state = np.zeros(4)
    for batch in filter(len, batches):
        column_names = ("time_ms", "metric_value", "opens_day", "next_ms", "next_value")
        time_ms, value, is_day_start, next_ms, next_value = (
            np.asarray(batch[name]) for name in column_names
        )

        def init_states(indices: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    time_ms[indices],
                    value[indices],
                    np.full(len(indices), -np.inf),
                    np.full(len(indices), np.inf),
                ]
            )

        # The first state carries over from the previous batch and covers no samples if this batch starts a new day.
        keep_mask = is_day_start.copy()
        day_starts = np.flatnonzero(is_day_start)
        states = np.column_stack([carryover_state, init_states(day_starts)])
        cursors = np.append(0, day_starts + 1)
        day_ends = np.append(day_starts, len(batch))
        while len(active_days := np.flatnonzero(cursors < day_ends)):
            lookahead = np.arange(
                max(_SAMPLES_PER_STEP // len(active_days), _LEAST_LOOKAHEAD)
            )
            indices = np.minimum(
                cursors[active_days, None] + lookahead, day_ends[active_days, None] - 1
            )
            anchor_ms, anchor_value, min_slope, max_slope = states[:, active_days, None]
            with np.errstate(over="ignore"):
                delta_value, delta_ms = (
                    value[indices] - anchor_value,
                    time_ms[indices] - anchor_ms,
                )
                min_slope = np.maximum(
                    min_slope,
                    np.maximum.accumulate((delta_value - tolerance) / delta_ms, axis=1),
                )
                max_slope = np.minimum(
                    max_slope,
                    np.minimum.accumulate((delta_value + tolerance) / delta_ms, axis=1),
                )
                next_slope = (next_value[indices] - anchor_value) / (
                    next_ms[indices] - anchor_ms
                )
            is_breakpoint = (
                (next_ms[indices] == time_ms[indices])
                | (next_slope < min_slope)
                | (next_slope > max_slope)
            )
            states[2:, active_days], cursors[active_days] = (
                min_slope[:, -1],
                max_slope[:, -1],
            ), indices[:, -1] + 1

            has_breakpoint = is_breakpoint.any(axis=1)
            anchors = indices[
                has_breakpoint, is_breakpoint[has_breakpoint].argmax(axis=1)
            ]
            (
                keep_mask[anchors],
                states[:, active_days[has_breakpoint]],
                cursors[active_days[has_breakpoint]],
            ) = (True, init_states(anchors), anchors + 1)
        carryover_state = states[:, -1]
        yield batch.select(_SAMPLE_COLUMNS).filter(keep_mask)
