"""Rolling z-score outlier detection for metric series.

Spark recomputes a sliding window frame for every row, which is quadratic in a dense series, and subtracting
cumulative sums loses all precision after a spike. The lookback is therefore split into blocks, and each sample's
baseline is merged from three disjoint parts: the start of its own block, the preceding full blocks, and the end
of the block one lookback earlier. Each part is an expanding frame or a block aggregate, so nothing is subtracted.

A block shares a bucket (the `lane` column) with the block one lookback earlier, and samples are shuffled by series
and bucket. Most series use wide buckets, whose blocks span a full lookback, so no data is exchanged between buckets.
A row count identifies the series that would cause task skew with that layout. Those use narrow buckets of short
blocks, which exchange block aggregates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc, expr, lit, xxhash64

from millrace.functions.times import duration_ms, floor_to_interval, is_plausible_time
from millrace.operators.frames import aggregate, compute_once, with_columns, union_all
from millrace.operators.metrics import (
    SERIES_KEY,
    filter_numeric_rows,
    get_numeric_samples,
)

# Target row limit per task. Hashing and sorting this many rows takes a few hundred megabytes.
MAX_TASK_ROWS = 300_000

_SERIES_SQL = ", ".join(SERIES_KEY)

# Sorted samples are many times larger in memory than on disk, so each input split is spread over several tasks.
_TASKS_PER_SPLIT = 8

# With fewer buckets per task, hash partitioning would distribute rows unevenly.
_MIN_BUCKETS_PER_TASK = 4

# Skewed series are inlined in the query plan. Once this limit is reached, all series are treated as skewed.
_MAX_SKEWED_SERIES = 1000

# Summary statistics mapped to their SQL aggregate functions.
_MOMENTS = {
    "n": "count",
    "mean": "avg",
    "variance": "var_pop",
    "low": "min",
    "high": "max",
}


@dataclass(frozen=True)
class _BucketLayout:
    """Layout that splits the lookback into `blocks` and assigns each bucket `length` blocks spaced one lookback apart.

    Each bucket also needs a copy of one extra block, so longer buckets shuffle less data but form larger groups.
    """

    lookback_ms: int
    blocks: int
    length: int

    @property
    def block_ms(self) -> int:
        return self.lookback_ms // self.blocks

    def of(self, ms_expr: str) -> str:
        """Return SQL for the ID of the bucket that scores a timestamp, which is the index of its first block."""
        span_start = floor_to_interval(ms_expr, self.length * self.lookback_ms)
        return f"(({span_start} + pmod({ms_expr}, {self.lookback_ms})) div {self.block_ms})"


def find_rolling_outliers(
    metrics_df: DataFrame,
    lookback: timedelta = timedelta(hours=24),
    min_samples: int = 12,
    max_z_score: float = 4,
    blocks: int = 4,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return samples more than `max_z_score` standard deviations from the mean of the preceding `lookback`.

    A baseline requires `min_samples` values that are not all equal. Increase `blocks` to split dense series further.
    Eagerly scans `metrics_df` once to count the rows per series and limit tasks to roughly `max_task_rows` rows.
    """
    lookback_ms = duration_ms(lookback)
    if blocks < 2 or lookback_ms % blocks:
        raise ValueError(
            "The lookback must divide into two or more blocks of whole milliseconds"
        )
    baselines_df = _compute_baselines(
        metrics_df, lookback_ms, blocks, max_task_rows
    ).filter(f"baseline_n >= {min_samples} AND baseline_low < baseline_high")
    stddev = "sqrt(baseline_variance * try_divide(baseline_n, baseline_n - 1))"
    # The first comparison short-circuits the expensive rounding for nearly all samples.
    is_outlier = f"abs(z_score) > {max_z_score} AND round(abs(z_score), 6) > {max_z_score} AND NOT isnan(z_score)"
    return baselines_df.selectExpr(
        *SERIES_KEY,
        "timestamp_millis(time_ms) AS sample_ts",
        "metric_value",
        "baseline_n AS baseline_count",
        "baseline_mean",
        f"{stddev} AS baseline_stddev",
        f"try_divide(metric_value - baseline_mean, {stddev}) AS z_score",
    ).filter(is_outlier)


def _compute_baselines(
    metrics_df: DataFrame, lookback_ms: int, blocks: int, max_task_rows: int
) -> DataFrame:
    """Compute each sample's `baseline_*` moments, using narrow buckets for skewed series and wide ones otherwise."""
    wide_layout = _BucketLayout(lookback_ms, blocks=1, length=7)
    # A narrow bucket holds three blocks, so split each block into thirds if the lookback divides evenly.
    narrow_layout = _BucketLayout(
        lookback_ms, blocks=math.gcd(lookback_ms, 3 * blocks), length=2
    )
    row_count, peak_bucket_sizes = _count_bucket_rows(metrics_df, wide_layout)
    num_cores = metrics_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(row_count / max_task_rows),
        _TASKS_PER_SPLIT * metrics_df.rdd.getNumPartitions(),
        num_cores,
    )
    skew_threshold = min(max_task_rows / _MIN_BUCKETS_PER_TASK, row_count / num_cores)
    skewed_hashes = [
        series_hash
        for series_hash, size in peak_bucket_sizes.items()
        if size > skew_threshold
    ]
    if not skewed_hashes:
        return _compute_bucket_baselines(metrics_df, wide_layout, num_tasks)

    is_skewed = (
        xxhash64(*SERIES_KEY).isin(skewed_hashes)
        if len(skewed_hashes) < _MAX_SKEWED_SERIES
        else lit(True)
    )
    sparse_df = metrics_df.filter(~is_skewed)
    dense_df = metrics_df.filter(is_skewed)
    if max(peak_bucket_sizes.values()) > max_task_rows:
        # Bucketing cannot split duplicates of a single sample, so deduplicate map-side first.
        dense_df = get_numeric_samples(dense_df)
    return union_all(
        [
            _compute_bucket_baselines(sparse_df, wide_layout, num_tasks),
            _compute_bucket_baselines(dense_df, narrow_layout, num_tasks),
        ]
    )


def _count_bucket_rows(
    metrics_df: DataFrame, layout: _BucketLayout
) -> tuple[int, dict[int, int]]:
    """Return the total usable row count and, for the densest series, the largest bucket size by series hash."""
    sizes_df = (
        filter_numeric_rows(metrics_df)
        .groupBy(xxhash64(*SERIES_KEY).alias("series"), expr(layout.of("time_ms")))
        .count()
    )
    per_series_df = sizes_df.rollup("series").agg(
        F.sum("count").alias("total"), F.max("count").alias("fullest")
    )
    # The rollup's grand total row sorts first.
    top_rows = per_series_df.orderBy(desc("fullest"), asc_nulls_first("series")).head(
        1 + _MAX_SKEWED_SERIES
    )
    if len(top_rows) < 2:
        return 0, {}
    return top_rows[0].total, {row.series: row.fullest for row in top_rows[1:]}


def _compute_bucket_baselines(
    metrics_df: DataFrame, layout: _BucketLayout, num_tasks: int
) -> DataFrame:
    """Compute each sample's `baseline_*` moments with a single shuffle of the samples into buckets."""
    samples_df = get_numeric_samples(
        _partition_by_bucket(metrics_df, layout, num_tasks), within=["lane"]
    )
    partial_moments_df = _compute_partial_block_moments(samples_df, layout)
    if layout.blocks == 1:
        return _merge_moments(partial_moments_df, ["own", "oldest"], "baseline")
    # Adding the block to the join keys would make Spark shuffle the samples again.
    joined_df = partial_moments_df.join(
        _compute_full_block_moments(samples_df, layout).hint("merge"),
        [*SERIES_KEY, "lane"],
    )
    in_block = f"time_ms >= block_ms AND time_ms < block_ms + {layout.block_ms}"
    return _merge_moments(
        joined_df.filter(in_block), ["own", "whole", "oldest"], "baseline"
    )


def _partition_by_bucket(
    metrics_df: DataFrame, layout: _BucketLayout, num_tasks: int
) -> DataFrame:
    """Repartition by series and bucket, replicating a row to the next bucket if that bucket's lookback needs it."""
    own_bucket = layout.of("time_ms")
    next_bucket = layout.of(f"time_ms + {layout.lookback_ms}")
    # Skip implausible timestamps, which could overflow.
    buckets_expr = f"CASE WHEN {is_plausible_time('time_ms')} THEN array_distinct(array({own_bucket}, {next_bucket})) END"
    return with_columns(metrics_df, lane=f"explode({buckets_expr})").repartition(
        num_tasks, *SERIES_KEY, "lane"
    )


def _compute_partial_block_moments(
    samples_df: DataFrame, layout: _BucketLayout
) -> DataFrame:
    """Add moments for the earlier rows of each sample's block (`own_*`) and its oldest lookback block (`oldest_*`).

    A copy of each sample (`echo`) is shifted forward by one lookback, which puts the oldest block in the same window.
    """
    stacked_df = samples_df.selectExpr(
        *SERIES_KEY,
        "lane",
        f"""stack(2, time_ms, metric_value, NULL, time_ms + {layout.lookback_ms}, NULL, metric_value)
            AS (time_ms, metric_value, echo)""",
    ).filter(f"lane = {layout.of('time_ms')}")
    block_window = f"PARTITION BY {_SERIES_SQL}, lane, block_ms ORDER BY time_ms"
    preceding_window = (
        f"{block_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_oldest_df = with_columns(
        with_columns(
            stacked_df, block_ms=floor_to_interval("time_ms", layout.block_ms)
        ),
        **{
            f"oldest_{name}": f"{function}(echo) OVER ({block_window} DESC)"
            for name, function in _MOMENTS.items()
        },
    )
    return with_columns(
        with_oldest_df.filter("metric_value IS NOT NULL"),
        **{
            f"own_{name}": f"{function}(metric_value) OVER ({preceding_window})"
            for name, function in _MOMENTS.items()
        },
    ).drop("block_ms")


def _compute_full_block_moments(
    samples_df: DataFrame, layout: _BucketLayout
) -> DataFrame:
    """Return each block's bucket and the merged moments (`whole_*`) of the full blocks in all its samples' lookbacks."""
    # Drop replicated blocks only after aggregating. A filter on their samples would be pushed down and repeat the scan.
    block_stats_df = aggregate(
        samples_df,
        [
            *SERIES_KEY,
            "lane",
            f"{floor_to_interval('time_ms', layout.block_ms)} AS block_ms",
        ],
        first_ms="min(time_ms)",
        **{name: f"{function}(metric_value)" for name, function in _MOMENTS.items()},
    ).filter(f"lane = {layout.of('first_ms')}")
    series_window = f"PARTITION BY {_SERIES_SQL} ORDER BY block_ms"
    lag_exprs = {
        f"back{offset}_{name}": f"""
            CASE WHEN block_ms - lag(block_ms, {offset}) OVER ({series_window}) < {layout.lookback_ms}
                 THEN lag({name}, {offset}) OVER ({series_window}) END"""
        for offset in range(1, layout.blocks)
        for name in _MOMENTS
    }
    merged_df = _merge_moments(
        with_columns(block_stats_df, **lag_exprs),
        [f"back{offset}" for offset in range(1, layout.blocks)],
        "whole",
    )
    return merged_df.select(
        *SERIES_KEY, "lane", "block_ms", *(f"whole_{name}" for name in _MOMENTS)
    )


def _merge_moments(
    df: DataFrame, input_prefixes: Sequence[str], output_prefix: str
) -> DataFrame:
    """Add the combined moments of disjoint, possibly empty parts, each identified by its column prefix."""
    count_col = f"{output_prefix}_n"
    mean_col = f"{output_prefix}_mean"
    total_count = " + ".join(f"coalesce({part}_n, 0)" for part in input_prefixes)
    total_sum = " + ".join(
        f"coalesce({part}_n * {part}_mean, 0)" for part in input_prefixes
    )
    sum_of_squares = " + ".join(
        f"coalesce({part}_n * ({part}_variance + ({part}_mean - {mean_col}) * ({part}_mean - {mean_col})), 0)"
        for part in input_prefixes
    )
    min_cols, max_cols = (
        ", ".join(f"{part}_{suffix}" for part in input_prefixes)
        for suffix in ("low", "high")
    )
    with_mean_df = compute_once(
        df,
        **{count_col: total_count, mean_col: f"try_divide({total_sum}, {total_count})"},
    )
    return compute_once(
        with_mean_df,
        **{
            f"{output_prefix}_variance": f"try_divide({sum_of_squares}, {count_col})",
            f"{output_prefix}_low": f"least({min_cols}, NULL)",
            f"{output_prefix}_high": f"greatest({max_cols}, NULL)",
        },
    )
