"""Order-dependent window calculations that scale to series of any length.

A standard window sends an entire series to one task. These operators split each series into blocks, process
the blocks independently, and combine only the per-block summaries. The results match those of a standard
window. Keys must not be null, and the ordering column must be unique within a series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.times import HOUR_MS, floor_to_interval
from millrace.operators.frames import aggregate, with_columns
from millrace.session import reliable_checkpoint

# Even at one sample per millisecond, a block holds only 21.6 million rows of a series.
TIME_BLOCK_MS = 6 * HOUR_MS

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Ordering:
    """The ordering column of a series and a SQL block expression that is non-decreasing in that column.

    If `block` is omitted, block boundaries are sampled from the data by range partitioning. This suits values
    of unknown range and distribution, but requires a checkpoint.
    """

    column: str
    block: str | None = None


BY_TIME = Ordering("time_ms", floor_to_interval("time_ms", TIME_BLOCK_MS))


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated block by block, defined by three SQL templates.

    `summary` aggregates a block to one value. `window` is applied both to the rows within a block and to the
    block summaries of a series. `combine` merges the two results, `{local}` and `{carried}`.
    """

    value: str
    window: str
    summary: str
    combine: str = "coalesce({local}, {carried})"


def last_before(value: str) -> BlockWindowFunction:
    """Build a window function for the last non-null `value` before the current row."""
    return BlockWindowFunction(
        value,
        window=f"last({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="max_by({value}, CASE WHEN {value} IS NOT NULL THEN {order} END)",
    )


def next_value(value: str) -> BlockWindowFunction:
    """Build a window function for the next row's `value`, which must never be null."""
    return BlockWindowFunction(
        value,
        window="lead({value}) OVER ({window})",
        summary="min_by({value}, {order})",
    )


def max_before(value: str) -> BlockWindowFunction:
    """Build a window function for the maximum `value` over all preceding rows."""
    return BlockWindowFunction(
        value,
        window=f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="max({value})",
        combine="greatest({local}, {carried})",
    )


def sum_before(value: str) -> BlockWindowFunction:
    """Build a window function for the sum of `value` over all preceding rows (0 for the first row)."""
    return BlockWindowFunction(
        value,
        window=f"sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="sum({value})",
        combine="coalesce({local}, 0) + coalesce({carried}, 0)",
    )


def series_sum(value: str) -> BlockWindowFunction:
    """Build a window function for the sum of `value` over the entire series."""
    return BlockWindowFunction(
        value,
        window=f"sum({{value}}) OVER ({{window}} {_ALL_ROWS_FRAME})",
        summary="sum({value})",
        combine="{carried}",
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Ordering,
    /,
    **window_funcs: BlockWindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated over each series identified by `keys`."""
    input_exprs = {f"_in_{name}": func.value for name, func in window_funcs.items()}
    blocked_df = _with_blocks(with_columns(df, **input_exprs), keys, ordering)
    block_keys = [*keys, "_block"]

    def build_window_exprs(prefix: str, window_spec: str) -> dict[str, str]:
        return {
            f"{prefix}_{name}": func.window.format(
                value=f"_in_{name}", window=window_spec
            )
            for name, func in window_funcs.items()
        }

    summary_exprs = {
        f"_in_{name}": func.summary.format(value=f"_in_{name}", order=ordering.column)
        for name, func in window_funcs.items()
    }
    local_exprs = build_window_exprs(
        "_local", _window_spec_sql(block_keys, ordering.column)
    )
    carry_exprs = build_window_exprs("_carried", _window_spec_sql(keys, "_block"))
    output_exprs = {
        name: func.combine.format(local=f"_local_{name}", carried=f"_carried_{name}")
        for name, func in window_funcs.items()
    }
    carry_df = with_columns(
        aggregate(blocked_df, block_keys, **summary_exprs), **carry_exprs
    ).drop(*input_exprs)
    joined_df = with_columns(blocked_df, **local_exprs).join(
        carry_df.hint("merge"), block_keys
    )
    return with_columns(joined_df, **output_exprs).drop(
        "_block", *input_exprs, *local_exprs, *carry_exprs
    )


def with_previous(df: DataFrame, keys: Sequence[str], ordering: Ordering) -> DataFrame:
    """Add `previous_<column>` for each non-key column, holding the previous row's value or null.

    Only the first row of a block needs a value from another block, so unlike `scan` this requires no join.
    """
    order_column = ordering.column
    block_keys = [*keys, "_block"]
    block_window = _window_spec_sql(block_keys, order_column)
    series_window = _window_spec_sql(keys, "_block")
    columns = [column for column in df.columns if column not in keys]
    blocked_df = _with_blocks(df, keys, ordering)
    lagged_df = with_columns(
        blocked_df,
        **{
            f"previous_{name}": f"lag({name}) OVER ({block_window})" for name in columns
        },
    )
    boundaries_df = aggregate(
        blocked_df,
        block_keys,
        **{name: f"min_by({name}, {order_column})" for name in columns},
        **{f"_last_{name}": f"max_by({name}, {order_column})" for name in columns},
    )
    first_rows_df = with_columns(
        boundaries_df,
        **{
            f"previous_{name}": f"lag(_last_{name}) OVER ({series_window})"
            for name in columns
        },
    )
    return (
        lagged_df.filter(f"previous_{order_column} IS NOT NULL")
        .union(first_rows_df.select(lagged_df.columns))
        .drop("_block")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], ordering: Ordering, value_column: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `value_column`.

    The output contains the keys, the value, `run_start`, `run_end`, `row_count`, the previous run's value
    (`previous_value`) and the next run's start (`next_start`).
    """
    order_column = ordering.column
    block_window = _window_spec_sql([*keys, "_block"], order_column)
    flagged_df = with_columns(
        _with_blocks(df, keys, ordering),
        opens=f"{value_column} IS DISTINCT FROM lag({value_column}) OVER ({block_window})",
    )
    partial_runs_df = aggregate(
        with_columns(
            flagged_df,
            piece_start=f"max(CASE WHEN opens THEN {order_column} END) OVER ({block_window})",
        ),
        [*keys, "_block", "piece_start", value_column],
        piece_end=f"max({order_column})",
        row_count="count(*)",
    )
    block_window = _window_spec_sql([*keys, "_block"], "piece_start")
    partial_runs_df = with_columns(
        partial_runs_df,
        before=f"lag({value_column}) OVER ({block_window})",
        after=f"lead(piece_start) OVER ({block_window})",
    )

    # Only the first and last partial runs of a block can continue in another block. They share one window partition
    # per series (null `lane`), while all other runs are already complete and stay partitioned by block.
    merge_window = _window_spec_sql([*keys, "lane"], "piece_start")
    partial_runs_df = with_columns(
        partial_runs_df,
        lane="CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN _block END",
    )
    partial_runs_df = with_columns(
        partial_runs_df,
        before=f"coalesce(before, lag({value_column}) OVER ({merge_window}))",
        after=f"coalesce(after, lead(piece_start) OVER ({merge_window}))",
    )
    run_start_expr = f"max(CASE WHEN {value_column} IS DISTINCT FROM before THEN piece_start END) OVER ({merge_window})"
    return aggregate(
        with_columns(partial_runs_df, run_start=run_start_expr),
        [*keys, "lane", "run_start", value_column],
        run_end="max(piece_end)",
        row_count="sum(row_count)",
        previous_value="min_by(before, piece_start)",
        next_start="max_by(after, piece_start)",
    ).drop("lane")


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap_ms: int,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans (`start_ms`, `end_ms`) that overlap or are at most `max_gap_ms` apart.

    Spans that start in the same bucket of that width always merge, so they are pre-aggregated. The window then
    processes one row per bucket, however many rows the key has. `sum_columns` are summed per merged span.
    """
    agg_exprs = {
        "start_ms": "min(start_ms)",
        "end_ms": "max(end_ms)",
        **{name: f"sum({name})" for name in sum_columns},
    }
    buckets_df = aggregate(
        spans_df,
        [*keys, f"{floor_to_interval('start_ms', max_gap_ms)} AS slot"],
        **agg_exprs,
    )
    window_spec = _window_spec_sql(keys, "slot")
    buckets_df = with_columns(
        buckets_df,
        gap_ms=f"start_ms - max(end_ms) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})",
    )
    buckets_df = with_columns(
        buckets_df, span=f"count_if(gap_ms > {max_gap_ms}) OVER ({window_spec})"
    )
    return aggregate(buckets_df, [*keys, "span"], **agg_exprs).drop("span")


def _window_spec_sql(keys: Sequence[str], order: str) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order}"


def _with_blocks(df: DataFrame, keys: Sequence[str], ordering: Ordering) -> DataFrame:
    if ordering.block is not None:
        # A nullable block column would add a null filter to one side of the join and prevent shuffle reuse.
        return with_columns(df, _block=f"coalesce({ordering.block}, 0)")
    # Sampled range boundaries vary between evaluations, so checkpoint to keep block assignments stable.
    return reliable_checkpoint(
        with_columns(
            df.repartitionByRange(*keys, ordering.column), _block="spark_partition_id()"
        )
    )
