"""Exact order statistics for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. These operators instead count the
distinct values, range-partition them across tasks and rank them with a blockwise running sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.frames import aggregate
from millrace.operators.ordered import Ordering, scan, series_sum, sum_before


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct values with their `frequency`."""
    return aggregate(df, [*keys, value], frequency="count(*)")


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], value: str, /, **ranks: str
) -> DataFrame:
    """Return each group's size `n` and its values at the given ranks, from the output of `value_counts`.

    Ranks are zero-based in ascending order and are given as SQL expressions that may reference `n`.
    """
    ranked_df = scan(
        counts,
        keys,
        Ordering(value),
        below=sum_before("frequency"),
        n=series_sum("frequency"),
    )
    value_exprs = {
        name: f"max(CASE WHEN below <= {rank} THEN {value} END)"
        for name, rank in ranks.items()
    }
    return aggregate(ranked_df, keys, n="max(n)", **value_exprs)


def percentiles(
    df: DataFrame, keys: Sequence[str], value: str, /, **percents: int
) -> DataFrame:
    """Return each group's size `n` and its percentiles, linearly interpolated between adjacent values."""
    ranks, percentile_exprs = {}, []
    for name, percent in percents.items():
        low = f"{name}_low"
        high = f"{name}_high"
        scaled_rank = f"(n - 1) * {percent}"
        ranks.update(
            {low: f"{scaled_rank} div 100", high: f"({scaled_rank} + 99) div 100"}
        )
        fraction = f"({scaled_rank} % 100 / 100d)"
        interpolated = f"{low} * (1 - {fraction}) + {high} * {fraction}"
        percentile_exprs.append(
            f"least(greatest({interpolated}, {low}), {high}) AS {name}"
        )
    bounds_df = values_at_ranks(value_counts(df, keys, value), keys, value, **ranks)
    return bounds_df.selectExpr(*keys, "n", *percentile_exprs)
