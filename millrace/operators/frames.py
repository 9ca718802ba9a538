"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.text import identifier

# Parsing an event costs about 20x as much as shuffling it. Below this threshold, idle cores cost more than a shuffle.
MIN_TASKS_PER_CORE = 2


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by `keys` (column names, or SQL ending in `AS name`) and compute the given SQL aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {identifier(name)}") for name, sql in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns so that predicate pushdown cannot cause them to be re-evaluated.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a payload once per condition. It does not push down filters on a generator's output, so the columns
    pass through a single-row generator. Filters on the other columns are still pushed down to the scan.
    """
    temp_columns = {f"_once_{index}": sql for index, sql in enumerate(columns.values())}
    fields = ", ".join(
        f"{alias} AS {identifier(name)}" for alias, name in zip(temp_columns, columns)
    )
    return with_columns(rows, **temp_columns).selectExpr(
        f"* EXCEPT ({', '.join(temp_columns)})", f"inline(array(struct({fields})))"
    )


def repartition_small_input(
    rows: DataFrame,
    keys: Sequence[str] = (),
    min_tasks_per_core: float = MIN_TASKS_PER_CORE,
) -> DataFrame:
    """Repartition small input across all cores before expensive per-row work. Large input is never shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if rows.rdd.getNumPartitions() < min_tasks_per_core * cores
        else rows
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
