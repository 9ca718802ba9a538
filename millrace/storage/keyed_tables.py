"""Append-based tables that expose one row per key using merge-on-read."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import literal
from millrace.operators.frames import aggregate
from millrace.operators.groups import last_per_key
from millrace.storage.tables import (
    BATCH_LOAD_ID_PATTERN,
    MAX_LOADS,
    TablePart,
    Partitioning,
    Table,
    group_parts_by_partition,
    create_or_replace_view,
)


class KeyedTable(Table):
    """A table with one row per key, maintained by upserts.

    `merge` reduces rows to one per key. Its result must not depend on row order or on duplicate rows, and
    all rows for a key must belong to the same partition.

    Upserts are written as appends. Once a partition has more than `max_loads` loads, its small loads are compacted;
    a large load is rewritten only when they approach its size. `read` merges uncompacted loads at query time.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        partitioning: Partitioning,
        merge: Callable[[DataFrame], DataFrame],
        max_loads: int = MAX_LOADS,
    ):
        super().__init__(spark, name, columns, partitioning, max_loads)
        self.merge = merge

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write rows with unique keys as one load, which is not compacted until `settle` is called."""
        self._replace_load(df, load_id, self.partitioning.gather)

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Merge `df` into the table."""
        self.append(self.merge(df.selectExpr(*self._column_names)), load_id)
        self.settle()

    def settle(self) -> None:
        """Compact the small loads of each partition that exceeds `max_loads`."""
        fragmented_partitions = [
            parts
            for parts in group_parts_by_partition(self.parts())
            if len(parts) > self.max_loads
        ]
        if fragmented_partitions:
            self.rewrite(
                [
                    part
                    for parts in fragmented_partitions
                    for part in self.smallest_tier(parts)
                ],
                lambda df: df,
            )

    def read(
        self,
        parts: Collection[TablePart] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per key from the given parts (all parts by default).

        If `matching` is given, rows are filtered by a semi join with it before merging. The result
        references the parts that currently exist, so consume it before the next upsert.
        """

        def read_parts(selected_parts: Collection[TablePart]) -> DataFrame:
            df = Table.read(self, selected_parts)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        parts = self.parts() if parts is None else parts
        unmerged = {
            part
            for group in group_parts_by_partition(parts)
            if len(group) > 1
            for part in group
        }
        df = read_parts(set(parts) - unmerged)
        return (
            df.unionByName(self.merge(read_parts(unmerged))) if unmerged else df
        ).selectExpr(*self._column_names)

    def _folded(self, parts: Collection[TablePart]) -> DataFrame:
        return self._placed(self.read(parts))


class LatestRecordTable(KeyedTable):
    """A keyed table that deduplicates on `keys`, keeping the row that sorts last by `order`.

    Rows are stored in `<name>_writes`. `name` is a view that exposes the latest records to plain SQL queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        partitioning: Partitioning,
        keys: Sequence[str],
        order: Sequence[str],
        max_loads: int = MAX_LOADS,
    ):
        merge = partial(last_per_key, keys=keys, order=order)
        super().__init__(
            spark, f"{name}_writes", columns, partitioning, merge, max_loads
        )
        self.view_name = name
        self._last_first = (
            f"PARTITION BY {', '.join([partitioning.column, *keys])} "
            f"ORDER BY {', '.join(f'{column} DESC' for column in order)}"
        )

    def create(self) -> None:
        super().create()
        if not self.spark.catalog.tableExists(self.view_name):
            self.show_only("true")

    def show_only(self, condition: str) -> None:
        """Redefine the view to include only the keys that satisfy a SQL condition."""
        create_or_replace_view(
            self.spark,
            self.view_name,
            f"""SELECT {", ".join([*self._column_names, self.partitioning.column])}
                FROM (SELECT *, row_number() OVER ({self._last_first}) AS place FROM {self.name} WHERE {condition})
                WHERE place = 1""",
        )


class PartialAggregateTable(Table):
    """Per-load partial aggregates grouped by `keys`. `totals` maps each column to its aggregate function.

    No running state is kept elsewhere. Rows are stored in `<name>_writes` and re-aggregated during compaction.
    `name` is a view of the keys and the `results`, which are SQL expressions over the totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        partitioning: Partitioning,
        keys: Sequence[str],
        totals: Mapping[str, str],
        results: Sequence[str],
    ):
        super().__init__(spark, f"{name}_writes", columns, partitioning)
        self.view_name = name
        self.keys = keys
        self.results = results
        self._totals = {
            column: f"{function}({column})" for column, function in totals.items()
        }

    def create(self) -> None:
        """Create the table and its view, which skips rows whose batches a compacted row of the same key covers."""
        super().create()
        job, first, last = (
            f"regexp_extract(load_id, {literal(BATCH_LOAD_ID_PATTERN)}, {group})"
            for group in (1, 2, 3)
        )
        keys_sql = ", ".join([*self.keys, self.partitioning.column])
        totals_sql = ", ".join(
            f"{sql} AS {column}" for column, sql in self._totals.items()
        )
        create_or_replace_view(
            self.spark,
            self.view_name,
            f"""WITH loads AS (
                    SELECT *, {job} AS job, {first} AS first_batch, greatest({first}, {last}) AS last_batch
                    FROM {self.name}
                ), ranked AS (
                    SELECT *, job != '' AND last_batch <= max(last_batch) OVER (
                        PARTITION BY {keys_sql}, job ORDER BY first_batch, last_batch DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_folded
                    FROM loads
                )
                SELECT {", ".join([*self.keys, *self.results, self.partitioning.column])}
                FROM (SELECT {keys_sql}, {totals_sql} FROM ranked WHERE is_folded IS NOT TRUE GROUP BY {keys_sql})""",
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Aggregate `df` by key and write the result as one load."""
        super().append(aggregate(df, self.keys, **self._totals), load_id)

    def current(self) -> DataFrame:
        """Return the current results for every key."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.view_name).drop(self.partitioning.column)

    def _folded(self, parts: Collection[TablePart]) -> DataFrame:
        return self._placed(aggregate(self.read(parts), self.keys, **self._totals))
