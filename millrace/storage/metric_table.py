"""The seven-column metric table, partitioned by UTC day."""

import math
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from millrace.functions.times import epoch_ms, utc_date
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.schemas import METRIC_ROW_SCHEMA
from millrace.session import overriding
from millrace.storage.tables import (
    MAX_OPEN_FILES,
    TablePart,
    Table,
    partition_by_day,
    group_parts_by_partition,
    get_day_partition,
)

# Maximum rows a task sorts by day during an append (a few hundred MB).
MAX_SORTED_ROWS = 2_000_000

# Target rows per compaction task, held in memory for deduplication (about 200 MB).
MAX_HASHED_ROWS = 1_000_000

# Each day that is compacted separately adds a branch to the query plan.
_MAX_DAYS_APART = 64

_COMPACTED_PREFIX = "compacted-"


@dataclass(frozen=True)
class DayCompactionResult:
    """Row and file counts for one day partition, before and after compaction."""

    day: str
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


class MetricTable(Table):
    """Metric rows partitioned by event time, regardless of how late they arrive.

    Timestamps outside the years 2000-2099 come from faulty clocks and span a huge number of days, so they share two
    overflow partitions. Appends rarely shuffle; `fold` and `compact` merge the resulting small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        max_sorted_rows: int = MAX_SORTED_ROWS,
        max_hashed_rows: int = MAX_HASHED_ROWS,
    ):
        super().__init__(
            spark,
            name,
            METRIC_ROW_SCHEMA,
            partition_by_day("unix_millis(time)", gather=False),
        )
        self.max_sorted_rows = max_sorted_rows
        self.max_hashed_rows = max_hashed_rows

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write `df` as one load, after a pass that counts the rows and days per task.

        A task with few days uses concurrent file writers, while one with many has to sort. If a task would sort more
        than `max_sorted_rows` rows, the load is first repartitioned into time ranges of about that size.
        """
        day_counts_df = aggregate(
            with_columns(self._placed(df), task="spark_partition_id()"),
            ["task", "day"],
            size="count(*)",
        )
        task_counts_df = aggregate(
            day_counts_df, ["task"], size="sum(size)", days="count(*)"
        )
        exceeds_sort_limit = (
            f"any(days >= {MAX_OPEN_FILES} AND size > {self.max_sorted_rows})"
        )
        row_count, needs_repartition = task_counts_df.selectExpr(
            "sum(size)", exceeds_sort_limit
        ).first()
        if needs_repartition:
            num_partitions = math.ceil(row_count / self.max_sorted_rows)
            df = df.repartitionByRange(
                num_partitions, "time", xxhash64(*self._column_names)
            )
        # Compaction can split a file across tasks only at row group boundaries.
        with overriding(
            df.sparkSession, {"parquet.block.row.count.limit": self.max_hashed_rows}
        ):
            super().append(df, load_id)

    def read_with_day(self, parts: Collection[TablePart] | None = None) -> DataFrame:
        """Read the given parts (all parts by default), adding a `day` column derived from event time."""
        return with_columns(self.read(parts), day=utc_date("unix_millis(time)"))

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Return rows from `start` (inclusive) to `end` (exclusive), pruning partitions outside the range."""
        start_ms, end_ms = epoch_ms(start), epoch_ms(end)
        parts = [
            part
            for part in self.parts_since(start_ms)
            if part.partition <= get_day_partition(end_ms - 1)
        ]
        in_range = f"time >= timestamp_millis({start_ms}) AND time < timestamp_millis({end_ms})"
        return self.read_with_day(parts).filter(in_range)

    def compact(self) -> list[DayCompactionResult]:
        """Deduplicate and compact each day partition that has been appended to since its last compaction.

        An interruption neither loses rows nor causes `read` to return them twice.
        """
        self.drop_leftovers()
        parts = self.parts()
        compacted = {
            part.partition: part
            for part in parts
            if part.load_id.startswith(_COMPACTED_PREFIX)
        }
        changed_days = {
            part.partition for part in parts if part != compacted.get(part.partition)
        }
        parts_to_compact = [part for part in parts if part.partition in changed_days]
        if not parts_to_compact:
            return []
        stats_before = self._rows_and_files(parts_to_compact)
        stats_after = self._rows_and_files(
            self._drop_duplicates(parts_to_compact, stats_before)
        )
        return [
            DayCompactionResult(day, *stats_before[day], *stats_after[day])
            for day in sorted(stats_before)
        ]

    def _drop_duplicates(
        self, parts: Collection[TablePart], day_stats: Mapping[str, tuple[int, int]]
    ) -> list[TablePart]:
        """Deduplicate `parts`, given the row and file counts per day, and return the replacement parts.

        Duplicates always fall on the same day. Shuffling a day separately leaves each task with one file's worth of
        it, which avoids a second shuffle to rebalance the output. With few rows per core, those files would be small.
        """
        num_tasks = math.ceil(
            sum(row_count for row_count, _ in day_stats.values()) / self.max_hashed_rows
        )
        is_large = num_tasks > self.spark.sparkContext.defaultParallelism
        separate_days = (
            sorted(day_stats, key=day_stats.get)[-_MAX_DAYS_APART:] if is_large else []
        )
        separate_parts = [part for part in parts if part.partition in separate_days]
        remaining_parts = [
            part for part in parts if part.partition not in separate_days
        ]
        load_id = _COMPACTED_PREFIX + uuid.uuid4().hex
        with overriding(
            self.spark,
            self._task_settings(
                num_tasks, sum(file_count for _, file_count in day_stats.values())
            ),
        ):
            if separate_parts:
                deduplicated_df = union_all(
                    self.read(day_parts).distinct()
                    for day_parts in group_parts_by_partition(separate_parts)
                )
                self.rewrite(
                    separate_parts,
                    lambda _: deduplicated_df,
                    f"{load_id}-apart",
                    gather=False,
                )
            if remaining_parts:
                self.rewrite(remaining_parts, lambda df: df.distinct(), load_id)
        return [part for part in self.parts() if part.load_id.startswith(load_id)]

    def _task_settings(self, num_tasks: int, file_count: int) -> dict[str, object]:
        """Return Spark settings that give a compaction at least `num_tasks` tasks before and after its shuffle.

        Most rows are distinct, so scan tasks also hold nearly all their input in memory, at many times its disk size.
        """
        if num_tasks <= 1:
            return {}
        return {
            # Spark adds a fixed open cost per file, so many small files would enlarge the splits of the large ones.
            "spark.sql.files.minPartitionNum": max(
                num_tasks + file_count, self.spark.sparkContext.defaultParallelism
            ),
            "spark.sql.shuffle.partitions": max(
                num_tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            ),
            # Otherwise one task may get the same shuffle partition of every day.
            "spark.sql.unionOutputPartitioning": "false",
        }

    def _rows_and_files(
        self, parts: Collection[TablePart]
    ) -> dict[str, tuple[int, int]]:
        df = self.scan(parts).selectExpr("day", "_metadata.row_index = 0 AS opens_file")
        day_stats_df = aggregate(
            df, ["day"], row_count="count(*)", file_count="count_if(opens_file)"
        )
        return {
            str(day): (row_count, file_count)
            for day, row_count, file_count in day_stats_df.collect()
        }
