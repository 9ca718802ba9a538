"""Partitioned Parquet tables managed by Spark's catalog.

Each table is partitioned by one derived column and then by `load_id`. An append overwrites only that load's
partitions, so replays are idempotent. A job's small loads are compacted incrementally, so the number of
parts grows with the number of partitions rather than the number of batches.

New parts are always written before the parts they replace are dropped, so an interruption loses no data, and
`parts` never returns both. Any number of jobs may append concurrently. Only one may rewrite at a time, and
it must not rewrite the loads of a running job.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.text import identifier, literal
from millrace.functions.times import (
    FIRST_PLAUSIBLE_MS,
    LAST_PLAUSIBLE_MS,
    epoch_ms_to_date,
    utc_date,
)
from millrace.operators.frames import with_columns
from millrace.session import overriding
from millrace.storage import files

MAX_LOADS = 8

# A task writes rows unsorted until it reaches this many partitions. Spark then falls back to sorting the rest.
MAX_OPEN_FILES = 16

# A job's load ID is the job name and batch ID. A compacted load also has the ID of the last batch it contains.
BATCH_LOAD_ID_PATTERN = r"^(.+?)-([0-9]{9})(?:-([0-9]{9}))?$"

# A part is compacted with smaller ones only once they total half its size, which limits write amplification.
_TIER_RATIO = 2

_MANAGED_PROPERTY = "millrace.managed"
_REWRITE_PROPERTY = "millrace.rewrite"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the SQL expression that derives it.

    If `gather` is true, appended loads are rebalanced into well-sized files, as rewrites are by default.
    Otherwise, each task writes its rows without a shuffle.
    """

    column: str
    sql_type: str
    expression: str
    gather: bool = True


def partition_by_day(time_ms_expr: str, gather: bool = True) -> Partitioning:
    """Partition by UTC day. Implausible timestamps go to an overflow partition at either end of the valid range."""
    clamped = f"least(greatest({time_ms_expr}, {FIRST_PLAUSIBLE_MS - 1}), {LAST_PLAUSIBLE_MS + 1})"
    return Partitioning("day", "DATE", utc_date(clamped), gather)


def get_day_partition(time_ms: int) -> str:
    """Return the partition value that `partition_by_day` assigns to a time. Values sort chronologically."""
    return epoch_ms_to_date(
        min(max(time_ms, FIRST_PLAUSIBLE_MS - 1), LAST_PLAUSIBLE_MS + 1)
    ).isoformat()


def with_adjacent_days(days: Iterable[str]) -> set[str]:
    """Return the given day partitions plus the day before and the day after each."""
    return {
        (date.fromisoformat(day) + timedelta(days=offset)).isoformat()
        for day in days
        for offset in (-1, 0, 1)
    }


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets, for keys with no time component."""
    return Partitioning("bucket", "INT", f"pmod(hash({column}), {num_buckets})")


class BatchRange(NamedTuple):
    """An inclusive range of consecutive batches from one job."""

    job: str
    first: int
    last: int

    @property
    def load_id(self) -> str:
        """The ID of the load that contains these batches."""
        return f"{self.job}-{self.first:09d}" + (
            f"-{self.last:09d}" if self.last > self.first else ""
        )


class TablePart(NamedTuple):
    """Identifies the rows written by one load to one partition."""

    partition: str
    load_id: str

    @property
    def batches(self) -> BatchRange | None:
        """The batch range parsed from the load ID, or None if it is not a job's load ID."""
        match = re.match(BATCH_LOAD_ID_PATTERN, self.load_id)
        return match and BatchRange(match[1], int(match[2]), int(match[3] or match[2]))


class _RewriteState(NamedTuple):
    """State of the latest rewrite. Its parts are hidden until `written`; after that, those in `replaces` are."""

    load_id: str = ""
    written: bool = True
    replaces: Sequence = ()


class Table:
    """A managed table with the DDL schema `columns`. Each job keeps about `max_loads` parts per partition."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        partitioning: Partitioning,
        max_loads: int = MAX_LOADS,
    ):
        self.spark = spark
        self.name = name
        self.columns = columns
        self.partitioning = partitioning
        self.max_loads = max_loads
        self._column_names = [
            identifier(column) for column in StructType.fromDDL(columns).names
        ]

    def create(self) -> None:
        """Create the table if it does not exist. Raise if an existing table was not created by this library."""
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name}
                ({self.columns}, {self.partitioning.column} {self.partitioning.sql_type}, load_id STRING)
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY ({self.partitioning.column}, load_id)
                TBLPROPERTIES ('{_MANAGED_PROPERTY}' = 'true')""")
        self.verify()

    def verify(self) -> None:
        """Raise unless the table exists and was created by `create`; an overwrite could truncate any other table."""
        if self.get_property(_MANAGED_PROPERTY) is None:
            raise ValueError(f"Table {self.name} was not created by this library")

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.spark.catalog.tableExists(self.name):
            self.verify()
            self.spark.sql(f"DROP TABLE {self.name}")

    def get_property(self, key: str) -> str | None:
        """Return a table property, or None if it is not set."""
        return _get_table_properties(self.spark, self.name).get(key)

    def set_property(self, key: str, value: str) -> None:
        """Set a table property in the catalog."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({literal(key)} = {literal(value)})"
        )

    def parts(self, load_id: str | None = None) -> list[TablePart]:
        """Return the table's active parts, or the parts written by `load_id` if given."""
        catalog_parts = self._listed(load_id)
        return (
            catalog_parts
            if load_id
            else sorted(set(catalog_parts) - self._superseded(catalog_parts))
        )

    def parts_in(self, partitions: Collection[str]) -> list[TablePart]:
        """Return the parts in the given partitions."""
        return [part for part in self.parts() if part.partition in partitions]

    def parts_since(self, start_ms: int) -> list[TablePart]:
        """Return the parts of a day-partitioned table that may contain times at or after `start_ms`."""
        first_day = get_day_partition(start_ms)
        return [part for part in self.parts() if part.partition >= first_day]

    def parts_for(self, df: DataFrame) -> list[TablePart]:
        """Return the parts in the partitions that the rows of `df` map to."""
        partitions = (
            df.selectExpr(f"string({self.partitioning.expression})")
            .distinct()
            .collect()
        )
        return self.parts_in({partition for (partition,) in partitions})

    def scan(self, parts: Collection[TablePart] | None = None) -> DataFrame:
        """Read the stored rows, including partition columns, from the given parts (all current parts by default)."""
        self.spark.catalog.refreshTable(self.name)
        predicates = [
            f"load_id = {literal(load_id)} AND {self.partitioning.column} IN ({self._typed(group)})"
            for load_id, group in _group_parts(
                self.parts() if parts is None else parts, lambda part: part.load_id
            ).items()
        ]
        return self.spark.table(self.name).filter(" OR ".join(predicates) or "false")

    def read(self, parts: Collection[TablePart] | None = None) -> DataFrame:
        """Read the declared columns from the given parts (all parts by default)."""
        return self.scan(parts).selectExpr(*self._column_names)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write `df` as one load, overwriting any earlier attempt with the same `load_id`."""
        self._replace_load(df, load_id, self.partitioning.gather)
        if (
            batches := TablePart("", load_id).batches
        ) and batches.last > self.max_loads:
            self.fold(batches.job)

    def fold(self, job: str | None = None) -> None:
        """Compact the newest small loads of `job` where it exceeds `max_loads`, or all eligible loads if None.

        All rows are preserved. A job's latest batch is excluded because it may still be replayed. A compacted
        load's ID encodes its batch range, which identifies any parts left behind by an interruption.
        """
        catalog_parts = self._listed()
        tiers = defaultdict(list)
        self.drop_parts(_find_superseded_parts(catalog_parts))
        latest_by_job = {
            batches.job: batches
            for batches in sorted(
                filter(None, (part.batches for part in catalog_parts))
            )
        }
        committed_parts = {
            part for part in catalog_parts if part.batches not in latest_by_job.values()
        } - self._superseded(catalog_parts)
        for (_, job_name), parts in _group_parts_by_partition_and_job(
            committed_parts
        ).items():
            if job in (None, job_name) and len(parts) > (
                1 if job is None else self.max_loads
            ):
                tier = (
                    parts[::-1]
                    if job is None
                    else _select_parts_to_compact(
                        parts[::-1], self._sizes(parts), self.max_loads
                    )
                )
                tiers[
                    BatchRange(job_name, tier[-1].batches.first, tier[0].batches.last)
                ] += tier
        for batches, tier in tiers.items():
            self._insert(self._folded(tier), batches.load_id, gather=True)
            self.drop_parts(tier)

    def rewrite(
        self,
        parts: Collection[TablePart],
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        gather: bool = True,
    ) -> None:
        """Atomically replace the rows of `parts` with the result of applying `transform` to them.

        Retrying the latest rewrite with the same `load_id` completes it without applying `transform` twice.
        If `gather` is false, the output of `transform` is written without rebalancing.
        """
        load_id = load_id or f"rewrite-{uuid.uuid4().hex}"
        self.verify()
        self.drop_leftovers()
        if self._latest_rewrite()[:2] != (load_id, True):
            self._note(_RewriteState(load_id, written=False))
            self._replace_load(transform(self.read(parts)), load_id, gather)
            self._note(_RewriteState(load_id, replaces=list(parts)))
            self.drop_parts(parts)
        self._note(_RewriteState(load_id))

    def drop_parts(self, parts: Collection[TablePart]) -> None:
        """Drop the given parts through the catalog."""
        if parts:
            self.verify()
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, parts))}"
            )

    def drop_leftovers(self) -> None:
        """Drop stale parts left by an interrupted rewrite or compaction."""
        self.drop_parts(self._superseded(self._listed()))

    def smallest_tier(self, parts: Collection[TablePart]) -> list[TablePart]:
        """Select the small parts worth compacting in a partition that exceeds `max_loads`."""
        sizes = self._sizes(parts)
        return _select_parts_to_compact(
            sorted(parts, key=sizes.get), sizes, self.max_loads
        )

    def _folded(self, parts: Collection[TablePart]) -> DataFrame:
        return self.scan(parts)

    def _replace_load(self, df: DataFrame, load_id: str, gather: bool) -> None:
        self.verify()
        self.drop_parts(self._listed(load_id))
        self._insert(self._placed(df), load_id, gather)

    def _placed(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df, **{self.partitioning.column: self.partitioning.expression}
        )

    def _insert(self, df: DataFrame, load_id: str, gather: bool) -> None:
        partition_column = self.partitioning.column
        output_df = df.selectExpr(
            *self._column_names, partition_column, f"{literal(load_id)} AS load_id"
        )
        # Adaptive execution splits a large partition over many tasks and gives a small one a single file.
        if (
            gather
            and output_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            output_df = output_df.hint("rebalance", partition_column)
        with overriding(
            output_df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES},
        ):
            output_df.write.insertInto(self.name, overwrite=True)

    def _listed(self, load_id: str | None = None) -> list[TablePart]:
        partition_clause = (
            "" if load_id is None else f"PARTITION (load_id = {literal(load_id)})"
        )
        specs = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_clause}"
        ).collect()
        return [
            TablePart(
                *(unquote(segment.partition("=")[2]) for segment in spec.split("/"))
            )
            for (spec,) in specs
        ]

    def _superseded(self, parts: Collection[TablePart]) -> set[TablePart]:
        """Return stale parts left by an incomplete rewrite or compaction, or re-added by a replay."""
        state = self._latest_rewrite()
        uncommitted = {
            part
            for part in parts
            if part.load_id == state.load_id and not state.written
        }
        return (
            uncommitted
            | {TablePart(*part) for part in state.replaces}.intersection(parts)
            | _find_superseded_parts(parts)
        )

    def _latest_rewrite(self) -> _RewriteState:
        return _RewriteState(*json.loads(self.get_property(_REWRITE_PROPERTY) or "[]"))

    def _note(self, state: _RewriteState) -> None:
        self.set_property(_REWRITE_PROPERTY, json.dumps(state))

    def _sizes(self, parts: Collection[TablePart]) -> dict[TablePart, int]:
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        location = [value for key, value, _ in details if key == "Location"][-1]
        path_prefix = f"{location}/{self.partitioning.column}="
        return {
            part: files.size(
                self.spark, f"{path_prefix}{part.partition}/load_id={part.load_id}"
            )
            for part in parts
        }

    def _spec(self, part: TablePart) -> str:
        return f"PARTITION ({self.partitioning.column} = {literal(part.partition)}, load_id = {literal(part.load_id)})"

    def _typed(self, parts: Iterable[TablePart]) -> str:
        return ", ".join(
            f"CAST({literal(part.partition)} AS {self.partitioning.sql_type})"
            for part in parts
        )


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. Raise if `name` already exists and was not created by this library."""
    if spark.catalog.tableExists(
        name
    ) and _MANAGED_PROPERTY not in _get_table_properties(spark, name):
        raise ValueError(f"{name} was not created by this library")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_MANAGED_PROPERTY}' = 'true') AS {query}"
    )


def group_parts_by_partition(parts: Iterable[TablePart]) -> list[list[TablePart]]:
    """Return one list of parts per partition."""
    return list(_group_parts(parts, lambda part: part.partition).values())


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _group_parts(
    parts: Iterable[TablePart], key: Callable[[TablePart], object]
) -> dict:
    groups = defaultdict(list)
    for part in parts:
        groups[key(part)].append(part)
    return groups


def _group_parts_by_partition_and_job(
    parts: Iterable[TablePart],
) -> dict[tuple[str, str], list[TablePart]]:
    """Group parts by partition and job, oldest first, with each compacted part before the parts it covers."""
    sorted_parts = sorted(
        (part for part in parts if part.batches),
        key=lambda p: (p.batches.first, -p.batches.last),
    )
    return _group_parts(sorted_parts, lambda part: (part.partition, part.batches.job))


def _find_superseded_parts(parts: Iterable[TablePart]) -> set[TablePart]:
    """Return the parts whose batch range is covered by another part."""
    superseded = set()
    for group in _group_parts_by_partition_and_job(parts).values():
        running_max = accumulate((part.batches.last for part in group), max, initial=-1)
        superseded.update(
            part
            for part, previous_max in zip(group, running_max)
            if part.batches.last <= previous_max
        )
    return superseded


def _select_parts_to_compact(
    parts: Sequence[TablePart], sizes: Mapping[TablePart, int], max_loads: int
) -> list[TablePart]:
    """Select enough leading parts to meet `max_loads`, then more while each is at most `_TIER_RATIO` times their size."""
    count = len(parts) - max_loads + 1
    while count < len(parts) and sizes[parts[count]] <= _TIER_RATIO * sum(
        map(sizes.get, parts[:count])
    ):
        count += 1
    return list(parts[:count])
