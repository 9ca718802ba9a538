"""A persisted daily rollup of hardware metrics, updated incrementally with new and late-arriving samples."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import utc_date
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.metrics import SERIES_KEY, filter_numeric_rows
from millrace.storage.keyed_tables import KeyedTable
from millrace.storage.tables import Partitioning, Table, partition_by_day

_SERIES_SCHEMA = "remote_addr STRING, context_id STRING, metric_id STRING"
_SAMPLE_SCHEMA = f"{_SERIES_SCHEMA}, time_ms BIGINT, metric_value DOUBLE, last_load INT"
_DAILY_STATS_SCHEMA = (
    f"{_SERIES_SCHEMA}, sample_day DATE, sample_count BIGINT, min_value DOUBLE, max_value DOUBLE, "
    "mean_value DOUBLE, last_load INT"
)


class DailyRollup:
    """Statistics per series and UTC day, stored in the table `name`.

    A later load can duplicate or correct a sample, which cannot be handled from the aggregates alone.
    Deduplicated samples are therefore kept in `<name>_samples` and used to recompute the days a load affects.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.days = Table(
            spark, name, _DAILY_STATS_SCHEMA, Partitioning("day", "DATE", "sample_day")
        )
        self.samples = KeyedTable(
            spark,
            f"{name}_samples",
            _SAMPLE_SCHEMA,
            partition_by_day("time_ms"),
            _deduplicate_samples,
        )

    def create(self) -> None:
        """Create both tables if they do not exist."""
        self.days.create()
        self.samples.create()

    def refresh(self, samples_df: DataFrame, load_number: int) -> None:
        """Ingest one load of flattened samples and recompute the affected days. Replaying a load is idempotent."""
        load_id = f"load-{load_number}"
        numeric_df = with_columns(
            filter_numeric_rows(samples_df), last_load=str(load_number)
        )
        self.samples.append(_deduplicate_samples(numeric_df), load_id)
        affected_partitions = {part.partition for part in self.samples.parts(load_id)}
        stats_df = aggregate(
            self.samples.read(self.samples.parts_in(affected_partitions)),
            [*SERIES_KEY, f"{utc_date('time_ms')} AS sample_day"],
            sample_count="count(*)",
            min_value="min(metric_value)",
            max_value="max(metric_value)",
            mean_value="avg(metric_value)",
            last_load="max(last_load)",
        )
        self.days.rewrite(
            self.days.parts_in(affected_partitions), lambda existing_df: stats_df
        )
        self.samples.settle()

    def read(self) -> DataFrame:
        """Return the rollup. `last_load` is the latest load that contributed a sample to the row."""
        return self.days.read()


def _deduplicate_samples(rows: DataFrame) -> DataFrame:
    return aggregate(
        rows,
        [*SERIES_KEY, "time_ms"],
        metric_value="max(metric_value)",
        last_load="max(last_load)",
    )
