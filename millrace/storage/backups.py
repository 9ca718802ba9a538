"""Point store backups, which preserve data beyond the store's retention period."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from millrace.functions.text import literal
from millrace.functions.times import SECOND_MS, epoch_ms
from millrace.operators.frames import with_columns
from millrace.operators.points import FIELD_SORT_KEY
from millrace.storage.keyed_tables import LatestRecordTable
from millrace.storage.point_store import STORED_VALUE_SCHEMA, PointStore
from millrace.storage.tables import Partitioning, Table, partition_by_day


class PointBackups:
    """Full snapshots of a store, each a partition of the table `name`, named by its UTC time as YYYYMMDDhhmmss.

    The table's database determines the storage location. The catalog registers a partition only after all its
    files are written, so an interrupted backup is never restored.
    """

    def __init__(self, spark: SparkSession, name: str):
        partitioning = Partitioning(
            "backup_name", "STRING", "backup_name", gather=False
        )
        self.table = Table(spark, name, STORED_VALUE_SCHEMA, partitioning)

    def names(self) -> list[str]:
        """Return the names of completed backups, oldest first. Backups of an empty store are not recorded."""
        return [part.partition for part in self.table.parts()]

    def take(self, store: PointStore, now: datetime) -> None:
        """Write a full snapshot of the store, unless a backup already exists for this timestamp."""
        self.table.create()
        if _format_backup_name(now) not in self.names():
            self.table.append(
                with_columns(
                    store.read(), backup_name=literal(_format_backup_name(now))
                ),
                f"at{_format_backup_name(now)}",
            )

    def prune(self, now: datetime, retention: timedelta) -> None:
        """Drop backups taken before `now - retention`."""
        self.table.drop_parts(
            [
                part
                for part in self.table.parts()
                if part.partition < _format_backup_name(now - retention)
            ]
        )

    def restore(self, name: str) -> LatestRecordTable:
        """Merge all backups into the table `name`, taking each value from the latest backup that contains it."""
        schema = f"{STORED_VALUE_SCHEMA}, backup_name STRING"
        target = LatestRecordTable(
            self.table.spark,
            name,
            schema,
            partition_by_day("time_ms"),
            FIELD_SORT_KEY,
            ["backup_name"],
        )
        target.create()
        backups_df = self.table.scan().drop("load_id")
        target.rewrite(
            target.parts(),
            lambda existing_df: target.merge(existing_df.unionByName(backups_df)),
        )
        return target


def _format_backup_name(timestamp: datetime) -> str:
    return f"{datetime.fromtimestamp(epoch_ms(timestamp) // SECOND_MS, timezone.utc):%Y%m%d%H%M%S}"
