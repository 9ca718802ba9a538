"""Per-run storage for a plan's outputs, tables and checkpoints."""

import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import literal
from millrace.operators.frames import MIN_TASKS_PER_CORE
from millrace.schemas import REJECTED_EVENT_SCHEMA
from millrace.session import get_checkpoint_dir
from millrace.sources.streams import FolderSource
from millrace.storage import files
from millrace.storage.folders import ParquetFolder
from millrace.streaming.job import Job, RunOptions

_log = logging.getLogger(__name__)

# Load ID for plans that write all their data in a single full load.
FULL_LOAD_ID = "whole"


class Workspace:
    """A new folder under `spark.checkpoint.dir`, with a database of the same name for managed tables."""

    def __init__(self, spark: SparkSession, plan_name: str):
        self.spark = spark
        self.name = f"{plan_name}_{uuid.uuid4().hex[:12]}"
        self.folder = f"{get_checkpoint_dir(spark)}/millrace/{self.name}"
        _log.info("%s writes to %s", plan_name, self.folder)

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self.folder}/{name}"

    def table_name(self, name: str) -> str:
        """Return the qualified name of a managed table, creating the workspace database if needed."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {literal(self.path('tables'))}"
        )
        return f"{self.name}.{name}"

    def parquet(self, name: str, schema: str) -> ParquetFolder:
        """Return an append-only Parquet table with the given DDL schema."""
        return ParquetFolder(self.spark, self.path(name), schema)

    def quarantine(self, name: str = "quarantine") -> ParquetFolder:
        """Return a Parquet table for rejected events."""
        return self.parquet(name, REJECTED_EVENT_SCHEMA)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, metrics: Any) -> None:
        """Log run metrics and save them as `<name>.json`."""
        _log.info("%s: %s", name, metrics)
        files.save_json(self.spark, self.path(f"{name}.json"), metrics)

    def catch_up(
        self, job: Job, *sources: FolderSource, checkpoint: str = "checkpoint"
    ) -> None:
        """Run a job over all currently available source data, resuming from its checkpoint if one exists.

        The input size is known, so parallelism is sized to use all cores without over-partitioning.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_splits = sum(
            source.folder.read().rdd.getNumPartitions() for source in sources
        )
        options = RunOptions(
            self.path(checkpoint),
            catch_up=True,
            rebalance=num_splits < MIN_TASKS_PER_CORE * num_cores,
            shuffle_partitions=min(
                max(num_cores, 4 * num_splits),
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        job.run(*sources, options=options)
