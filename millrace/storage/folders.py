"""Append-only sinks that write one immutable subdirectory per load."""

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.storage import files


class Sink(Protocol):
    """A destination that a job writes its loads to."""

    def create(self) -> None:
        """Set up the sink for the first load. No-op if it is already set up."""

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write one load. A failed load is retried with the same `load_id`."""


class AtomicFolderSink(ABC):
    """A directory sink that commits each load atomically and at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        files.ensure_directory(self.spark, self.path)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write `df` unless this load has already been committed."""
        files.write_atomically_if_absent(
            self.spark,
            f"{self.path}/load_id={load_id}",
            lambda path: self._write(df, path),
        )

    @abstractmethod
    def _write(self, df: DataFrame, path: str) -> None:
        """Write one load to the new directory `path`."""


class ParquetFolder(AtomicFolderSink):
    """An append-only Parquet table with the DDL schema `columns`, readable as a batch or as a stream."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        super().__init__(spark, path)
        self.columns = columns

    def read(self) -> DataFrame:
        """Return all existing rows as a batch DataFrame."""
        return self.spark.read.schema(self.columns).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, max_batch_bytes: int) -> DataFrame:
        """Stream existing and new rows, with a soft limit of `max_batch_bytes` of input files per micro-batch."""
        reader = self.spark.readStream.schema(self.columns).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # By default Spark skips files modified more than a week before the newest file.
        return reader.option("maxFileAge", "36500d").parquet(
            self.path, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.select(*StructType.fromDDL(self.columns).names).write.parquet(path)
