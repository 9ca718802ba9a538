"""Estimate the input size of Parquet scan tasks from file footers, without reading any rows."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# The driver reads all footers. Above this limit, scanning the files on the executors is faster.
MAX_FOOTERS = 4096


def estimate_task_sizes(
    scan: DataFrame, column: str, max_footers: int = MAX_FOOTERS
) -> list[tuple[int, int]] | None:
    """Return the row count and decoded bytes of the binary `column` for each task of an unfiltered Parquet scan.

    Returns None if there are more than `max_footers` footers to read, or if any is unreadable or lacks size
    statistics, as with files from older writers.
    """
    task_splits, footer_count = [], 0
    for partition in scan._jdf.queryExecution().toRdd().partitions():
        task_splits.append(list(partition.files()))
        footer_count += len(task_splits[-1])
        if footer_count > max_footers:
            return None
    try:
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    partial(_estimate_task_size, scan.sparkSession, column), task_splits
                )
            )
    except (LookupError, Py4JJavaError):
        return None


def _estimate_task_size(
    spark: SparkSession, column: str, splits: list[JavaObject]
) -> tuple[int, int]:
    groups = [group for split in splits for group in _read_row_groups(spark, split)]
    return sum(group.getRowCount() for group in groups), sum(
        _get_decoded_bytes(group, column) for group in groups
    )


def _read_row_groups(spark: SparkSession, split: JavaObject) -> list[JavaObject]:
    """Return metadata for the row groups that Spark reads for one file split."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(split.toPath(), hadoop_conf)
    options_builder = getattr(jvm, "org.apache.parquet.HadoopReadOptions").builder(
        hadoop_conf
    )
    read_options = options_builder.withRange(
        split.start(), split.start() + split.length()
    ).build()
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, read_options
    )
    try:
        return list(reader.getRowGroups().toArray())
    finally:
        reader.close()


def _get_decoded_bytes(row_group: JavaObject, column: str) -> int:
    """Return the decoded size in bytes of `column` in a row group.

    The chunk's uncompressed size can underestimate this, as dictionary encoding stores repeated values only once.
    """
    chunks = {
        chunk.getPath().toDotString(): chunk
        for chunk in row_group.getColumns().toArray()
    }
    statistics = chunks[column].getSizeStatistics()
    # Parquet also reports 0 when the writer omitted the size.
    size = statistics and statistics.getUnencodedByteArrayDataBytes().orElse(0)
    if not size:
        raise LookupError(f"The footer has no size for {column}")
    return size
