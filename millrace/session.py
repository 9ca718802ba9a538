"""Spark session setup and checkpointing utilities."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, *, metastore: bool = False) -> SparkSession:
    """Get or create a Spark session; master and resources come from `spark-submit`.

    `metastore` enables the Hive metastore, which managed tables need to persist across processes.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
