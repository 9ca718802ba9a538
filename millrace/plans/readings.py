"""Plans for device readings: the raw stream and the typed archive."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.devices import (
    compute_daily_counter_increase,
    resolve_machine_identities,
    find_stuck_runs,
)
from millrace.operators import records
from millrace.operators.frames import union_all
from millrace.operators.readings import (
    READING,
    ROW_COLUMNS,
    check_reading_rows,
    reading_rows,
)
from millrace.plans.dataset import DEVICE_READINGS, READING_STREAM, Dataset
from millrace.plans.workspace import Workspace
from millrace.schemas import (
    POSITION_KEY,
    POSITIONED_READING_ROW_SCHEMA,
    READING_ROW_SCHEMA,
)
from millrace.session import is_local_mode
from millrace.sinks.jdbc import Database, JdbcTable
from millrace.sources.cuts import CutRange
from millrace.storage.folders import ParquetFolder
from millrace.storage.quarantine import QuarantineTable, repair_common_faults
from millrace.storage.reading_store import ReadingStore
from millrace.streaming.ingest import ReadingsJob

# Spark config key for the JDBC URL of a database in which plans may create tables.
JDBC_URL_CONFIG_KEY = "spark.millrace.jdbc.url"


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event into a typed nine-field reading, applying defaults and conversions, or flag it as invalid."""
    return records.decode_records(
        Dataset(spark, data_dir).events(READING_STREAM), READING
    )


def readings_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid reading to a six-column row plus its event's stream position."""
    return reading_rows(Dataset(spark, data_dir).events(READING_STREAM))


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the readings job in lenient mode from the start of the stream, and return its output table.

    Writes to the JDBC database configured on the session. If none is set, falls back to a Parquet table,
    which every executor can access.
    """
    workspace = Workspace(spark, "ingest_readings")
    url = spark.conf.get(JDBC_URL_CONFIG_KEY, None)
    table = (
        _build_jdbc_table(workspace, url)
        if url
        else workspace.parquet("readings", READING_ROW_SCHEMA)
    )
    return _ingest(workspace, data_dir, table)


def sink_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the readings job with a SQL database sink, and read the table back over JDBC.

    In local mode, defaults to an embedded database in the workspace. That database is visible only to the
    session's own process, so a JDBC URL must be configured on a cluster.
    """
    workspace = Workspace(spark, "sink_jdbc")
    url = spark.conf.get(JDBC_URL_CONFIG_KEY, None) or _embedded_database_url(workspace)
    return _ingest(workspace, data_dir, _build_jdbc_table(workspace, url))


def upsert_readings(
    spark: SparkSession, data_dir: str, launch_cut: str = "launch"
) -> DataFrame:
    """Load readings from a saved stream cut onwards, then upsert a full backfill, keeping one row per reading."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "upsert_readings")
    events_df = dataset.events(READING_STREAM)
    store = ReadingStore(
        spark, workspace.table_name("readings"), workspace.quarantine(), max_loads=1
    )
    store.create()
    store.append(
        CutRange(start=dataset.cut(READING_STREAM, launch_cut)).select(events_df),
        "recent",
    )
    store.append(events_df, "backfill")
    return store.read().drop("segment_id", "event_offset")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, replay rejected ones after repairing common faults, and return each event's outcome."""
    workspace = Workspace(spark, "replay_quarantine")
    table = workspace.parquet("readings", POSITIONED_READING_ROW_SCHEMA)
    quarantine = QuarantineTable(spark, workspace.table_name("quarantine"))
    workspace.catch_up(
        ReadingsJob(table, quarantine), Dataset(spark, data_dir).feed(READING_STREAM)
    )
    quarantine.replay(repair_common_faults, check_reading_rows, table)
    outcome_sql = "if(_metadata.file_path RLIKE '/load_id=job-[^/]*/[^/]*$', 'stored', 'recovered') AS outcome"
    stored_df = table.read().selectExpr(*POSITION_KEY, outcome_sql, *ROW_COLUMNS)
    return union_all(
        [
            stored_df,
            quarantine.read().selectExpr(*POSITION_KEY, "'quarantined' AS outcome"),
        ]
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed archive as JSON events that the readings job can consume, and read them back."""
    path = Workspace(spark, "export_json").path("events")
    records.encode_records(
        Dataset(spark, data_dir).table(DEVICE_READINGS), READING
    ).write.text(path)
    return spark.read.text(path, lineSep="\n").toDF("event_json")


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily increase and rate of each cumulative counter, accounting for resets."""
    return compute_daily_counter_increase(
        Dataset(spark, data_dir).table(DEVICE_READINGS)
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive readings in which a tag's value did not change."""
    return find_stuck_runs(Dataset(spark, data_dir).table(DEVICE_READINGS))


def resolve_device_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device ID to its physical machine, across any number of renames and re-registrations."""
    return resolve_machine_identities(Dataset(spark, data_dir).table(DEVICE_READINGS))


def _embedded_database_url(workspace: Workspace) -> str:
    workspace_uri = urlparse(workspace.folder)
    if not is_local_mode(workspace.spark) or workspace_uri.scheme not in ("", "file"):
        raise ValueError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    workspace.spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{workspace_uri.path}/database.log"
    )
    return f"jdbc:derby:{workspace_uri.path}/database;create=true"


def _build_jdbc_table(workspace: Workspace, url: str) -> JdbcTable:
    return JdbcTable(workspace.spark, Database(url), workspace.name, READING_ROW_SCHEMA)


def _ingest(
    workspace: Workspace, data_dir: str, table: JdbcTable | ParquetFolder
) -> DataFrame:
    workspace.catch_up(
        ReadingsJob(table, workspace.quarantine()),
        Dataset(workspace.spark, data_dir).feed(READING_STREAM),
    )
    return table.read()
