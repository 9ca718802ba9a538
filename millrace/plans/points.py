"""Plans that parse the point stream into points and write them to sinks and storage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.charts import (
    load_bundled_panels,
    downsample,
    compute_panel_data,
)
from millrace.functions.times import epoch_ms
from millrace.operators import decoding
from millrace.operators.points import (
    FIELD_COUNT_SQL,
    FIELD_KEY,
    to_deliverable_points,
    explode_fields,
    merge_writes,
    group_fields_into_points,
    explode_point_entries,
    extract_point_times,
    to_points,
    parse_well_formed_events,
    with_line_protocol,
)
from millrace.plans.dataset import POINT_MEASUREMENT, POINT_STREAM, Dataset
from millrace.plans.workspace import FULL_LOAD_ID, Workspace
from millrace.schemas import AUDITED_EVENT_SCHEMA, POSITION_KEY, POSITION_SCHEMA
from millrace.sinks.points import LineFileSink
from millrace.sources.streams import FolderSource
from millrace.storage.backups import PointBackups
from millrace.storage.point_store import DEFAULT_RETENTION, PointStore
from millrace.streaming.ingest import PointsJob

_DELIVERED_SCHEMA = (
    f"{POSITION_SCHEMA}, series STRING, time_ms BIGINT, "
    "num_fields MAP<STRING, DOUBLE>, bool_fields MAP<STRING, BOOLEAN>"
)


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event as text, replacing invalid UTF-8 with U+FFFD."""
    return decoding.decode_text(Dataset(spark, data_dir).table(POINT_STREAM))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of events that begin with a strict JSON value; other events produce no point."""
    return parse_well_formed_events(
        Dataset(spark, data_dir).events(POINT_STREAM)
    ).selectExpr(*POSITION_KEY, "text AS event_text")


def point_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's timestamp, and whether it came from the payload (`timed`) or the ingestion time."""
    return extract_point_times(Dataset(spark, data_dir).events(POINT_STREAM)).drop(
        "ingest_ts"
    )


def point_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per point tag. Tags are the event's top-level strings."""
    return _read_all_points(spark, data_dir).selectExpr(
        *POSITION_KEY, "inline(map_entries(tags)) AS (tag_key, tag_value)"
    )


def point_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per point field. Fields are the event's top-level booleans and numbers, excluding timestamps."""
    return explode_fields(_read_all_points(spark, data_dir)).select(
        *POSITION_KEY, "field_key", "num_value", "bool_value"
    )


def json_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each well-formed event to a point, and explode its tags and fields into rows."""
    return explode_point_entries(_read_all_points(spark, data_dir))


def ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the points job from the start of the stream, and return one row per delivered field."""
    delivered_df = _deliver_points(
        Workspace(spark, "ingest_points"), Dataset(spark, data_dir).feed(POINT_STREAM)
    )
    return explode_fields(delivered_df).select(
        *POSITION_KEY, *FIELD_KEY, "num_value", "bool_value"
    )


def backfill_points(
    spark: SparkSession,
    data_dir: str,
    start_cut: str = "backfill_start",
    end_cut: str = "backfill_end",
) -> DataFrame:
    """Run the points job once between two saved stream cuts, and return the delivered points."""
    source = Dataset(spark, data_dir).feed_between(POINT_STREAM, start_cut, end_cut)
    delivered_df = _deliver_points(Workspace(spark, "backfill_points"), source)
    return delivered_df.selectExpr(
        *POSITION_KEY, "series", "time_ms", f"{FIELD_COUNT_SQL} AS field_count"
    )


def sink_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the points job with a gzipped line-protocol file sink, and read the lines back."""
    workspace = Workspace(spark, "sink_points")
    line_sink = LineFileSink(spark, workspace.path("lines"))
    job = PointsJob(POINT_MEASUREMENT, [line_sink], workspace.quarantine())
    workspace.catch_up(job, Dataset(spark, data_dir).feed(POINT_STREAM))
    return line_sink.read()


def tap_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the points job with auditing enabled, and return the audit table containing every event's text."""
    workspace = Workspace(spark, "tap_raw")
    audit = workspace.parquet("audit", AUDITED_EVENT_SCHEMA)
    job = PointsJob(
        POINT_MEASUREMENT,
        [LineFileSink(spark, workspace.path("lines"))],
        workspace.quarantine(),
        tap=audit,
    )
    workspace.catch_up(job, Dataset(spark, data_dir).feed(POINT_STREAM))
    return audit.read()


def export_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all points as gzipped line-protocol files, and return a manifest mapping events to lines."""
    workspace = Workspace(spark, "export_point_lines")
    lines_df = with_line_protocol(Dataset(spark, data_dir).points())
    manifest_df = workspace.save(
        "manifest",
        lines_df.select(*POSITION_KEY, "series", "time_ms", "field_keys", "line_text"),
    )
    LineFileSink(spark, workspace.path("lines")).append(manifest_df, FULL_LOAD_ID)
    return manifest_df


def merge_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all writes as a point store would, save one record per point, and return one row per field."""
    merged_df = group_fields_into_points(
        merge_writes(explode_fields(Dataset(spark, data_dir).points()))
    )
    stored_df = Workspace(spark, "merge_points").save("points", merged_df)
    return stored_df.selectExpr("series", "time_ms", "inline(fields)")


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 4, 2, 6),
    duration: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Populate a point store, expire points older than `now - duration`, and return the remaining rows."""
    store = _populate_store(Workspace(spark, "apply_retention"), data_dir)
    store.apply_retention(now, duration)
    return store.read().select(*FIELD_KEY, "num_value", "bool_value")


def backup_restore_points(
    spark: SparkSession,
    data_dir: str,
    first_night: datetime = datetime(2025, 3, 31),
    nights: int = 4,
    keep: timedelta = timedelta(days=2),
) -> DataFrame:
    """Run nightly loads and backups of a store with two-day retention, prune old backups, and restore the rest."""
    workspace = Workspace(spark, "backup_restore_points")
    store = PointStore(spark, workspace.table_name("points"))
    backups = PointBackups(spark, workspace.table_name("backups"))
    store.create()
    events_df = Dataset(spark, data_dir).events(POINT_STREAM)
    loaded_sql = "false"
    for night in range(nights):
        now = first_night + timedelta(days=night)
        arrived_sql = f"ingest_ts < timestamp_millis({epoch_ms(now)})"
        store.append(
            to_deliverable_points(
                events_df.filter(f"{arrived_sql} AND NOT {loaded_sql}"),
                POINT_MEASUREMENT,
            ),
            f"day{night}",
        )
        store.apply_retention(now)
        backups.take(store, now)
        backups.prune(now, keep)
        loaded_sql = arrived_sql
    restored_store = backups.restore(workspace.table_name("restored"))
    return restored_store.read().select(
        *FIELD_KEY, "num_value", "bool_value", "backup_name"
    )


def downsample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly statistics per site and field, to preserve history beyond the points' retention period."""
    return Workspace(spark, "downsample_points").save(
        "hourly", downsample(Dataset(spark, data_dir).points())
    )


def bundled_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a point store, and query it for the data of every panel in the bundled dashboards."""
    return compute_panel_data(
        _populate_store(Workspace(spark, "bundled_dashboards"), data_dir).read(),
        load_bundled_panels(),
    )


def _populate_store(workspace: Workspace, data_dir: str) -> PointStore:
    store = PointStore(workspace.spark, workspace.table_name("points"))
    store.create()
    store.append(Dataset(workspace.spark, data_dir).points(), FULL_LOAD_ID)
    return store


def _read_all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(Dataset(spark, data_dir).events(POINT_STREAM), POINT_MEASUREMENT)


def _deliver_points(workspace: Workspace, source: FolderSource) -> DataFrame:
    """Run the points job and return its points from an extra table sink, as line protocol omits event positions."""
    delivered_table = workspace.parquet("delivered", _DELIVERED_SCHEMA)
    sinks = [LineFileSink(workspace.spark, workspace.path("lines")), delivered_table]
    workspace.catch_up(
        PointsJob(POINT_MEASUREMENT, sinks, workspace.quarantine()), source
    )
    return delivered_table.read()
