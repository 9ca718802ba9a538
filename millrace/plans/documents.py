"""Plans that index, export and search the document stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.search import (
    SearchQuery,
    compute_hourly_histogram,
    get_latest_hits,
)
from millrace.operators import documents
from millrace.operators.decoding import filter_accepted, decode_text, filter_rejected
from millrace.operators.documents import (
    BulkLimits,
    IndexMapping,
    assign_bulks,
    validate_documents,
    with_bulk_lines,
)
from millrace.operators.frames import aggregate, persisted, union_all
from millrace.operators.points import with_counts
from millrace.plans.dataset import DOCUMENT_STREAM, Dataset
from millrace.plans.workspace import FULL_LOAD_ID, Workspace
from millrace.schemas import DELIVERED_POINT_SCHEMA, POSITION_KEY
from millrace.session import reliable_checkpoint
from millrace.sinks.documents import BulkFileSink, TableIndex
from millrace.streaming.ingest import DocumentsJob, FanOutJob, PointsJob

_HIGH_VALUE_SEARCH = SearchQuery(
    t_from=datetime(2025, 3, 28), t_until=datetime(2025, 4, 1), v_min=50
)


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the index mapping to every accepted document: `id` as keyword, `t` as date and `v` as float."""
    indexed_df = documents.index_documents(
        Dataset(spark, data_dir).events(DOCUMENT_STREAM), IndexMapping.load()
    )
    return indexed_df.select(*POSITION_KEY, "id", "t", "v", "unfit", "source")


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the documents job from the start of the stream into a new index, and return the stored bodies."""
    index = _populate_index(Workspace(spark, "ingest_documents"), data_dir)
    return index.read().select(*POSITION_KEY, "index_name", "type_name", "source")


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the documents job, and return the mapped, searchable columns stored in the index."""
    index = _populate_index(Workspace(spark, "sink_documents"), data_dir)
    return index.read().drop("index_name", "type_name")


def export_bulk_requests(
    spark: SparkSession, data_dir: str, limits: BulkLimits = BulkLimits()
) -> DataFrame:
    """Write the documents as bulk requests, one file per request, and return each document's request assignment."""
    workspace = Workspace(spark, "export_bulk_requests")
    mapping = IndexMapping.load()
    with persisted(
        validate_documents(Dataset(spark, data_dir).events(DOCUMENT_STREAM))
    ) as validated_df:
        workspace.quarantine().append(filter_rejected(validated_df), FULL_LOAD_ID)
        batched_df = assign_bulks(
            with_bulk_lines(
                filter_accepted(validated_df), mapping.index_name, mapping.type_name
            ),
            limits,
        )
        requests_df = reliable_checkpoint(
            batched_df.select(
                *POSITION_KEY, "action_line", "body_line", "byte_count", "request_id"
            )
        )
    BulkFileSink(spark, workspace.path("requests")).append(requests_df, FULL_LOAD_ID)
    return requests_df


def fan_out_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one read of the stream to a points table and an index, and report which sinks received each event."""
    workspace = Workspace(spark, "fan_out_documents")
    points_sink = workspace.parquet("points", DELIVERED_POINT_SCHEMA)
    points_quarantine = workspace.quarantine("rejected_points")
    index = TableIndex(spark, workspace.table_name("documents"), IndexMapping.load())
    jobs = [
        PointsJob(DOCUMENT_STREAM, [points_sink], points_quarantine),
        DocumentsJob(index, workspace.quarantine("rejected_documents")),
    ]
    workspace.catch_up(FanOutJob(jobs), Dataset(spark, data_dir).feed(DOCUMENT_STREAM))
    output_dfs = [
        with_counts(points_sink.read()).select(*POSITION_KEY, "time_ms", "field_count"),
        points_quarantine.read().select(*POSITION_KEY),
        index.read().select(*POSITION_KEY, "index_name"),
    ]
    return aggregate(
        union_all(output_dfs),
        POSITION_KEY,
        in_points="count(time_ms) > 0",
        in_index="count(index_name) > 0",
        point_time_ms="max(time_ms)",
        field_count="max(field_count)",
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    search: SearchQuery = _HIGH_VALUE_SEARCH,
    page_size: int = 100,
) -> DataFrame:
    """Return the latest documents that match a search, with their bodies and the total match count."""
    matches_df = reliable_checkpoint(
        index_documents(spark, data_dir).filter(search.condition()).drop("source")
    )
    bodies_df = decode_text(
        Dataset(spark, data_dir).table(DOCUMENT_STREAM)
    ).withColumnRenamed("event_text", "source")
    return get_latest_hits(matches_df, search, page_size, bodies_df)


def document_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly document counts, distinct id counts and value statistics, zero-filling empty hours."""
    return compute_hourly_histogram(index_documents(spark, data_dir))


def _populate_index(workspace: Workspace, data_dir: str) -> TableIndex:
    index = TableIndex(
        workspace.spark, workspace.table_name("documents"), IndexMapping.load()
    )
    workspace.catch_up(
        DocumentsJob(index, workspace.quarantine()),
        Dataset(workspace.spark, data_dir).feed(DOCUMENT_STREAM),
    )
    return index
