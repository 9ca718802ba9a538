"""Plans that report producer data quality issues in the point stream, and their impact."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.cardinality import (
    build_daily_series_sketches,
    find_frequent_tags,
    estimate_series_growth,
    compute_tag_cardinality,
)
from millrace.analytics.payloads import profile_schema, find_type_conflicts
from millrace.analytics.timing import (
    compute_hourly_lag,
    find_out_of_order_points,
    repair_timestamps,
)
from millrace.operators.decoding import filter_rejected
from millrace.operators.nested import explode_nested_values
from millrace.operators.points import validate_points, extract_point_times, to_points
from millrace.plans.dataset import POINT_MEASUREMENT, POINT_STREAM, Dataset
from millrace.plans.workspace import Workspace
from millrace.schemas import POSITION_KEY


def point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the events that the points job rejects, and return each with its rejection reason."""
    rejected_df = filter_rejected(
        validate_points(_read_point_events(spark, data_dir), POINT_MEASUREMENT)
    )
    quarantined_df = Workspace(spark, "point_rejects").save("quarantine", rejected_df)
    return quarantined_df.selectExpr(
        *POSITION_KEY, "ingest_ts", "reason", "hex(payload) AS payload_hex"
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stream's top-level keys and types, and report how the points job handles each."""
    return profile_schema(_read_point_events(spark, data_dir))


def skipped_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the values inside arrays and nested objects, which the points job skips."""
    return explode_nested_values(_read_point_events(spark, data_dir))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes that a typed store would reject because the field was first written with a different type."""
    return find_type_conflicts(Dataset(spark, data_dir).points())


def tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag key's contribution to series cardinality."""
    return compute_tag_cardinality(Dataset(spark, data_dir).points())


def frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag values present on at least one percent of all points, such as a sensor that floods the stream."""
    return find_frequent_tags(Dataset(spark, data_dir).points())


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily series cardinality sketches, and use them to estimate series growth."""
    sketches_df = build_daily_series_sketches(Dataset(spark, data_dir).points())
    return estimate_series_growth(
        Workspace(spark, "approx_series_count").save("sketches", sketches_df)
    ).drop("measurement")


def repair_point_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's timestamp, correcting those sent in the wrong unit or as text."""
    return repair_timestamps(
        to_points(_read_point_events(spark, data_dir), POINT_MEASUREMENT)
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion lag and counts of points with missing or implausible timestamps."""
    return compute_hourly_lag(extract_point_times(_read_point_events(spark, data_dir)))


def out_of_order_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points that are more than one second older than a preceding point in the same segment."""
    return find_out_of_order_points(
        extract_point_times(_read_point_events(spark, data_dir))
    )


def _read_point_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).events(POINT_STREAM)
