"""Flatten nested hardware reports into samples and convert them to points.

A report has a header and an array of samples. Each sample identifies its component in a vendor block,
`Oem.<vendor>`, where each key has two alternative names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.line_protocol import series_key
from millrace.functions.numbers import DECIMAL_PATTERN, finite_or_null, try_parse_number
from millrace.functions.text import identifier, is_utf8, literal
from millrace.functions.times import parse_iso_instant_ms
from millrace.functions.variants import (
    integer_or_null,
    is_number,
    variant_type,
    string_or_null,
)
from millrace.operators.decoding import parse_sole_value, parse_failure_reason_sql
from millrace.operators.frames import aggregate, compute_once, with_columns
from millrace.schemas import POSITION_KEY

DEFAULT_VENDOR = "Vendor"

# The report schema. Leaf fields are VARIANT so that a type mismatch affects only that column
# instead of invalidating the whole report.
HEADER_SCHEMA = (
    "STRUCT<Id: VARIANT, Name: VARIANT, remote_addr: VARIANT, ReportSequence: VARIANT>"
)
SAMPLES_SCHEMA = """STRUCT<MetricValues: ARRAY<STRUCT<
    MetricId: VARIANT, MetricValue: VARIANT, Timestamp: VARIANT,
    Oem: STRUCT<{vendor}: STRUCT<ContextID: VARIANT, ContextId: VARIANT, Label: VARIANT, DisplayName: VARIANT>>>>>"""

# The vendor block with its fields renamed to avoid ambiguity under Spark's case-insensitive name resolution.
_VENDOR_BLOCK_SCHEMA = (
    "STRUCT<id: VARIANT, other_id: VARIANT, label: VARIANT, other_label: VARIANT>"
)

SAMPLE_COLUMNS = (
    "report_id",
    "report_name",
    "remote_addr",
    "time_ms",
    "metric_id",
    "metric_value",
    "non_numeric_value",
    "context_id",
    "context_label",
)


def parse_reports(events_df: DataFrame) -> DataFrame:
    """Add the parsed `root` and the report header columns to every event.

    An event is `readable` if its payload is exactly one JSON object in valid UTF-8.
    """
    parsed_df = parse_sole_value(events_df, condition=is_utf8("payload")).drop(
        "text", "large"
    )
    return compute_once(
        with_columns(parsed_df, header=f"try_cast(root AS {HEADER_SCHEMA})"),
        readable="header IS NOT NULL",
        report_id=string_or_null("header.Id"),
        report_name=string_or_null("header.Name"),
        remote_addr=string_or_null("header.remote_addr"),
        report_sequence=integer_or_null("header.ReportSequence"),
    ).drop("header")


def explode_samples(reports_df: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Explode each report's sample array into one row per element, keeping one row for a report with none.

    `is_sample` is true only for elements that are objects; `sample` holds the original element.
    """
    samples_expr = f"try_cast(root AS {SAMPLES_SCHEMA.format(vendor=identifier(vendor))}).MetricValues"
    df = with_columns(
        reports_df.selectExpr(
            "* EXCEPT (root)",
            f"posexplode_outer({samples_expr}) AS (sample_index, sample)",
        ),
        block=f"CAST(sample.Oem.{identifier(vendor)} AS {_VENDOR_BLOCK_SCHEMA})",
        value_kind=variant_type("sample.MetricValue"),
        value_text=string_or_null("sample.MetricValue"),
        time_text=string_or_null("sample.Timestamp"),
    )
    df = compute_once(
        df,
        time_ms=parse_iso_instant_ms("time_text"),
        metric_id=string_or_null("sample.MetricId"),
        number=f"""CASE WHEN {is_number("value_kind")} THEN try_cast(sample.MetricValue AS DOUBLE)
                        ELSE {try_parse_number("value_text", DECIMAL_PATTERN, "DOUBLE")} END""",
        context_id=f"coalesce({string_or_null('block.id')}, {string_or_null('block.other_id')})",
    )
    return with_columns(
        df,
        is_sample="sample IS NOT NULL",
        metric_value=finite_or_null("number"),
        non_numeric_value=f"CASE WHEN {finite_or_null('number')} IS NULL THEN value_text END",
        context_label=f"coalesce({string_or_null('block.label')}, {string_or_null('block.other_label')})",
    ).drop("block", "value_kind", "value_text", "time_text", "number")


def flatten_reports(events_df: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Return one row per sample, with its value in `metric_value` if numeric and in `non_numeric_value` otherwise."""
    samples_df = explode_samples(parse_reports(events_df), vendor).filter("is_sample")
    return samples_df.select(*POSITION_KEY, "sample_index", *SAMPLE_COLUMNS)


def validate_samples(events_df: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Return the rows of `flatten_reports` plus one per unreadable report, with a `reason` if they cannot be stored.

    For a sample without a timestamp, `payload` holds only that sample's JSON rather than the whole report.
    """
    reports_df = with_columns(
        parse_reports(events_df), payload="CASE WHEN NOT readable THEN payload END"
    )
    samples_df = explode_samples(reports_df, vendor).filter("is_sample OR NOT readable")
    return samples_df.selectExpr(
        *POSITION_KEY,
        "ingest_ts",
        "sample_index",
        *SAMPLE_COLUMNS,
        f"""CASE WHEN NOT readable THEN {parse_failure_reason_sql("unreadable")}
                 WHEN time_ms IS NULL THEN 'no_time' END AS reason""",
        "coalesce(payload, CASE WHEN time_ms IS NULL THEN binary(to_json(sample)) END) AS payload",
    )


def to_flat_records(samples_df: DataFrame, rack_label: str | None = None) -> DataFrame:
    """Convert samples to the flat collector format, adding a rack label and rebuilding the vendor struct."""
    return samples_df.selectExpr(
        *SAMPLE_COLUMNS,
        f"string({'NULL' if rack_label is None else literal(rack_label)}) AS rack_label",
        "named_struct('vendor', struct(context_id, context_label)) AS oem",
    )


def summarise_reports(samples_df: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Aggregate the output of `explode_samples` to one row per report with its header, sample counts and time span."""
    return aggregate(
        samples_df,
        [*report_key, "remote_addr", "report_id", "report_sequence"],
        sample_count="count_if(is_sample)",
        numeric_count="count(metric_value)",
        first_time_ms="min(time_ms)",
        last_time_ms="max(time_ms)",
    )


def samples_to_points(samples_df: DataFrame, measurement: str) -> DataFrame:
    """Group samples into one point per report, component and timestamp, and return one row per field.

    Numeric samples become fields and text samples become tags. Duplicate metrics keep the last sample. A group
    never spans events, so its size is bounded by one report.
    """
    point_keys = [*POSITION_KEY, "context_id", "time_ms", "remote_addr"]
    valid_df = samples_df.filter(
        "time_ms IS NOT NULL AND remote_addr != '' AND context_id != '' AND metric_id != ''"
    )
    points_df = aggregate(
        valid_df,
        point_keys,
        metrics="sort_array(collect_list(struct(metric_id, sample_index, metric_value, non_numeric_value)))",
    )
    points_df = with_columns(
        points_df,
        metrics="filter(metrics, (m, i) -> m.metric_id IS DISTINCT FROM get(metrics, i + 1).metric_id)",
    )
    tags_expr = """concat(
        array(struct('remote_addr' AS key, remote_addr AS value),
              struct('context_id' AS key, context_id AS value)),
        transform(
            filter(metrics, m -> m.non_numeric_value != '' AND m.metric_id NOT IN ('remote_addr', 'context_id')),
            m -> struct(m.metric_id AS key, m.non_numeric_value AS value)))"""
    fields_df = with_columns(
        points_df, series=series_key(measurement, tags_expr)
    ).selectExpr(
        *point_keys,
        "series",
        "inline(filter(metrics, m -> m.metric_value IS NOT NULL))",
    )
    return fields_df.selectExpr(
        *POSITION_KEY,
        "context_id",
        "time_ms",
        "metric_id AS field_key",
        "metric_value AS num_value",
        "series",
    )
