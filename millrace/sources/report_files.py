"""Read directories of single- or multi-line JSON files, each holding one hardware report or an array of them."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json_text import split_array_items
from millrace.functions.text import is_utf8
from millrace.operators.frames import with_columns
from millrace.operators.reports import (
    DEFAULT_VENDOR,
    explode_samples,
    parse_reports,
    summarise_reports,
)
from millrace.session import reliable_checkpoint
from millrace.storage.folders import Sink

_ORIGIN_SCHEMA = "path STRING, report_index INT"

FILE_SAMPLE_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, sample_index INT, report_id STRING, report_name STRING, remote_addr STRING, "
    "time_ms BIGINT, metric_id STRING, metric_value DOUBLE, non_numeric_value STRING, context_id STRING, "
    "context_label STRING"
)

# `payload` holds the malformed array element, or the whole file if it is not an array.
UNREADABLE_FILE_SCHEMA = f"{_ORIGIN_SCHEMA}, payload BINARY"


def read_report_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per report, parsed with the declared report schema, and one per unreadable file.

    Arrays are split into elements before parsing, so a malformed report does not affect the rest of its file.
    Each element then goes through the same strict parser as streamed reports. Spark's multi-line JSON reader
    would silently ignore anything after a file's first value.
    """
    files_df = spark.read.format("binaryFile").load(input_dir, recursiveFileLookup=True)
    items_expr = rf"transform({split_array_items('text')}, item -> binary(btrim(item, ' \t\r\n')))"
    payloads_expr = (
        f"coalesce(if({is_utf8('content')}, {items_expr}, NULL), array(content))"
    )
    reports_df = with_columns(files_df, text="string(content)").selectExpr(
        "path", f"posexplode({payloads_expr}) AS (report_index, payload)"
    )
    return with_columns(
        parse_reports(reports_df), payload="CASE WHEN NOT readable THEN payload END"
    )


def load_report_files(
    spark: SparkSession,
    input_dir: str,
    sample_sink: Sink,
    dead_letter_sink: Sink,
    load_id: str,
    vendor: str = DEFAULT_VENDOR,
) -> DataFrame:
    """Write flattened samples and unreadable records to their sinks, and return a summary of the loaded reports."""
    exploded_df = reliable_checkpoint(
        explode_samples(read_report_files(spark, input_dir), vendor).drop("sample")
    )
    for sink, condition in (
        (sample_sink, "is_sample"),
        (dead_letter_sink, "NOT readable"),
    ):
        sink.create()
        sink.append(exploded_df.filter(condition), load_id)
    return summarise_reports(exploded_df.filter("readable"), ["path", "report_index"])
