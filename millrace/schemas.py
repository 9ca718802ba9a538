"""DDL schemas for the data that jobs read and write."""

# Uniquely identifies an event by its position in the stream.
POSITION_KEY = ("segment_id", "event_offset")

# Sort columns that order writes to the same key from earliest to latest.
WRITE_ORDER = ("ingest_ts", *POSITION_KEY)

POSITION_SCHEMA = "segment_id BIGINT, event_offset BIGINT"

EVENT_SCHEMA = f"{POSITION_SCHEMA}, ingest_ts TIMESTAMP, payload BINARY"

REJECTED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, reason STRING"

# `sample_index` is null when the entire report could not be parsed.
REJECTED_SAMPLE_SCHEMA = f"{REJECTED_EVENT_SCHEMA}, sample_index INT"

AUDITED_EVENT_SCHEMA = f"{POSITION_SCHEMA}, ingest_ts TIMESTAMP, event_text STRING, repaired BOOLEAN, byte_count BIGINT"

SAVED_CUT_SCHEMA = (
    "stream_name STRING, cut_name STRING, segment_id BIGINT, cut_offset BIGINT"
)

POINT_SCHEMA = (
    f"{POSITION_SCHEMA}, ingest_ts TIMESTAMP, measurement STRING, time_ms BIGINT, "
    "tags MAP<STRING, STRING>, num_fields MAP<STRING, DOUBLE>, bool_fields MAP<STRING, BOOLEAN>"
)

DELIVERED_POINT_SCHEMA = f"{POINT_SCHEMA}, series STRING"

ARCHIVED_POINT_SCHEMA = f"{POINT_SCHEMA}, run_number INT"

READING_ROW_SCHEMA = "time TIMESTAMP, tagname STRING, devicename STRING, deviceid STRING, value DOUBLE, success BOOLEAN"

POSITIONED_READING_ROW_SCHEMA = f"{POSITION_SCHEMA}, {READING_ROW_SCHEMA}"

DEVICE_READING_SCHEMA = (
    "tag_name STRING, device_name STRING, device_id STRING, register_id STRING, reading BIGINT, "
    "success BOOLEAN, time_ms BIGINT, datatype STRING, description STRING"
)

FLAT_METRIC_SCHEMA = (
    "report_id STRING, report_name STRING, remote_addr STRING, time_ms BIGINT, metric_id STRING, "
    "metric_value DOUBLE, non_numeric_value STRING, context_id STRING, context_label STRING, "
    "rack_label STRING, oem STRUCT<vendor: STRUCT<context_id: STRING, context_label: STRING>>"
)

METRIC_VALUE_TYPE = "DECIMAL(38, 9)"

METRIC_ROW_SCHEMA = (
    f"time TIMESTAMP, remote_addr STRING, value {METRIC_VALUE_TYPE}, metric_id STRING, "
    "rack_label STRING, context_id STRING, id STRING"
)

HOST_RACK_SCHEMA = "remote_addr STRING, rack_label STRING, valid_from TIMESTAMP"

FAN_INSPECTION_SCHEMA = "inspection_id BIGINT, remote_addr STRING, context_id STRING, inspected_ts TIMESTAMP, worn BOOLEAN"
