"""JSON documents for a search index: validation, field mappings and bulk requests."""

import json
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from millrace.functions.json_text import is_object_start
from millrace.functions.numbers import (
    DIGITS_PATTERN,
    JSON_NUMBER_PATTERN,
    SIGNED_DIGITS_PATTERN,
    finite_or_null,
    try_parse_number,
)
from millrace.functions.text import literal, replace_line_breaks
from millrace.functions.times import is_in_calendar_range, parse_iso_date_ms
from millrace.operators.decoding import (
    REJECTION_COLUMNS,
    filter_accepted,
    parse_sole_value,
    parse_failure_reason_sql,
)
from millrace.operators.frames import with_columns
from millrace.operators.records import (
    FieldConversion,
    JsonValueExprs,
    as_boolean,
    as_number,
    as_text,
    convert_keys,
)
from millrace.schemas import POSITION_KEY


def _as_date(value: JsonValueExprs) -> str:
    """Build SQL to parse epoch milliseconds (integer or digit string) or an ISO date with optional time and zone."""
    millis_sql = f"""CASE {value.kind}
                 WHEN 'BIGINT' THEN try_cast({value.variant} AS BIGINT)
                 WHEN 'STRING'
                 THEN coalesce({try_parse_number(value.string, DIGITS_PATTERN, "BIGINT")}, {parse_iso_date_ms(value.string)})
             END"""
    return f"CASE WHEN {is_in_calendar_range(millis_sql)} THEN timestamp_millis({millis_sql}) END"


def _as_float(value: JsonValueExprs) -> str:
    return finite_or_null(as_number(JSON_NUMBER_PATTERN, "FLOAT")(value))


def _as_double(value: JsonValueExprs) -> str:
    return finite_or_null(as_number(JSON_NUMBER_PATTERN, "DOUBLE")(value))


# Supported mapping field types, with their SQL types and converters.
_FIELD_TYPES = {
    "keyword": ("STRING", as_text),
    "date": ("TIMESTAMP", _as_date),
    "float": ("FLOAT", _as_float),
    "double": ("DOUBLE", _as_double),
    "long": ("BIGINT", as_number(SIGNED_DIGITS_PATTERN, "BIGINT")),
    "boolean": ("BOOLEAN", as_boolean),
}


@dataclass(frozen=True)
class IndexMapping:
    """The searchable top-level fields of an index and their types."""

    index_name: str
    type_name: str
    definition: dict

    def __post_init__(self):
        unsupported = set(self.field_types.values()) - set(_FIELD_TYPES)
        if unsupported:
            raise ValueError(
                f"Unsupported field types in the mapping: {', '.join(sorted(unsupported))}"
            )

    @classmethod
    def load(
        cls,
        index_name: str = "stream",
        type_name: str = "event",
        mappings_dir: str | None = None,
    ):
        """Read the template `<index>.<type>.json` from `mappings_dir`, or from the bundled mappings.

        The bundled mapping indexes `id` as a keyword, `t` as a date and `v` as a float.
        """
        template_dir = (
            Path(mappings_dir)
            if mappings_dir
            else resources.files(__package__) / "mappings"
        )
        template_path = template_dir / f"{index_name}.{type_name}.json"
        if not template_path.is_file():
            raise LookupError(
                f"No mapping for index {index_name!r} and type {type_name!r}"
            )
        mapping_json = Template(
            template_path.read_text(encoding="utf-8")
        ).safe_substitute(type_name=type_name)
        return cls(index_name, type_name, json.loads(mapping_json))

    @property
    def field_types(self) -> dict[str, str]:
        """The mapping type of each searchable field."""
        properties = self.definition[self.type_name]["properties"]
        return {key: field["type"].lower() for key, field in properties.items()}

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL type of each searchable field."""
        return {
            key: _FIELD_TYPES[field_type][0]
            for key, field_type in self.field_types.items()
        }


@dataclass(frozen=True)
class BulkLimits:
    """Document and byte limits per bulk request. An oversized document is sent in its own request."""

    documents: int = 20_000
    bytes: int = 50 * 1024 * 1024

    def capacity(self, byte_count: str) -> str:
        """Build SQL for the batch size at a given document size: the document limit, divided by 16 until it fits."""
        when_clauses, capacity = [], self.documents
        while capacity >= 1:
            when_clauses.append(
                f"WHEN {byte_count} <= {self.bytes // capacity} THEN {capacity}"
            )
            capacity //= 16
        return f"CASE {' '.join(when_clauses)} ELSE 1 END"


def validate_documents(
    events: DataFrame, mapping: IndexMapping | None = None
) -> DataFrame:
    """Return each event's raw text (`source`), with a rejection `reason` unless it is exactly one JSON object.

    If `mapping` is given, also adds its searchable columns, and `unfit` for values that fail type conversion.
    """
    parsed = with_columns(
        parse_sole_value(events, condition=is_object_start("text")),
        reason=f"""CASE WHEN payload IS NULL THEN 'null_payload'
                        WHEN root IS NULL THEN {parse_failure_reason_sql("not_one_object")} END""",
    )
    columns = [*POSITION_KEY, "ingest_ts", "text AS source", *REJECTION_COLUMNS]
    if mapping is None:
        return parsed.selectExpr(*columns)
    conversions = [
        FieldConversion(key, key, _FIELD_TYPES[field_type][1])
        for key, field_type in mapping.field_types.items()
    ]
    return convert_keys(parsed, conversions, keep=columns)


def index_documents(events: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Return the accepted documents with their searchable columns."""
    return filter_accepted(validate_documents(events, mapping))


def with_bulk_lines(
    documents: DataFrame, index_name: str, type_name: str, *, position_ids: bool = False
) -> DataFrame:
    """Add each document's `action_line` and `body_line`, and their `byte_count` including both newlines.

    Documents have no id by default, so retrying a request creates duplicates. `position_ids` derives each id
    from the event's position, where available, which makes retries idempotent.
    """
    metadata_sql = f"'_index', {literal(index_name)}, '_type', {literal(type_name)}"
    if position_ids:
        metadata_sql += ", '_id', concat(string(segment_id), '-', string(event_offset))"
    lines = with_columns(
        documents,
        action_line=f"to_json(named_struct('index', named_struct({metadata_sql})))",
        body_line=replace_line_breaks("source"),
    )
    return with_columns(
        lines,
        byte_count="bigint(octet_length(action_line)) + octet_length(body_line) + 2",
    )


def assign_bulks(lines: DataFrame, limits: BulkLimits) -> DataFrame:
    """Add `bulk`, which batches each partition's rows within `limits`, and a `request_id` unique across the job.

    Rows with the same `capacity` are batched by row number, which avoids a shuffle and a running total. The ids
    depend on row order, so use the result in a single action or checkpoint it.
    """
    numbered = with_columns(
        lines,
        capacity=limits.capacity("byte_count"),
        row_id="monotonically_increasing_id()",
    )
    # Spark stores the partition id in the upper 31 bits of that id, and the row number in the lower 33.
    partition_id = f"row_id div {2**33}"
    row_number = f"row_id % {2**33}"
    batched = with_columns(
        numbered,
        bulk=f"concat_ws('-', string(capacity), string({row_number} div capacity))",
    )
    return with_columns(
        batched, request_id=f"concat_ws('-', string({partition_id}), bulk)"
    ).drop("capacity", "row_id")
