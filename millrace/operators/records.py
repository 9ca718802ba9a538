"""Decode JSON events into typed records with a declared schema, and encode records as JSON."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from millrace.functions.json_text import is_object_start
from millrace.functions.numbers import (
    DECIMAL_PATTERN,
    SIGNED_DIGITS_PATTERN,
    try_parse_number,
    truncate_to_integer,
)
from millrace.functions.text import identifier, is_utf8, literal, matches
from millrace.functions.variants import (
    is_missing_or_null,
    is_number,
    variant_type,
    parse_numbers_as_strings,
    extract_fields,
)
from millrace.operators.decoding import (
    OUTLINE_SQL,
    parse_first_value,
    parse_failure_reason_sql,
)
from millrace.operators.frames import compute_once, with_columns
from millrace.schemas import POSITION_KEY


@dataclass(frozen=True)
class JsonValueExprs:
    """SQL expressions for accessing the value of one top-level key in a parsed event."""

    key: str
    variant: str
    kind: str

    @property
    def string(self) -> str:
        """SQL for the value cast to STRING: a string's content, or 'true' or 'false' for a boolean."""
        return f"CAST({self.variant} AS STRING)"

    @property
    def spelling(self) -> str:
        """SQL for a number's original JSON literal. Only non-zero integers have a unique one and skip reparsing."""
        return f"""CASE WHEN {self.kind} = 'BIGINT' AND {self.string} != '0' THEN {self.string}
                        ELSE CAST({extract_fields(parse_numbers_as_strings(OUTLINE_SQL), spelling=self.key)}.spelling AS STRING) END"""


@dataclass(frozen=True)
class FieldConversion:
    """A mapping from a top-level JSON key to a column. `convert` builds SQL that yields null for invalid values."""

    key: str
    column: str
    convert: Callable[[JsonValueExprs], str]
    default: str = "NULL"


def convert_keys(
    parsed_df: DataFrame, conversions: Sequence[FieldConversion], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns, one column per conversion, and `unfit` (true if a non-null value failed to convert)."""
    keys_by_alias = {
        f"key_{index}": key
        for index, key in enumerate(
            sorted({conversion.key for conversion in conversions})
        )
    }
    value_exprs = {
        key: JsonValueExprs(key, f"root.{alias}", f"{alias}_kind")
        for alias, key in keys_by_alias.items()
    }
    conversions_by_alias = {
        f"result_{index}": conversion for index, conversion in enumerate(conversions)
    }
    type_exprs = {
        value.kind: variant_type(value.variant) for value in value_exprs.values()
    }

    df = with_columns(
        with_columns(parsed_df, root=extract_fields("root", **keys_by_alias)),
        **type_exprs,
    )
    df = with_columns(
        df,
        **{
            alias: conversion.convert(value_exprs[conversion.key])
            for alias, conversion in conversions_by_alias.items()
        },
    )
    failure_conditions = [
        f"({alias} IS NULL AND NOT {is_missing_or_null(value_exprs[conversion.key].kind)})"
        for alias, conversion in conversions_by_alias.items()
    ]
    return compute_once(
        df.selectExpr(*keep, *type_exprs, *conversions_by_alias),
        **{
            conversion.column: f"coalesce({alias}, {conversion.default})"
            for alias, conversion in conversions_by_alias.items()
        },
        unfit=" OR ".join(failure_conditions) or "false",
    ).drop(*type_exprs, *conversions_by_alias)


def as_text(value: JsonValueExprs) -> str:
    """Build SQL that keeps strings unchanged and converts numbers and booleans to their original JSON text."""
    return f"""CASE WHEN {value.kind} IN ('STRING', 'BOOLEAN') THEN {value.string}
                    WHEN {is_number(value.kind)} THEN {value.spelling} END"""


def as_number(pattern: str, sql_type: str) -> Callable[[JsonValueExprs], str]:
    """Build a converter for numbers and for strings that match `pattern`. Integer types truncate toward zero.

    A number parsed as a double is already rounded, so other target types are converted from its original literal.
    """

    def convert(value: JsonValueExprs) -> str:
        cast_expr = f"try_cast({value.variant} AS {sql_type})"
        float_casts = {
            "DOUBLE": cast_expr,
            "FLOAT": f"try_cast({value.spelling} AS FLOAT)",
        }
        return f"""CASE WHEN {value.kind} = 'DOUBLE' THEN {float_casts.get(sql_type, truncate_to_integer(value.spelling, sql_type))}
                        WHEN {is_number(value.kind)} THEN {cast_expr}
                        WHEN {value.kind} = 'STRING' THEN {try_parse_number(value.string, pattern, sql_type)} END"""

    return convert


def as_boolean(value: JsonValueExprs) -> str:
    """Build SQL that converts booleans, the strings 'true' and 'false', and integers (only 0 is false) to BOOLEAN."""
    return f"""CASE WHEN {value.kind} = 'BOOLEAN' THEN try_cast({value.variant} AS BOOLEAN)
                    WHEN {value.kind} = 'STRING'
                    THEN CASE {value.string} WHEN 'true' THEN true WHEN 'false' THEN false END
                    WHEN {is_number(value.kind)} AND {matches(value.spelling, SIGNED_DIGITS_PATTERN)}
                    THEN try_cast({value.variant} AS DOUBLE) != 0 END"""


# Maps each supported column type to its converter and the default for a missing or null value.
_RECORD_TYPES = {
    "string": (as_text, "NULL"),
    "int": (as_number(SIGNED_DIGITS_PATTERN, "INT"), "0"),
    "bigint": (as_number(SIGNED_DIGITS_PATTERN, "BIGINT"), "0"),
    "double": (as_number(DECIMAL_PATTERN, "DOUBLE"), "0"),
    "boolean": (as_boolean, "false"),
}


def record_field(column: str, data_type: DataType, json_key: str) -> StructField:
    """Create a schema field whose JSON key differs from its column name."""
    return StructField(column, data_type, metadata={"json_key": json_key})


def validate_records(
    events_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse every event into the columns of `schema`, with a rejection `reason` for invalid records.

    Keys are case-sensitive, and unknown keys are ignored. `keep` lists additional columns to pass through.
    """
    parse_error_expr = f"""CASE WHEN payload IS NULL THEN 'null_payload'
                          WHEN NOT {is_utf8("payload")} THEN 'bad_encoding'
                          WHEN root IS NULL THEN {parse_failure_reason_sql("malformed")}
                          WHEN NOT {is_object_start("text")} THEN 'not_an_object' END"""
    parsed_df = compute_once(parse_first_value(events_df), reason=parse_error_expr)
    conversions = [_build_conversion(field) for field in schema]
    records_df = convert_keys(
        parsed_df,
        conversions,
        keep=[*POSITION_KEY, "ingest_ts", "payload", "reason", *keep],
    )
    return with_columns(
        records_df, reason="coalesce(reason, CASE WHEN unfit THEN 'bad_value' END)"
    ).drop("unfit")


def decode_records(
    events_df: DataFrame, schema: StructType, *, strict: bool = False
) -> DataFrame:
    """Decode events into typed records. Invalid events get `is_good` false and nulls, or fail the job if `strict`."""
    validated_df = validate_records(events_df, schema)
    columns = map(identifier, schema.names)
    return (fail_on_rejects(validated_df) if strict else validated_df).selectExpr(
        *POSITION_KEY,
        "reason IS NULL AS is_good",
        *(
            f"CASE WHEN reason IS NULL THEN {column} END AS {column}"
            for column in columns
        ),
    )


def fail_on_rejects(validated_df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail the job on any row with a rejection `reason`, reporting its position."""
    message_expr = "format_string('Bad event at segment %d, offset %d: %s', segment_id, event_offset, reason)"
    return validated_df.filter(
        f"CASE WHEN reason IS NULL THEN true ELSE raise_error({message_expr}) END"
    )


def encode_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Encode each record as compact JSON in `event_json`, with keys in schema order and explicit nulls."""
    struct_args = ", ".join(
        f"{literal(_get_json_key(field))}, {identifier(field.name)}" for field in schema
    )
    return records_df.selectExpr(
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')) AS event_json"
    )


def _get_json_key(field: StructField) -> str:
    return field.metadata.get("json_key", field.name)


def _build_conversion(field: StructField) -> FieldConversion:
    type_name = field.dataType.simpleString()
    if type_name not in _RECORD_TYPES:
        raise ValueError(
            f"Cannot decode {field.name} as {type_name}; use one of {', '.join(_RECORD_TYPES)}"
        )
    return FieldConversion(_get_json_key(field), field.name, *_RECORD_TYPES[type_name])
