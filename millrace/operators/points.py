"""Convert schemaless JSON events to time-series points.

Only top-level keys are used. Strings become tags, numbers and booleans become fields, and a
number under a time key sets the timestamp. Nulls, arrays and objects are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions import line_protocol
from millrace.functions.json_text import quote_numbers
from millrace.functions.numbers import truncate_to_integer
from millrace.functions.text import has_line_break, is_one_of, literal
from millrace.functions.variants import (
    is_number,
    variant_type,
    members,
    parse_numbers_as_strings,
    extract_fields,
)
from millrace.operators.decoding import (
    OUTLINE_SQL,
    REJECTION_COLUMNS,
    filter_accepted,
    parse_first_value,
    parse_failure_reason_sql,
)
from millrace.operators.frames import aggregate, compute_once, with_columns
from millrace.schemas import POSITION_KEY, WRITE_ORDER

# The top-level keys under which producers send epoch milliseconds.
TIME_KEYS = ("timestamp", "t", "Timestamp")

# The unique key of a field value in a point store.
FIELD_KEY = ("series", "time_ms", "field_key")

# The same columns reordered for faster sorting, since all series keys share a common prefix.
FIELD_SORT_KEY = ("time_ms", "series", "field_key")

FIELD_COUNT_SQL = "bigint(size(num_fields) + size(bool_fields))"

_POINT_COLUMNS = (
    *POSITION_KEY,
    "ingest_ts",
    "measurement",
    "time_ms",
    "tags",
    "num_fields",
    "bool_fields",
)

_PARSE_FAILURE_CASES = f"WHEN payload IS NULL THEN 'null_payload' WHEN NOT parsed THEN {parse_failure_reason_sql('malformed')}"

_REJECTION_REASON_SQL = f"""
    CASE {_PARSE_FAILURE_CASES}
         WHEN size(keys) = 0 THEN 'no_fields'
         WHEN array_max(map_values(num_fields)) = double('Infinity')
           OR array_min(map_values(num_fields)) = double('-Infinity') THEN 'infinite_number'
         WHEN array_contains(keys, '') OR map_contains_key(tags, '')
           OR {has_line_break("concat_ws('', map_keys(tags), map_values(tags), keys)")} THEN 'bad_text'
    END"""


def parse_well_formed_events(events_df: DataFrame) -> DataFrame:
    """Return the events whose payload starts with a JSON value, adding its `text` and parsed `root`."""
    return parse_first_value(events_df).filter("root IS NOT NULL")


def extract_point_times(events_df: DataFrame) -> DataFrame:
    """Return each point's `time_ms` and whether it came from the payload (`timed`), without tags or fields."""
    return _with_time(parse_well_formed_events(events_df)).select(
        *POSITION_KEY, "ingest_ts", "time_ms", "timed"
    )


def to_points(events_df: DataFrame, measurement: str) -> DataFrame:
    """Convert each well-formed event to a point, even if it has no tags or fields."""
    points_df = _with_entries(
        _with_time(parse_well_formed_events(events_df)), measurement
    )
    return points_df.select(*_POINT_COLUMNS, "timed")


def validate_events(events_df: DataFrame, measurement: str) -> DataFrame:
    """Return one row per event: its point as in `to_points`, or its payload and the `reason` parsing failed."""
    points_df = with_columns(
        _parse_candidate_points(events_df, measurement),
        reason=f"CASE {_PARSE_FAILURE_CASES} END",
    )
    return points_df.selectExpr(*_POINT_COLUMNS, *REJECTION_COLUMNS)


def validate_points(events_df: DataFrame, measurement: str) -> DataFrame:
    """Return one row per event: its point and `series`, or its payload and the `reason` it cannot be stored.

    Tags with empty values are omitted, as the line protocol cannot express them.
    """
    points_df = with_columns(
        _parse_candidate_points(events_df, measurement),
        tags="if(array_contains(map_values(tags), ''), map_filter(tags, (key, value) -> value != ''), tags)",
        keys="concat(map_keys(num_fields), map_keys(bool_fields))",
    )
    series_expr = line_protocol.series_key(measurement, "map_entries(tags)")
    return compute_once(points_df, reason=_REJECTION_REASON_SQL).selectExpr(
        *_POINT_COLUMNS, f"{series_expr} AS series", *REJECTION_COLUMNS
    )


def to_deliverable_points(events_df: DataFrame, measurement: str) -> DataFrame:
    """Return the points that pass `validate_points`, each with its `series` key."""
    return filter_accepted(validate_points(events_df, measurement))


def explode_point_entries(points_df: DataFrame) -> DataFrame:
    """Explode points into one row per tag or field. A point with neither yields one row of kind 'empty'."""
    entries_df = points_df.selectExpr(
        "*",
        "posexplode_outer(concat(map_keys(tags), map_keys(num_fields), map_keys(bool_fields)))",
    )
    return entries_df.selectExpr(
        *POSITION_KEY,
        "time_ms",
        """CASE WHEN pos IS NULL THEN 'empty'
                WHEN pos < size(tags) THEN 'tag'
                WHEN pos < size(tags) + size(num_fields) THEN 'number'
                ELSE 'boolean' END AS entry_kind""",
        "coalesce(col, '') AS entry_key",
        "get(map_values(tags), pos) AS text_value",
        "get(map_values(num_fields), pos - size(tags)) AS num_value",
        "get(map_values(bool_fields), pos - size(tags) - size(num_fields)) AS bool_value",
    )


def explode_fields(points_df: DataFrame) -> DataFrame:
    """Return one row per field, with the point's other columns, `field_key`, and `num_value` or `bool_value`."""
    fields_df = points_df.selectExpr(
        "*",
        "posexplode(concat(map_keys(num_fields), map_keys(bool_fields))) AS (pos, field_key)",
    )
    return fields_df.selectExpr(
        "* EXCEPT (pos, num_fields, bool_fields)",
        "get(map_values(num_fields), pos) AS num_value",
        "get(map_values(bool_fields), pos - size(num_fields)) AS bool_value",
    )


def with_counts(points_df: DataFrame) -> DataFrame:
    """Add each point's `tag_count` and `field_count`."""
    return with_columns(
        points_df, tag_count="bigint(size(tags))", field_count=FIELD_COUNT_SQL
    )


def with_line_protocol(points_df: DataFrame) -> DataFrame:
    """Add each deliverable point's `line_text`, and its `field_keys` in the order they appear in that line."""
    return with_columns(
        points_df,
        field_keys=line_protocol.format_field_keys("num_fields", "bool_fields"),
        line_text=line_protocol.format_line(
            "series", "num_fields", "bool_fields", "time_ms"
        ),
    )


def merge_writes(fields_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate writes as a point store would, keeping the latest per series, time and field.

    Partial aggregation reduces repeated writes of a value to one row per task before the shuffle.
    `carry` lists extra columns to keep, which must be determined by the series, such as one of its tags.
    """
    latest_expr = f"max(struct({', '.join(WRITE_ORDER)}, num_value, bool_value))"
    merged_df = aggregate(
        fields_df, [*FIELD_SORT_KEY, *carry], latest=latest_expr, write_count="count(*)"
    )
    return merged_df.select(*FIELD_KEY, *carry, "latest.*", "write_count")


def group_fields_into_points(merged_fields_df: DataFrame) -> DataFrame:
    """Group the output of `merge_writes` into one record per point, with `fields` sorted by key."""
    fields_expr = "sort_array(collect_list(struct(field_key, num_value, bool_value, write_count)))"
    return aggregate(merged_fields_df, ["series", "time_ms"], fields=fields_expr)


def _parse_candidate_points(events_df: DataFrame, measurement: str) -> DataFrame:
    return _with_entries(
        _with_time(
            with_columns(parse_first_value(events_df), parsed="root IS NOT NULL")
        ),
        measurement,
    )


def _with_time(parsed_df: DataFrame) -> DataFrame:
    """Add `time_ms` from the last numeric time key in the event, falling back to `ingest_ts`.

    Using ingestion time rather than the wall clock keeps replays deterministic. VARIANT sorts keys, so the
    rare event with multiple time keys is reparsed to recover their order. An event whose timestamp was
    rounded to a double is also reparsed, to recover the original numeric literal.
    """
    keys_by_alias = {f"time_{index}": key for index, key in enumerate(TIME_KEYS)}
    numeric_key_exprs = [
        f"CASE WHEN {is_number(f'{alias}_kind')} THEN {literal(key)} END"
        for alias, key in keys_by_alias.items()
    ]
    first_key, last_key = (
        f"coalesce({', '.join(exprs)})"
        for exprs in (numeric_key_exprs, reversed(numeric_key_exprs))
    )
    json_keys = f"coalesce(json_object_keys({OUTLINE_SQL}), json_object_keys({quote_numbers(OUTLINE_SQL)}))"
    ordered_time_keys = (
        f"array_intersect({json_keys}, array({', '.join(numeric_key_exprs)}))"
    )
    raw_time_expr = f"variant_get({parse_numbers_as_strings(OUTLINE_SQL)}, concat('$.', time_key), 'STRING')"
    exact_time_expr = truncate_to_integer(raw_time_expr, "BIGINT")
    direct_cast_cases = " ".join(
        f"WHEN time_key = {literal(key)} AND {alias}_kind != 'DOUBLE' THEN try_cast(times.{alias} AS BIGINT)"
        for alias, key in keys_by_alias.items()
    )

    df = with_columns(parsed_df, times=extract_fields("root", **keys_by_alias))
    df = with_columns(
        df,
        **{f"{alias}_kind": variant_type(f"times.{alias}") for alias in keys_by_alias},
    )
    df = with_columns(
        df,
        time_key=f"if({first_key} != {last_key}, element_at({ordered_time_keys}, -1), {first_key})",
    )
    df = compute_once(
        df,
        sent_ms=f"CASE {direct_cast_cases} WHEN time_key IS NOT NULL THEN {exact_time_expr} END",
    )
    return with_columns(
        df,
        time_ms="coalesce(sent_ms, unix_millis(ingest_ts))",
        timed="sent_ms IS NOT NULL",
    )


def _with_entries(parsed_df: DataFrame, measurement: str) -> DataFrame:
    """Split an event's top-level values by type into the `tags`, `num_fields` and `bool_fields` maps."""

    def build_map_expr(condition: str, sql_type: str) -> str:
        return f"CAST(map_filter(entries, (key, value) -> {condition}) AS MAP<STRING, {sql_type}>)"

    value_type = variant_type("value")
    return with_columns(
        with_columns(
            parsed_df,
            entries=f"coalesce({members('root')}, map())",
            measurement=literal(measurement),
        ),
        tags=build_map_expr(f"{value_type} = 'STRING'", "STRING"),
        num_fields=build_map_expr(
            f"{is_number(value_type)} AND NOT {is_one_of('key', TIME_KEYS)}", "DOUBLE"
        ),
        bool_fields=build_map_expr(f"{value_type} = 'BOOLEAN'", "BOOLEAN"),
    )
