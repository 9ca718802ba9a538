"""Schema drift analysis for schemaless streams: schema profiling and type conflict detection."""

from pyspark.sql import DataFrame

from millrace.functions.text import is_one_of
from millrace.functions.variants import json_type, variant_type, members
from millrace.operators.frames import aggregate, compute_once, with_columns
from millrace.operators.joins import join_lookup, broadcast_if_small
from millrace.operators.points import (
    TIME_KEYS,
    explode_fields,
    parse_well_formed_events,
)
from millrace.schemas import POSITION_KEY, WRITE_ORDER
from millrace.session import reliable_checkpoint


def profile_schema(events_df: DataFrame) -> DataFrame:
    """Return one row per top-level key and JSON type, including how the points job handles those values."""
    entries_df = parse_well_formed_events(events_df).selectExpr(
        "ingest_ts", f"explode({members('root')}) AS (json_key, value)"
    )
    profile_df = aggregate(
        compute_once(entries_df, kind=variant_type("value")),
        ["json_key", f"{json_type('kind')} AS json_type"],
        event_count="count(*)",
        first_ingest_ts="min(ingest_ts)",
        last_ingest_ts="max(ingest_ts)",
    )
    return profile_df.selectExpr(
        "json_key",
        "json_type",
        f"""CASE WHEN json_type = 'number' AND {is_one_of("json_key", TIME_KEYS)} THEN 'time'
                 WHEN json_type IN ('number', 'boolean') THEN 'field'
                 WHEN json_type = 'string' THEN 'tag'
                 ELSE 'skipped' END AS treatment""",
        "event_count",
        "first_ingest_ts",
        "last_ingest_ts",
        "count(*) OVER (PARTITION BY json_key) AS type_count",
    )


def find_type_conflicts(points_df: DataFrame) -> DataFrame:
    """Return writes that a typed store would reject because their type differs from the field's first write.

    The lookup table holds only mixed-type fields, and the join matches only writes of the conflicting type.
    """
    points_df = reliable_checkpoint(
        points_df.select(*WRITE_ORDER, "series", "num_fields", "bool_fields")
    )
    writes_df = with_columns(
        explode_fields(points_df),
        found_type="if(bool_value IS NULL, 'number', 'boolean')",
    )
    field_types_df = aggregate(
        writes_df,
        ["field_key"],
        first=f"min(struct({', '.join(WRITE_ORDER)}, found_type))",
        mixed="count(num_value) > 0 AND count(bool_value) > 0",
    )
    conflicting_types_df = field_types_df.filter("mixed").selectExpr(
        "field_key",
        "if(first.found_type = 'number', 'boolean', 'number') AS found_type",
        "first.found_type AS established_type",
        "first.ingest_ts AS established_ts",
    )
    return join_lookup(
        writes_df, broadcast_if_small(conflicting_types_df), ["field_key", "found_type"]
    ).select(
        *POSITION_KEY,
        "field_key",
        "series",
        "found_type",
        "established_type",
        "established_ts",
    )
