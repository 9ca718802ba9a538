"""Flatten the values inside arrays and nested objects, which never become tags or fields."""

from pyspark.sql import DataFrame

from millrace.functions.json_text import nesting_depth, count_opening_brackets
from millrace.functions.large_json import LEVELS_PER_LAYER
from millrace.functions.variants import elements, is_number, variant_type, members
from millrace.operators.points import parse_well_formed_events
from millrace.schemas import POSITION_KEY


def explode_nested_values(events: DataFrame) -> DataFrame:
    """Return one row per string, number or boolean at any depth below the top level, with its JSON Pointer.

    Each event is flattened within its own row: containers are expanded once per nesting level, and placeholders
    are resolved to their subtrees once per layer. Events with a single opening bracket have no nesting and
    are not parsed.
    """
    is_object = "startswith(item.kind, 'OBJECT')"
    is_array = "startswith(item.kind, 'ARRAY')"
    array_entries = f"transform({elements('item.value')}, (value, place) -> struct(string(place) AS key, value))"
    subtree = "variant_get(large.subtrees, concat('$.', variant_get(item.value, '$[0]', 'STRING')))"
    expanded_items = f"""CASE WHEN {is_array} AND step % {LEVELS_PER_LAYER + 1} = {LEVELS_PER_LAYER}
                       THEN array({_item_struct_sql("item.json_path", subtree)})
                       WHEN {is_object} THEN {_child_items_sql("item.json_path", f"map_entries({members('item.value')})")}
                       WHEN {is_array} THEN {_child_items_sql("item.json_path", array_entries)}
                       ELSE array(item) END"""
    top_level_items = _child_items_sql("''", f"map_entries({members('root')})")
    step_count = (
        f"{nesting_depth('text')} * {LEVELS_PER_LAYER + 1}L div {LEVELS_PER_LAYER}"
    )
    leaves = f"""reduce(sequence(1, {step_count}),
                        filter({top_level_items}, item -> {is_object} OR {is_array}),
                        (items, step) -> flatten(transform(items, item -> {expanded_items})))"""

    nested_events = parse_well_formed_events(
        events.filter(f"{count_opening_brackets('string(payload)')} > 1")
    )
    leaf_values = nested_events.selectExpr(*POSITION_KEY, f"inline({leaves})").filter(
        "kind != 'VOID'"
    )
    return leaf_values.selectExpr(
        *POSITION_KEY,
        "json_path",
        "CASE WHEN kind = 'STRING' THEN CAST(value AS STRING) END AS text_value",
        f"CASE WHEN {is_number('kind')} THEN try_cast(value AS DOUBLE) END AS num_value",
        "CASE WHEN kind = 'BOOLEAN' THEN try_cast(value AS BOOLEAN) END AS bool_value",
    )


def _child_items_sql(parent_path: str, entries: str) -> str:
    """Build SQL that maps a container's (key, value) entries to structs of JSON path, value and type."""
    key = "coalesce(try_element_at(large.long_keys, entry.key), entry.key)"
    path = f"concat({parent_path}, '/', replace(replace({key}, '~', '~0'), '/', '~1'))"
    return f"transform({entries}, entry -> {_item_struct_sql(path, 'entry.value')})"


def _item_struct_sql(path: str, value: str) -> str:
    return (
        f"struct({path} AS json_path, {value} AS value, {variant_type(value)} AS kind)"
    )
