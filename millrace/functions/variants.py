"""Typed access to parsed JSON.

A plain cast from VARIANT coerces between types (`true` to 1, `"7"` to 7). These builders check the
value's type first, so that each decoder is explicit about the conversions it allows.
"""

from millrace.functions.json_text import quote_numbers
from millrace.functions.large_json import parse_long_values
from millrace.functions.text import identifier, let


def extract_fields(value: str, /, **keys: str) -> str:
    """Extract an object's values into a struct. Keys are case-sensitive and each is given once as `field="key"`.

    Return null if `value` is not an object. This avoids `variant_get`, which incurs an exception per missing key.
    """
    source_schema, target_schema = (
        ", ".join(f"{identifier(name)}: VARIANT" for name in names)
        for names in (keys.values(), keys)
    )
    return (
        f"CAST(try_cast({value} AS STRUCT<{source_schema}>) AS STRUCT<{target_schema}>)"
    )


def variant_type(value: str) -> str:
    """Return the value's Spark type name: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, VOID and so on."""
    return f"schema_of_variant({value})"


def is_number(type_name: str) -> str:
    """Check whether the type is BIGINT, DECIMAL or DOUBLE, the three possible types of a JSON number."""
    return f"(substr({type_name}, 1, 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"


def is_missing_or_null(type_name: str) -> str:
    """Check whether the type indicates a missing key or a JSON null."""
    return f"({type_name} IS NULL OR {type_name} = 'VOID')"


def json_type(type_name: str) -> str:
    """Map a Spark type name to its JSON type name."""
    return f"""CASE WHEN {type_name} = 'STRING' THEN 'string'
                    WHEN {is_number(type_name)} THEN 'number'
                    WHEN {type_name} = 'BOOLEAN' THEN 'boolean'
                    WHEN startswith({type_name}, 'ARRAY') THEN 'array'
                    WHEN startswith({type_name}, 'OBJECT') THEN 'object'
                    ELSE 'null' END"""


def members(value: str) -> str:
    """Cast a JSON object to a map. Return null for any other type."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def elements(value: str) -> str:
    """Return the elements of a JSON array, or null for any other type."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def string_or_null(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return (
        f"CASE WHEN {variant_type(value)} = 'STRING' THEN CAST({value} AS STRING) END"
    )


def integer_or_null(value: str) -> str:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return f"CASE WHEN {variant_type(value)} = 'BIGINT' THEN try_cast({value} AS BIGINT) END"


def parse_numbers_as_strings(json_text: str) -> str:
    """Parse JSON, keeping numbers as strings in their original format, such as `1.50` or `2e3`.

    Parsing normalizes numbers, so this quotes them all and parses again. Guard it with a condition to limit the cost.
    """
    reparsed = f"try_parse_json({quote_numbers('event')})"
    return let(
        f"coalesce({reparsed}, get({parse_long_values(quote_numbers('event'))}, 0))",
        event=json_text,
    )
