"""SQL expressions for the time-series line protocol: `measurement,tag=value field=1.5,flag=true 1700000000000`."""

import re

from millrace.functions.text import literal

# Characters that are backslash-escaped in keys and tag values. The backslash itself must come first.
_SPECIAL_CHARS = ("\\", ",", "=", " ")


def escape_special_chars(text: str) -> str:
    """Escape a tag key, tag value or field key for the line protocol."""
    for character in _SPECIAL_CHARS:
        replacement = "\\" + character
        text = f"replace({text}, {literal(character)}, {literal(replacement)})"
    return text


def series_key(measurement: str, tag_entries: str) -> str:
    """Build a series key from a measurement (a Python string) and (key, value) tag entries, sorted by code point."""
    pair = f"concat({escape_special_chars('tag.key')}, '=', {escape_special_chars('tag.value')})"
    return f"concat_ws(',', {_escape_measurement(measurement)}, transform(sort_array({tag_entries}), tag -> {pair}))"


def tag_value(series: str, key: str) -> str:
    """Extract the unescaped value of tag `key` (a Python string) from a series key, or an empty string if absent."""
    escaped_key = "".join(
        f"\\{character}" if character in _SPECIAL_CHARS else character
        for character in key
    )
    pattern = rf"(?s)\A(?:\\.|(?!,{re.escape(escaped_key)}=).)*+,{re.escape(escaped_key)}=((?:\\.|[^\\,])*+)"
    escape_pattern = literal(r"(?s)\\(.)")
    return f"regexp_replace(regexp_extract({series}, {literal(pattern)}), {escape_pattern}, '$1')"


def format_field_keys(num_fields: str, bool_fields: str) -> str:
    """Join the escaped keys of both field maps with commas, in the order used by `format_line`."""
    keys = f"sort_array(concat(map_keys({num_fields}), map_keys({bool_fields})))"
    return f"concat_ws(',', transform({keys}, key -> {escape_special_chars('key')}))"


def format_line(series: str, num_fields: str, bool_fields: str, time_ms: str) -> str:
    """Serialize a point as one line with no trailing newline. Doubles round-trip exactly."""
    string_entries = ", ".join(
        f"map_entries(CAST({fields} AS MAP<STRING, STRING>))"
        for fields in (num_fields, bool_fields)
    )
    pair = f"concat({escape_special_chars('field.key')}, '=', field.value)"
    pairs = f"transform(sort_array(concat({string_entries})), field -> {pair})"
    return f"concat_ws(' ', {series}, concat_ws(',', {pairs}), string({time_ms}))"


def _escape_measurement(name: str) -> str:
    if not name or "\n" in name or "\r" in name:
        raise ValueError(f"A measurement must be one non-empty line, not {name!r}")
    return literal(name.replace(",", r"\,").replace(" ", r"\ "))
