"""SQL expressions for inspecting and preprocessing raw JSON text."""

from millrace.functions.text import let, literal

WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# Possessive quantifiers keep matching time linear and stack usage constant for any input length.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_NON_BRACKET_PATTERN = rf'{STRING_PATTERN}|[^"\[\]{{}}]++'

# Group 1 captures everything since the previous match. Group 2 captures the next number outside a string.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{STRING_PATTERN})*+)([0-9-][0-9.eE+-]*+)'

# Similar patterns for the next comma, negative zero with a fractional part, and escaped unpaired surrogate.
_NEXT_COMMA_PATTERN = rf'\G((?:[^",]++|{STRING_PATTERN})*+),'
_NEXT_NEGATIVE_ZERO_PATTERN = (
    rf'\G((?:[^"-]++|{STRING_PATTERN}|-(?!0\.0++(?![0-9eE])))*+-0\.0++)'
)
_NEXT_LONE_SURROGATE_PATTERN = r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)\\u[dD][89a-fA-F]\p{XDigit}{2}"


def is_object_start(text: str) -> str:
    """Check whether the text starts a JSON object rather than an array or a scalar."""
    return rf"(startswith({text}, '{{') OR startswith(trim(LEADING ' \t\r\n' FROM {text}), '{{'))"


def count_opening_brackets(text: str) -> str:
    """Count `[` and `{`, including those inside strings, as a cheap upper bound on nesting depth."""
    return f"(octet_length({text}) - octet_length(replace(replace({text}, '[', ''), '{{', '')))"


def split_at_brackets(text: str) -> str:
    """Split the text before each bracket into an array of (`place`, `opens`, `part`, `level`) structs.

    The fields hold the segment's index, whether its bracket is an opening one, its text and the depth after it.
    Depth is derived from the bracket's rank among the opening or closing brackets, which avoids recursion.
    """
    pattern = literal(rf"[\[\]{{}}](?:{_NON_BRACKET_PATTERN})*+")
    indexed_segments = f"""transform(regexp_extract_all({text}, {pattern}, 0),
        (part, place) -> named_struct('place', place, 'opens', left(part, 1) IN ('[', '{{'), 'part', part))"""
    template = "named_struct('place', cut.place, 'opens', cut.opens, 'part', cut.part, 'level', {})"
    opening = f"transform(filter(numbered, cut -> cut.opens), (cut, k) -> {template.format('2 * k + 1 - cut.place')})"
    closing = f"transform(filter(numbered, cut -> !cut.opens), (cut, k) -> {template.format('cut.place - 2 * k - 1')})"
    return let(f"sort_array(concat({opening}, {closing}))", numbered=indexed_segments)


def nesting_depth(text: str) -> str:
    """Return the maximum nesting depth of arrays and objects."""
    return f"coalesce(array_max({split_at_brackets(text)}.level), 0)"


def split_array_items(text: str) -> str:
    """Split a JSON array at top-level commas without parsing or validating its items. Return null for non-arrays."""
    # Replace the commas with a control character, a safe delimiter because it cannot appear in valid JSON.
    delimited = rf"regexp_replace(cut.part, {literal(_NEXT_COMMA_PATTERN)}, '$1\u0001')"
    joined = f"array_join(transform({split_at_brackets(text)}, cut -> if(cut.level = 1, {delimited}, cut.part)), '')"
    array_pattern = literal(
        rf"(?s)\A{WHITESPACE_PATTERN}\[([^\x01]*)\]{WHITESPACE_PATTERN}\z"
    )
    empty_array_pattern = literal(
        rf"\A{WHITESPACE_PATTERN}\[{WHITESPACE_PATTERN}\]{WHITESPACE_PATTERN}\z"
    )
    items_pattern = literal(r"(?s)\[(.*)\]")
    return rf"""CASE WHEN {text} RLIKE {empty_array_pattern} THEN array()
                     WHEN {text} RLIKE {array_pattern} THEN split(regexp_extract({joined}, {items_pattern}), '\u0001') END"""


def quote_numbers(text: str) -> str:
    """Quote every number in valid JSON, preserving its original formatting."""
    return f"""regexp_replace({text}, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""


def sanitize_json(text: str) -> str:
    """Rewrite unpaired surrogates and negative zeros, which Spark's JSON parser mishandles.

    Unpaired surrogates become U+FFFD, since Spark would replace them with question marks only after parsing and then
    fail on any resulting duplicate keys. `-0.0` gets an exponent, since parsing it as a decimal would drop its sign.
    """
    replacement = literal(r"$1\\ufffd")
    surrogates_replaced = f"regexp_replace({text}, {literal(_NEXT_LONE_SURROGATE_PATTERN)}, {replacement})"
    sanitized = f"regexp_replace({surrogates_replaced}, {literal(_NEXT_NEGATIVE_ZERO_PATTERN)}, '$1e0')"
    return (
        rf"if(contains({text}, '\\u') OR contains({text}, '-0.0'), {sanitized}, {text})"
    )
