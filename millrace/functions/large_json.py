"""Fallback parsing for the rare JSON that exceeds the depth or length limits of `parse_json`.

Spark traverses parsed JSON recursively, which overflows the executor stack at about 800 levels. Its parser also
rejects long numbers, keys and strings. This module lifts the number and string limits, replaces long keys with
aliases, and splits deeply nested values into layers that are validated as siblings. It uses only built-in functions.
"""

from millrace.functions.json_text import (
    STRING_PATTERN,
    WHITESPACE_PATTERN,
    count_opening_brackets,
    split_at_brackets,
)
from millrace.functions.numbers import JSON_NUMBER_PATTERN
from millrace.functions.text import let, literal

LEVELS_PER_LAYER = 250

# Inputs up to this size cannot hit any parser limit.
SAFE_BYTES = 1000

# Inputs up to this size always fit within the 128 MiB limit on a parsed value.
MAX_PARSED_BYTES = 32 << 20

_SAFE_DEPTH = 500
_MAX_KEY_BYTES = 50_000
_STRICT_PARSER_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"""


def may_exceed_safe_depth(text: str) -> str:
    """Check whether the text has enough opening brackets to risk a stack overflow."""
    return f"(octet_length({text}) > {SAFE_BYTES} AND {count_opening_brackets(text)} > {_SAFE_DEPTH})"


def parse_long_values(text: str) -> str:
    """Parse shallow, comma-separated JSON values into a VARIANT array, allowing numbers and strings of any length."""
    return f"from_json(concat('[', {text}, ']'), 'ARRAY<VARIANT>', {_STRICT_PARSER_OPTIONS})"


def parse_large_json(text: str, *, sole: bool) -> str:
    """Parse the first JSON value in the text into a struct of `root`, `outline`, `subtrees` and `long_keys`.

    `root` is null if the value is malformed, or if `sole` is set and the value has trailing content. Otherwise it
    holds the first `LEVELS_PER_LAYER` levels, and `outline` is their JSON text. An array or object directly below a
    layer is replaced by the placeholder `[n]` and stored under the key "n" in `subtrees`. Below the top level, long
    keys are replaced by their aliases in `long_keys`.
    """
    aliased_text = "array_join(transform(tokens, token -> coalesce(concat('\"', token.alias, '\":'), token.part)), '')"
    restored_root = """to_variant_object(transform_keys(
        try_cast(get(trees, 0) AS MAP<STRING, VARIANT>), (key, _) -> coalesce(try_element_at(long_keys, key), key)))"""
    return let(
        f"""named_struct('root', coalesce(if(size(long_keys) > 0, {restored_root}, NULL), get(trees, 0)),
            'outline', strata.outline, 'subtrees', get(trees, 1), 'long_keys', long_keys)""",
        tokens=_tokenize(text),
        long_keys="""map_from_entries(array_distinct(
            filter(arrays_zip(tokens.alias, tokens.key), entry -> entry.alias IS NOT NULL)))""",
        strata=let(_split_into_layers("renamed", sole), renamed=aliased_text),
        trees=parse_long_values(
            """concat(strata.outline, ',{"":0', strata.subtrees, '}')"""
        ),
    )


def _tokenize(text: str) -> str:
    """Split the text into tokens. A token for a long key and its colon also has the decoded `key` and an `alias`."""
    pattern = literal(f'{STRING_PATTERN}{WHITESPACE_PATTERN}:?|[^"]++')
    tokens = f"if(octet_length({text}) > {_MAX_KEY_BYTES}, regexp_extract_all({text}, {pattern}, 0), array({text}))"
    decoded = (
        f"CAST(get({parse_long_values('left(part, length(part) - 1)')}, 0) AS STRING)"
    )
    key = f"""if(octet_length(part) > {_MAX_KEY_BYTES} AND part LIKE '"%:', {decoded}, NULL)"""
    alias = f"if(octet_length({key}) > {_MAX_KEY_BYTES}, sha2(concat(string(xxhash64({text})), {key}), 256), NULL)"
    return f"transform({tokens}, part -> named_struct('part', part, 'key', {key}, 'alias', {alias}))"


def _split_into_layers(text: str, sole: bool) -> str:
    """Split the first JSON value into the text of its top layer and its subtrees, each formatted as `,"n":subtree`."""
    end_pattern = rf"{WHITESPACE_PATTERN}\z" if sole else ""
    scalar_pattern = literal(
        rf"\A{WHITESPACE_PATTERN}({STRING_PATTERN}|{JSON_NUMBER_PATTERN}(?![0-9.eE])|true|false|null){end_pattern}"
    )
    container_pattern = literal(rf"\A{WHITESPACE_PATTERN}[\[{{]")

    def build_fragment(level: str, order: int, content: str) -> str:
        layer = f"({level} - 1) div {LEVELS_PER_LAYER}"
        return f"named_struct('stratum', {layer}, 'at', 2 * cut.place + {order}, 'part', {content})"

    is_layer_start = f"cut.level > 1 AND cut.level % {LEVELS_PER_LAYER} = 1"
    placeholder = build_fragment(
        "cut.level - 1",
        0,
        f"if({is_layer_start}, concat('[', string(cut.place), ']'), '')",
    )
    subtree_key = f"""if({is_layer_start}, concat(',"', string(cut.place), '":'), '')"""
    opening = f"array({placeholder}, {build_fragment('cut.level', 1, f'concat({subtree_key}, cut.part)')})"
    trailing = build_fragment(
        "cut.level", 1, "if(cut.level > 0, substr(cut.part, 2), '')"
    )
    closing = (
        f"array({build_fragment('cut.level + 1', 0, 'left(cut.part, 1)')}, {trailing})"
    )

    num_segments = "int(array_position(cuts.level, 0))"
    is_single_value = f"{num_segments} = size(cuts) AND try_element_at(cuts, -1).part RLIKE {literal('^.' + end_pattern)}"
    first_value = (
        f"slice(cuts, 1, if({is_single_value if sole else 'true'}, {num_segments}, 0))"
    )
    container_result = let(
        f"""named_struct(
            'outline', array_join(filter(pieces, piece -> piece.stratum = 0).part, ''),
            'subtrees', array_join(sort_array(filter(pieces, piece -> piece.stratum > 0)).part, ''))""",
        cuts=split_at_brackets(text),
        pieces=f"flatten(transform({first_value}, cut -> if(cut.opens, {opening}, {closing})))",
    )
    scalar_result = f"named_struct('outline', regexp_extract({text}, {scalar_pattern}), 'subtrees', '')"
    return f"if({text} RLIKE {container_pattern}, {container_result}, {scalar_result})"
