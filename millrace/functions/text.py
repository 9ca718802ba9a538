"""SQL helpers for literals, pattern matching and UTF-8 decoding."""

# `$` is escaped because Spark would substitute `${name}` even inside a literal.
_LITERAL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str) -> str:
    """Quote a Python string as a SQL string literal."""
    return f"'{value.translate(_LITERAL_ESCAPES)}'"


def identifier(name: str) -> str:
    """Quote a column name, which may contain any character, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(body: str, /, **bindings: str) -> str:
    """Bind named expressions for use in `body`, evaluating each once. Later bindings may reference earlier ones.

    The lambdas also exclude rarely used branches from code generation, where the method for a wide record would
    exceed the JIT size limit.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def is_one_of(text: str, values) -> str:
    """Check whether `text` equals one of the Python strings in `values`."""
    in_list = ", ".join(map(literal, values))
    return f"{text} IN ({in_list})" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches a regular expression, with no trailing newline allowed."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def decode_utf8(payload: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(CAST({payload} AS STRING))"


def is_utf8(payload: str) -> str:
    """Check whether the bytes are valid UTF-8."""
    return f"is_valid_utf8(CAST({payload} AS STRING))"


def has_line_break(text: str) -> str:
    """Check whether `text` contains a carriage return or a line feed."""
    return rf"(contains({text}, '\n') OR contains({text}, '\r'))"


def replace_line_breaks(text: str) -> str:
    """Replace each carriage return and each line feed in `text` with a space."""
    return rf"replace(replace({text}, '\n', ' '), '\r', ' ')"
