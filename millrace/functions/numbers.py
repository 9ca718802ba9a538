"""SQL expressions for parsing numeric strings and converting doubles to decimals.

Spark's casts also accept `007F`, `NaN` and padded strings, so every cast from a string is guarded by a regex.
"""

from millrace.functions.text import let, matches

DIGITS_PATTERN = r"[0-9]+"
SIGNED_DIGITS_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def try_parse_number(text: str, pattern: str, sql_type: str) -> str:
    """Cast `text` to `sql_type` if it fully matches `pattern` and fits the type; otherwise return null."""
    return f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS {sql_type}) END"


def truncate_to_integer(number_text: str, sql_type: str) -> str:
    """Truncate a JSON number's text toward zero, exactly for any length or exponent. Return null on overflow."""
    digits = "regexp_replace(written, '^-|[.]|[eE].*', '')"
    significand = f"trim(LEADING '0' FROM {digits})"
    exponent = "coalesce(try_cast(regexp_extract(written, '[eE](.*)') AS DOUBLE), 0)"
    int_length = f"(length({significand}) - length(regexp_extract(written, '[.]([0-9]*)')) + {exponent})"
    int_part = f"concat(regexp_extract(written, '^-?', 0), rpad({significand}, int({int_length}), '0'))"
    text = f"CASE WHEN {significand} = '' OR {int_length} <= 0 THEN '0' WHEN {int_length} <= 19 THEN {int_part} END"
    return f"try_cast({let(text, written=number_text)} AS {sql_type})"


def is_finite(number: str) -> str:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is infinite or NaN."""
    return f"CASE WHEN {is_finite(number)} THEN {number} END"


def stable_mean(number: str) -> str:
    """Compute the mean, summing large values separately so they can cancel without rounding away the small ones."""
    large_sum, small_sum = (
        f"sum(if(abs({number}) {operator} 1e9, {number}, 0))"
        for operator in (">=", "<")
    )
    return f"try_divide({large_sum} + {small_sum}, count({number}))"


def shortest_decimal(number: str, sql_type: str) -> str:
    """Convert a double to its shortest decimal form, rounded half away from zero. Return null for 30+ integer digits.

    Before Java 19, the JVM prints some doubles above 2^53 with extra digits (2e23 as 1.9999999999999998e23).
    These are all integers, so their exact value is rounded to the coarsest power of ten that still round-trips.
    """
    low_bits = f"({number} % {2**40})"
    exact = f"(CAST(bigint(({number} - {low_bits}) / {2**40}) AS DECIMAL(20, 0)) * {2**40} + bigint({low_bits}))"
    powers_of_ten = ", ".join(f"{10**exponent}L" for exponent in range(14, -1, -1))
    candidates = f"transform(array({powers_of_ten}), unit -> {exact} + unit div 2 - pmod({exact} + unit div 2, unit))"
    shortest = f"filter({candidates}, form -> double(form) = {number})[0]"
    return f"""CASE WHEN abs({number}) < {2**53}d THEN try_cast({number} AS {sql_type})
                    WHEN abs({number}) < 1e29 THEN try_cast({shortest} AS {sql_type}) END"""


def pair_sort_key(integer: str, value: str) -> str:
    """Encode a BIGINT of up to 14 digits and a finite double as one DECIMAL sort key.

    The key sorts exactly by the integer and then by the double, with null doubles first. The double is encoded as
    its binary exponent and full significand. The logarithm may be off by one near a power of two, but order is
    preserved because it is monotonic and division by a power of two is lossless.
    """
    exponent = f"greatest(least(floor(log2(abs({value}))), 1023), -1074)"
    magnitude = f"coalesce(bigint(sign({value})) * ({exponent} + 1075), -4999)"
    significand = f"coalesce(bigint({value} / pow(2, {exponent}) * {2**54}D), 0)"
    return f"(CAST({integer} * 10000 + {magnitude} AS DECIMAL(19, 0)) * {10**18}BD + {significand})"
