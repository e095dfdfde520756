"""Parse numbers, dates and timestamps from raw strings. Arguments are column names or SQL expressions.

Malformed input returns null and never raises. Results depend neither on the session's time zone nor on
its ANSI mode. Spark's casts accept values that the source formats do not allow ('NaN', '1d', '2024-1-2'),
so each cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_LONG_NUMBER_PATTERN = r"^([ +\-0.]*+[\d.]{0,15})([\d.]*+)(.*)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_STRICT_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d:\d\d"
_LOCAL_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_LOCAL_MINUTE_PATTERN = rf"{_DATE_PATTERN}[ T]\d\d:\d\d"

# Maps each supported ISO format to the suffix that completes it to a timestamp with seconds and a time zone.
_ISO_SUFFIX_BY_PATTERN = {
    _LOCAL_TIMESTAMP_PATTERN: "Z",
    _LOCAL_TIMESTAMP_PATTERN + _TIMEZONE_PATTERN: "",
    _LOCAL_MINUTE_PATTERN: ":00Z",
    _DATE_PATTERN: " 00:00:00Z",
}


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_double(text: str) -> Column:
    """Parse a double with optional sign, decimal point, exponent and padding; infinite on overflow."""
    regex_fallback = f"CASE WHEN {_full_match_sql(text, _NUMBER_PATTERN)} THEN try_cast({text} AS double) END"
    # The regex is far more expensive than the cast, and nearly all values can skip it: a string without leading
    # whitespace casts with an appended exponent only if it is a plain number.
    fast_path = f"CASE WHEN {text} >= '+' THEN try_cast({text} || 'e0' AS double) END"
    return F.expr(f"coalesce({fast_path}, {regex_fallback})")


def parse_number(text: str) -> Column:
    """Parse like :func:`parse_double`, but return null for infinite values."""
    value = parse_double(text)
    nan_if_infinite = value + (value - value)
    return F.nanvl(nan_if_infinite, F.lit(None))


def parse_whole_number(text: str) -> Column:
    """Parse a number and truncate it to an int; null on 32-bit overflow."""
    # Casting a number with many digits to double could round it up to the next integer, so zero its trailing digits.
    head, tail, exponent = (
        f"regexp_extract({text}, r'{_LONG_NUMBER_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    zeroed = f"{head} || translate({tail}, '123456789', '000000000') || {exponent}"
    truncated = F.expr(
        f"CASE WHEN {_full_match_sql(text, _NUMBER_PATTERN)} THEN try_cast({zeroed} AS double) END"
    )
    return (
        F.when(F.expr(f"octet_length({text}) > 15"), truncated)
        .otherwise(parse_double(text))
        .try_cast("int")
    )


def parse_integer(text: str) -> Column:
    """Parse a bigint from a string containing only digits and an optional sign."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _INTEGER_PATTERN)} THEN try_cast({text} AS bigint) END"
    )


def parse_timestamp(text: str) -> Column:
    """Parse a valid timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss``, interpreted as UTC."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _STRICT_TIMESTAMP_PATTERN)} THEN try_cast({text} || 'Z' AS timestamp_ltz) END"
    )


def parse_iso_timestamp(text: str) -> Column:
    """Parse an optionally padded ISO date or timestamp with day, minute or (micro)second precision.

    Only timestamps with seconds may specify a time zone. Missing fields default to zero, and the zone to UTC.
    """
    text = f"trim({text})"
    suffix_cases = " ".join(
        f"WHEN {_full_match_sql(text, pattern)} THEN '{suffix}'"
        for pattern, suffix in _ISO_SUFFIX_BY_PATTERN.items()
    )
    return F.expr(f"try_cast({text} || CASE {suffix_cases} END AS timestamp_ltz)")
