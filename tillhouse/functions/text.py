"""Normalise raw strings and detect missing values. Only U+0020 counts as a space; other whitespace is preserved.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"if({text} <> '', {text}, NULL)")


def is_blank(value: str) -> Column:
    """Check whether a value of any type is null, empty or only spaces. Never returns null."""
    return F.expr(f"{value} IS NULL OR trim(CAST({value} AS string)) = ''")


def trimmed(text: str) -> Column:
    """Trim leading and trailing spaces. An empty string becomes null, but a string of only spaces becomes ''."""
    return F.trim(empty_to_null(text))


def title_case(text: str) -> Column:
    """Apply :func:`trimmed` and capitalise each space-separated word: ``' HI-FI & radio'`` -> ``'Hi-fi & Radio'``."""
    return F.initcap(trimmed(text))
