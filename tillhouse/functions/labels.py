"""Locale-independent formatting of dashboard metrics. Exact values are rounded half up, and nulls propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_ratio


def _format_ungrouped(value: Column, decimals: int) -> Column:
    return F.replace(F.format_number(value, decimals), F.lit(","))


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return F.format_number(count, 0)


def format_dollars(amount: Column, decimals: int = 0) -> Column:
    """Format an amount in dollars, e.g. ``$1,235``, or ``$1,234.50`` with two decimal places."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, decimals), decimals))


def format_thousands(amount: Column) -> Column:
    """Format an amount in thousands of dollars, e.g. ``$1234K``."""
    return F.concat(
        F.lit("$"),
        _format_ungrouped(rounded_ratio(amount, F.lit(1_000), 0), 0),
        F.lit("K"),
    )


def format_millions(amount: Column) -> Column:
    """Format an amount in millions of dollars, e.g. ``$1234.5M``."""
    return F.concat(
        F.lit("$"),
        _format_ungrouped(rounded_ratio(amount, F.lit(1_000_000), 1), 1),
        F.lit("M"),
    )


def format_percent(numerator: Column, denominator: Column, decimals: int = 0) -> Column:
    """Format a ratio as a percentage, e.g. ``12%``, or ``12.3%`` with one decimal; zero if the denominator is zero."""
    return F.concat(
        _format_ungrouped(
            rounded_ratio(numerator, denominator, decimals + 2) * 100, decimals
        ),
        F.lit("%"),
    )
