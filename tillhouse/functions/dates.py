"""Calendar keys that do not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(value: date) -> Column:
    """Create a date literal from the ISO string, because ``lit`` fails on years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def truncate_to_utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a date's month number counted from year zero, so that differences are in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
