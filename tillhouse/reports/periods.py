"""Revenue over calendar periods, computed from the daily fact table and grouped by the ``by`` columns.

Each group is gap-filled with every day or month between the first and last sale across all groups. Revenue is
null for periods without sales, and sales with a null date are excluded.

``shown`` is the date slicer range. It filters output rows only, so totals and comparisons still include data
from before the range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, year_month
from tillhouse.functions.money import money_difference, money_sum, safe_ratio
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.frames import explode_records
from tillhouse.reports.measures import total_revenue

#: Inclusive start and end dates of the reporting range.
DateRange = tuple[date, date]
ALL_DAYS = (date.min, date.max)


def _filter_overlapping_periods(
    df: DataFrame, start: Column, end: Column, shown: DateRange
) -> DataFrame:
    return df.filter(
        (end >= date_literal(shown[0])) & (start <= date_literal(shown[1]))
    )


def _revenue_per_day(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = daily.filter("sale_date IS NOT NULL").groupBy(
        F.col("sale_date").alias("calendar_date"), *by
    )
    return fill_gaps(grouped.agg(total_revenue().alias("revenue")), by, "calendar_date")


def growth_rate(revenue: Column, prior_revenue: Column) -> Column:
    """Return the change as a fraction of prior revenue: 0 if there was none, and -1 if sales have stopped."""
    return safe_ratio(
        money_difference(F.coalesce(revenue, F.lit(0)), prior_revenue), prior_revenue
    )


def _totals_to_date(by: Sequence[str]) -> dict[str, Column]:
    def running_total(period: str) -> Column:
        window = Window.partitionBy(*by, F.trunc("calendar_date", period)).orderBy(
            "calendar_date"
        )
        return money_sum("revenue", over=window)

    return {"revenue_mtd": running_total("month"), "revenue_ytd": running_total("year")}


def _trailing_total(by: Sequence[str], days: int) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy("calendar_date").rowsBetween(1 - days, 0)
    return {f"revenue_{days}_days": money_sum("revenue", over=window)}


def revenue_to_date(
    daily: DataFrame, by: Sequence[str] = (), shown: DateRange = ALL_DAYS
) -> DataFrame:
    """Return daily revenue with month-to-date and year-to-date totals."""
    day = F.col("calendar_date")
    return _filter_overlapping_periods(
        _revenue_per_day(daily, by).withColumns(_totals_to_date(by)), day, day, shown
    )


def rolling_revenue(
    daily: DataFrame, by: Sequence[str] = (), days: int = 7, shown: DateRange = ALL_DAYS
) -> DataFrame:
    """Return daily revenue with a rolling total over ``days`` calendar days, including the current day."""
    day = F.col("calendar_date")
    return _filter_overlapping_periods(
        _revenue_per_day(daily, by).withColumns(_trailing_total(by, days)),
        day,
        day,
        shown,
    )


def _compare_to_prior_month(
    daily: DataFrame,
    by: Sequence[str],
    shown: DateRange,
    offset: int,
    prior_col: str,
    growth_col: str,
) -> DataFrame:
    grouped = daily.filter("sale_date IS NOT NULL").groupBy(
        F.trunc("sale_date", "month").alias("month"), *by
    )
    monthly = fill_gaps(
        grouped.agg(total_revenue().alias("revenue")), by, "month", unit="month"
    )
    with_prior = monthly.withColumn(
        prior_col,
        F.lag("revenue", offset).over(Window.partitionBy(*by).orderBy("month")),
    )
    return _filter_overlapping_periods(
        with_prior, F.col("month"), F.last_day("month"), shown
    ).select(
        year_month("month").alias("year_month"),
        *by,
        "revenue",
        prior_col,
        growth_rate(F.col("revenue"), F.col(prior_col)).alias(growth_col),
    )


def month_over_month(
    daily: DataFrame, by: Sequence[str] = (), shown: DateRange = ALL_DAYS
) -> DataFrame:
    """Compare each month's revenue with the previous calendar month."""
    return _compare_to_prior_month(
        daily, by, shown, 1, "revenue_prior_month", "revenue_mom_pct"
    )


def year_over_year(
    daily: DataFrame, by: Sequence[str] = (), shown: DateRange = ALL_DAYS
) -> DataFrame:
    """Compare each month's revenue with the same month of the previous year."""
    return _compare_to_prior_month(
        daily, by, shown, 12, "revenue_last_year", "revenue_yoy_pct"
    )


def _build_periods(days: DataFrame) -> DataFrame:
    """Return the start and end dates of the periods in ``days`` at day, month and full-range grain."""
    day = F.col("calendar_date")
    grains = {
        "day": day,
        "month": F.trunc(day, "month"),
        "range": F.lit(None).cast("date"),
    }
    exploded = days.select(
        day,
        explode_records(
            {"grain": grain, "period": period} for grain, period in grains.items()
        ),
    )
    bounds = F.min(day).alias("period_start"), F.max(day).alias("period_end")
    return exploded.groupBy("grain", "period").agg(*bounds).drop("period")


def _shift_period_back(months: Column) -> Column:
    """Return the period's dates shifted back by ``months``. Multi-day periods keep their month-end alignment."""
    start = F.col("period_start")
    end = F.col("period_end")
    prior_end = F.add_months(end, -months)
    closes_month = (start < end) & (end == F.last_day(end))
    return F.sequence(
        F.add_months(start, -months),
        F.when(closes_month, F.last_day(prior_end)).otherwise(prior_end),
    )


def time_measures(
    daily: DataFrame, by: Sequence[str] = (), shown: DateRange = ALL_DAYS
) -> DataFrame:
    """Compute all time intelligence measures within ``shown`` at day, month and full-range grain.

    Running and rolling totals are taken as of the period's last day. Prior-month and prior-year values use the same
    dates shifted back, so partial months are compared like for like. Each period is exploded into the dates it
    needs, which allows an equi-join on date with only a few rows per day.
    """
    day = F.col("calendar_date")
    months_back = F.col("months_back")
    daily_revenue = _revenue_per_day(daily, by)
    window_totals = _totals_to_date(by) | _trailing_total(by, 7)
    period_dates = (
        _build_periods(_filter_overlapping_periods(daily_revenue, day, day, shown))
        .withColumn("months_back", F.explode(F.lit([0, 1, 12])))
        .withColumn("calendar_date", F.explode(_shift_period_back(months_back)))
    )
    is_period_end = (months_back == 0) & (day == F.col("period_end"))
    joined = daily_revenue.withColumns(window_totals).join(
        period_dates, "calendar_date"
    )
    totals = joined.groupBy("grain", "period_start", "period_end", *by).agg(
        money_sum("if(months_back = 0, revenue, NULL)").alias("revenue"),
        *(
            F.max(F.when(is_period_end, F.col(name))).alias(name)
            for name in window_totals
        ),
        money_sum("if(months_back = 1, revenue, NULL)").alias("revenue_prior_month"),
        money_sum("if(months_back = 12, revenue, NULL)").alias("revenue_last_year"),
    )
    baselines = {
        "revenue_mom_pct": "revenue_prior_month",
        "revenue_yoy_pct": "revenue_last_year",
    }
    return totals.withColumns(
        {
            name: growth_rate(F.col("revenue"), F.col(base))
            for name, base in baselines.items()
        }
    )
