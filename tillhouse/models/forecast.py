"""Forecast daily revenue per region and channel as recent level x weekday pattern x prior-year seasonal factor.

The weekday pattern and seasonal factors are estimated per channel because individual regions are too noisy. All
three components are medians, which minimise absolute error and are robust to closures and unusually large orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.calendar import get_date_bounds, fill_gaps
from tillhouse.session import checkpoint

_SERIES_KEY = ["region", "channel"]
_LEVEL_DAYS = 56
# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
_YEAR_DAYS = 364


def build_revenue_series(daily_sales: DataFrame) -> DataFrame:
    """Build a gap-filled revenue series per region and channel from the daily fact; null on days without sales."""
    daily_revenue = daily_sales.filter("sale_date IS NOT NULL").selectExpr(
        "sale_date AS calendar_date", *_SERIES_KEY, "gross_revenue AS revenue"
    )
    return checkpoint(fill_gaps(daily_revenue, _SERIES_KEY, "calendar_date"))


def forecast(series: DataFrame, origin: Column, horizon_days: int = 28) -> DataFrame:
    """Forecast ``horizon_days`` past ``origin`` for each series with a sale by that date, ignoring later revenue."""
    history = series.filter(F.col("calendar_date") <= origin).withColumns(
        {
            "age": F.datediff(origin, "calendar_date"),
            "weekday": F.weekday("calendar_date"),
        }
    )
    channel_revenue = history.groupBy("channel", "age", "weekday").agg(
        F.sum("revenue").alias("revenue")
    )
    trading_days = channel_revenue.filter("revenue > 0")
    trailing_year = trading_days.filter(F.col("age") < _YEAR_DAYS)
    weekday_pattern = trailing_year.groupBy("channel", "weekday").agg(
        F.median("revenue").alias("usual")
    )
    levels = (
        history.join(weekday_pattern, ["channel", "weekday"], "left")
        .groupBy(*_SERIES_KEY)
        .agg(
            F.expr(
                f"median(if(age < {_LEVEL_DAYS}, coalesce(revenue, 0) / usual, NULL)) AS level"
            ),
            F.count("revenue").alias("days_with_sales"),
        )
        .filter("days_with_sales > 0")
    )
    future = (
        levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("calendar_date", F.date_add(origin, "ahead"))
        .withColumns(
            {"weekday": F.weekday("calendar_date"), "week": F.expr("ceil(ahead / 7)")}
        )
    )
    return (
        future.join(weekday_pattern, ["channel", "weekday"], "left")
        .join(
            _compute_seasonal_factors(trading_days, weekday_pattern),
            ["channel", "week"],
            "left",
        )
        .selectExpr(
            "calendar_date",
            *_SERIES_KEY,
            "coalesce(level * usual, 0) * coalesce(season, 1) AS forecast_revenue",
        )
    )


def _compute_seasonal_factors(
    trading_days: DataFrame, weekday_pattern: DataFrame
) -> DataFrame:
    """Compute the ratio of each week's level after the prior-year origin to the baseline level before it (week 0)."""
    weekly_levels = (
        trading_days.filter(F.col("age") < _YEAR_DAYS + _LEVEL_DAYS)
        .join(weekday_pattern, ["channel", "weekday"])
        .groupBy(
            "channel", F.expr(f"greatest(ceil(({_YEAR_DAYS} - age) / 7), 0) AS week")
        )
        .agg(F.expr("median(revenue / usual) AS level"), F.count("*").alias("days"))
    )
    baseline_level = F.max(F.expr("if(week = 0 AND days >= 14, level, NULL)")).over(
        Window.partitionBy("channel")
    )
    return weekly_levels.select(
        "channel", "week", F.try_divide("level", baseline_level).alias("season")
    )


def backtest(daily_sales: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the last ``horizon_days`` and return their forecast, actual revenue and a seasonal naive baseline.

    The baseline repeats the last week before the holdout period.
    """
    series = build_revenue_series(daily_sales)
    _, max_date = get_date_bounds(series, "calendar_date")
    origin = F.date_sub(max_date, horizon_days)
    age_days = F.datediff(origin, "calendar_date")
    weekday_window = Window.partitionBy(*_SERIES_KEY, F.weekday("calendar_date"))
    actuals = series.filter(age_days < 7).select(
        "calendar_date",
        *_SERIES_KEY,
        F.coalesce("revenue", F.lit(0.0)).alias("actual_revenue"),
        F.coalesce(
            F.max(F.when(age_days >= 0, F.col("revenue"))).over(weekday_window),
            F.lit(0.0),
        ).alias("baseline_revenue"),
    )
    return actuals.join(
        forecast(series, origin, horizon_days), ["calendar_date", *_SERIES_KEY]
    )
