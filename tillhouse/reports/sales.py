"""Datasets for the sales dashboard, computed from the daily fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_index, year_month
from tillhouse.functions.labels import format_percent
from tillhouse.functions.money import money_sum, safe_ratio
from tillhouse.operators.frames import explode_records
from tillhouse.reports import measures
from tillhouse.reports.periods import growth_rate


def between(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Filter to an inclusive date range. On a published table, only the matching dates are scanned."""
    return daily.filter(
        F.col("sale_date").between(date_literal(first), date_literal(last))
    )


def _aggregate_by_day(
    daily: DataFrame, *aggregates: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    return (
        daily.filter("sale_date IS NOT NULL").groupBy("sale_date", *by).agg(*aggregates)
    )


def kpi_cards(daily: DataFrame) -> DataFrame:
    """Return a single row of KPIs across all sales, including the latest month-over-month revenue growth."""
    monthly = daily.groupBy(
        F.trunc("sale_date", "month").alias("month"), "channel"
    ).agg(
        measures.total_revenue().alias("gross_revenue"),
        measures.total_units_sold().alias("units_sold"),
        measures.total_transactions().alias("num_transactions"),
        measures.gross_margin(),
    )
    with_age = monthly.withColumn(
        "age",
        F.max(month_index("month")).over(Window.partitionBy()) - month_index("month"),
    )
    kpis = with_age.agg(
        *measures.core_measures(),
        measures.online_revenue(),
        measures.online_revenue_share(),
        year_month(F.max("month")).alias("latest_month"),
        money_sum("if(age = 0, gross_revenue, NULL)").alias("latest"),
        money_sum("if(age = 1, gross_revenue, NULL)").alias("previous"),
    )
    return kpis.withColumn(
        "revenue_mom_pct", growth_rate(F.col("latest"), F.col("previous"))
    ).drop("latest", "previous")


def slice_core_measures(
    daily: DataFrame, regions: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the core measures by month, region and channel within a date range.

    ``region_rank`` is an attribute of the region dimension and is not affected by the date filter.
    """
    grouped = between(daily, first, last).groupBy(
        year_month("sale_date").alias("year_month"), "region", "channel"
    )
    totals = grouped.agg(*measures.core_measures())
    ranks = regions.select("region", F.col("revenue_rank").alias("region_rank"))
    return totals.join(ranks, "region").select(
        *totals.columns[:3], "region_rank", *totals.columns[3:]
    )


def revenue_over_time(daily: DataFrame) -> DataFrame:
    """Return revenue by trading day and channel."""
    return _aggregate_by_day(daily, measures.total_revenue(), by=("channel",))


def revenue_vs_margin(daily: DataFrame) -> DataFrame:
    """Return revenue, gross margin and margin rate for each trading day."""
    return _aggregate_by_day(
        daily,
        measures.total_revenue(),
        measures.gross_margin(),
        measures.gross_margin_pct(),
    )


def revenue_by_channel(daily: DataFrame) -> DataFrame:
    """Return revenue and revenue share for each channel.

    ``online_ratio`` is the online share as displayed in a visual filtered by channel. The numerator overrides
    the filter while the denominator respects it, so the ratio is 1 for Online and may exceed 1 for In-Store.
    """
    channels = daily.groupBy("channel").agg(
        measures.total_revenue(), measures.online_revenue()
    )
    return channels.withColumn(
        "all_channels", measures.window_total("total_revenue")
    ).select(
        "channel",
        "total_revenue",
        safe_ratio("total_revenue", "all_channels").alias("revenue_share"),
        safe_ratio(measures.window_total("online_revenue"), "total_revenue").alias(
            "online_ratio"
        ),
        format_percent(F.col("total_revenue"), F.col("all_channels")).alias(
            "share_label"
        ),
    )


def online_share_by_month(daily: DataFrame) -> DataFrame:
    """Return the online share of revenue by month and region."""
    return daily.groupBy(year_month("sale_date").alias("year_month"), "region").agg(
        measures.total_revenue(),
        measures.online_revenue(),
        measures.online_revenue_share().alias("online_share"),
    )


def top_bottom_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top and bottom ``n`` trading days by revenue, most extreme first, breaking ties by earliest date."""
    revenue = F.col("total_revenue")
    sort_keys = explode_records(
        [{"side": "top", "score": -revenue}, {"side": "bottom", "score": revenue}]
    )
    position = F.row_number().over(
        Window.partitionBy("side").orderBy("score", "sale_date")
    )
    scored_days = _aggregate_by_day(daily, measures.total_revenue()).select(
        "*", sort_keys
    )
    return scored_days.select(
        "side", position.alias("position"), "sale_date", revenue
    ).filter(F.col("position") <= n)


def smoothed_trend(daily: DataFrame, trading_days: int = 7) -> DataFrame:
    """Return daily totals with a moving average of revenue over ``trading_days``, excluding days without sales."""
    totals = _aggregate_by_day(
        daily,
        measures.total_revenue().alias("gross_revenue"),
        measures.total_transactions().alias("num_transactions"),
    )
    window = Window.orderBy("sale_date").rowsBetween(1 - trading_days, 0)
    return totals.withColumn(
        "smoothed_revenue",
        money_sum("gross_revenue", over=window) / F.count("*").over(window),
    )
