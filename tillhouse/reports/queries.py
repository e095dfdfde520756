"""Queries for each dashboard visual, computed from the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import gold
from tillhouse.plans.model import SalesModel
from tillhouse.reports import cards, periods, products, regions, sales
from tillhouse.session import checkpoint, materialize

# Default date slicer range.
SLICER_FIRST = date(2024, 10, 15)
SLICER_LAST = date(2025, 3, 31)


def sales_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, transactions, order value, margin, online share and latest month-over-month growth."""
    return sales.kpi_cards(SalesModel.over(spark, data_dir).daily_performance).drop(
        "online_revenue"
    )


def sales_star_slice(
    spark: SparkSession,
    data_dir: str,
    first: date = SLICER_FIRST,
    last: date = SLICER_LAST,
) -> DataFrame:
    """Return the five core measures by month, region and channel within a date range."""
    daily = checkpoint(SalesModel.over(spark, data_dir).daily_performance)
    return sales.slice_core_measures(daily, regions.revenue_ranks(daily), first, last)


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by channel."""
    return sales.revenue_over_time(SalesModel.over(spark, data_dir).daily_sales)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share for each channel."""
    return sales.revenue_by_channel(SalesModel.over(spark, data_dir).daily_sales)


def revenue_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with the gross margin rate."""
    return sales.revenue_vs_margin(SalesModel.over(spark, data_dir).daily_performance)


def online_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online share of revenue by month and region."""
    return sales.online_share_by_month(SalesModel.over(spark, data_dir).daily_sales)


def top_bottom_days(
    spark: SparkSession,
    data_dir: str,
    first: date = SLICER_FIRST,
    last: date = SLICER_LAST,
    n: int = 10,
) -> DataFrame:
    """Return the top and bottom ``n`` trading days by revenue within a date range."""
    daily = sales.between(SalesModel.over(spark, data_dir).daily_sales, first, last)
    return sales.top_bottom_days(daily, n)


def daily_trend_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with a moving average over the last seven trading days."""
    return sales.smoothed_trend(SalesModel.over(spark, data_dir).daily_sales)


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date and year-to-date revenue for each calendar day, region and channel."""
    return periods.revenue_to_date(
        SalesModel.over(spark, data_dir).daily_sales, ["region", "channel"]
    )


def revenue_rolling_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling revenue over seven calendar days for each day and region."""
    return periods.rolling_revenue(
        SalesModel.over(spark, data_dir).daily_sales, ["region"]
    )


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with the previous month, by region and channel."""
    return periods.month_over_month(
        SalesModel.over(spark, data_dir).daily_sales, ["region", "channel"]
    )


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with the same month of the previous year, by region."""
    return periods.year_over_year(
        SalesModel.over(spark, data_dir).daily_sales, ["region"]
    )


def time_measures_under_slicer(
    spark: SparkSession,
    data_dir: str,
    first: date = SLICER_FIRST,
    last: date = date(2025, 3, 20),
) -> DataFrame:
    """Return running totals and like-for-like comparisons for a date range at day, month and full-range grain."""
    return periods.time_measures(
        SalesModel.over(spark, data_dir).daily_sales,
        ["region", "channel"],
        (first, last),
    )


def product_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product revenue, units sold, revenue per customer and the revenue of the top ten product names."""
    return products.kpi_cards(SalesModel.over(spark, data_dir).products)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(SalesModel.over(spark, data_dir).product_revenues)


def top_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue, including ties, overall and per category."""
    return products.top_names(SalesModel.over(spark, data_dir).product_revenues)


def category_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and sub-category, with its share of the category and sub-category totals."""
    return products.category_treemap(SalesModel.over(spark, data_dir).product_revenues)


def category_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold, revenue share and rank for each category."""
    return products.category_ranks(SalesModel.over(spark, data_dir).product_revenues)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the remainder)."""
    return products.assign_abc_classes(
        gold.product_sales(SalesModel.over(spark, data_dir).anonymous_sales)
    )


def region_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, region count, above-average region count, top region and average transaction value."""
    return regions.kpi_cards(SalesModel.over(spark, data_dir).regions)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six regions by revenue with their bar chart positions."""
    return regions.top_regions(
        regions.revenue_ranks(SalesModel.over(spark, data_dir).daily_sales)
    )


def region_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, share, rank, customer count and average transaction value for each region."""
    return regions.detail_table(SalesModel.over(spark, data_dir).regions)


def region_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of regional revenue."""
    return regions.channel_shares(
        gold.regional_channel_mix(SalesModel.over(spark, data_dir).daily_sales)
    )


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue and customer count, with its share and rank within the region."""
    model = SalesModel.over(spark, data_dir)
    return regions.store_performance(model.sales, model.stores)


def dashboard_kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted labels for the ten KPI cards across the three dashboards."""
    model = SalesModel.over(spark, data_dir)
    sales_fact = materialize(
        model.sales.drop("store_id", "unit_price", "sub_channel"), "sales"
    )
    return cards.kpi_labels(
        sales.kpi_cards(gold.sales_performance_daily(sales_fact, model.catalog)),
        products.kpi_cards(gold.product_totals(sales_fact, model.catalog)),
        regions.kpi_cards(gold.regional_insights(sales_fact)),
    )
