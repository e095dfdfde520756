"""Queries that compute each silver and gold table from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import gold, silver
from tillhouse.plans.model import SalesModel
from tillhouse.plans.quarantine import count_outcomes, build_quarantine
from tillhouse.sources.raw import SourceTables


def typed_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw in-store sale with typed values and a count of the fields that failed to parse."""
    return silver.parse_rows(
        SourceTables(spark, data_dir)["store_sales"], silver.STORE_SALES
    )


def silver_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid in-store sales with missing totals filled in, deduplicated by transaction id."""
    return SalesModel.over(spark, data_dir).store_sales


def silver_online_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid online orders, deduplicated by order id."""
    return SalesModel.over(spark, data_dir).online_sales


def silver_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced products with standardised categories, deduplicated by product id."""
    return SalesModel.over(spark, data_dir).catalog


def silver_store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with trimmed regions, deduplicated by store id."""
    return SalesModel.over(spark, data_dir).stores


def sales_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of sales from both channels, each with a valid region."""
    return SalesModel.over(spark, data_dir).sales


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table enriched with product attributes and line cost."""
    model = SalesModel.over(spark, data_dir)
    return silver.enrich_sales(model.sales, model.catalog)


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and the rows rejected by each cleansing rule, per source."""
    raw = SourceTables(spark, data_dir)
    return count_outcomes(raw, build_quarantine(raw))


def sales_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units, revenue, cost, margin and order value by day, region and channel."""
    return SalesModel.over(spark, data_dir).daily_performance


def sales_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, units and revenue by month, region and channel."""
    return gold.sales_performance_monthly(SalesModel.over(spark, data_dir).daily_sales)


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, orders and customers by product, ranked within each category."""
    model = SalesModel.over(spark, data_dir)
    return gold.product_trends(model.sales, model.catalog)


def category_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue by month and category."""
    model = SalesModel.over(spark, data_dir)
    return gold.category_trends_monthly(model.anonymous_sales, model.catalog)


def regional_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, customers, units, revenue and average sale value by region, ranked by revenue."""
    return SalesModel.over(spark, data_dir).regions


def regional_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transactions by region and channel."""
    return gold.regional_channel_mix(SalesModel.over(spark, data_dir).daily_sales)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with one row per day from the first sale to the last."""
    return gold.dim_date(SalesModel.over(spark, data_dir).anonymous_sales)
