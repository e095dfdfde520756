"""Analyses of baskets, customers, discounts and returns, computed from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, margins, sketches
from tillhouse.functions.dates import year_month
from tillhouse.plans.model import SalesModel
from tillhouse.plans.silver import with_product


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together in stores more than once."""
    return baskets.affinity_pairs(SalesModel.over(spark, data_dir).store_sales)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that sell together, directly or transitively, into connected components."""
    return baskets.affinity_groups(product_affinity_pairs(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase-month cohort."""
    return customers.cohort_retention(SalesModel.over(spark, data_dir).sales)


def sales_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and exact customer counts for every combination of month, region, channel and category filters."""
    model = SalesModel.over(spark, data_dir)
    sales = with_product(model.sales, model.catalog, "category").withColumn(
        "year_month", year_month("sale_date")
    )
    return customers.slicer_totals(
        sales, ["year_month", "region", "channel", "category"]
    )


def online_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates and revenue net of returns, by category and sub-channel."""
    model = SalesModel.over(spark, data_dir)
    return margins.return_rates(model.online_sales, model.catalog)


def discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-store revenue and margin by category and discount level."""
    model = SalesModel.over(spark, data_dir)
    return margins.discount_margins(model.store_sales, model.catalog)


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress in-store line item quantity on discount for each category and sub-category."""
    model = SalesModel.over(spark, data_dir)
    return margins.discount_response(model.store_sales, model.catalog)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 28-day distinct customers per day and region."""
    return sketches.rolling_customers(SalesModel.over(spark, data_dir).sales)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per month, region and channel."""
    return sketches.order_value_percentiles(
        SalesModel.over(spark, data_dir).anonymous_sales
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that make up at least one percent of a region's sales, with estimated counts."""
    return sketches.best_sellers(SalesModel.over(spark, data_dir).anonymous_sales)
