"""Measures: reusable aggregate expressions that are valid under any filter and grouping.

>>> daily.where("region = 'North'").groupBy("channel").agg(total_revenue(), gross_margin_pct())

Each is aliased to its function name. Ratios are unrounded fractions, and 0 when the denominator is 0 or null.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_product, money_sum, safe_ratio
from tillhouse.schemas import ONLINE

# Measures on the daily fact table.


def total_revenue() -> Column:
    """Return total revenue after discounts."""
    return money_sum("gross_revenue").alias("total_revenue")


def total_units_sold() -> Column:
    """Return total units sold, excluding sales with an unknown quantity."""
    return F.sum("units_sold").alias("total_units_sold")


def total_transactions() -> Column:
    """Return the number of POS line items and online orders."""
    return F.sum("num_transactions").alias("total_transactions")


def avg_order_value() -> Column:
    """Return revenue per transaction."""
    return safe_ratio(total_revenue(), total_transactions()).alias("avg_order_value")


def gross_margin() -> Column:
    """Return total gross margin, excluding groups with an unknown cost."""
    return money_sum("gross_margin").alias("gross_margin")


def gross_margin_pct() -> Column:
    """Return gross margin as a fraction of total revenue."""
    return safe_ratio(gross_margin(), total_revenue()).alias("gross_margin_pct")


def online_revenue() -> Column:
    """Return revenue from the online channel, or 0 if there is none."""
    revenue = money_sum(f"if(channel = '{ONLINE}', gross_revenue, NULL)")
    return F.coalesce(revenue, F.lit(0)).alias("online_revenue")


def online_revenue_share() -> Column:
    """Return the online channel's share of total revenue."""
    return safe_ratio(online_revenue(), total_revenue()).alias("online_revenue_share")


def core_measures() -> list[Column]:
    """Return the five measures shared by all sales visuals."""
    return [
        total_revenue(),
        total_units_sold(),
        total_transactions(),
        avg_order_value(),
        gross_margin_pct(),
    ]


# Measures on the product table.


def product_revenue() -> Column:
    """Return total revenue across products."""
    return money_sum("revenue").alias("product_revenue")


def product_units_sold() -> Column:
    """Return total units sold across products."""
    return F.sum("units_sold").alias("product_units_sold")


def summed_customers() -> Column:
    """Sum per-product customer counts. Not a distinct count: a customer counts once for each product bought."""
    return F.sum("unique_customers").alias("summed_customers")


def revenue_per_customer() -> Column:
    """Return average revenue per customer-product pair."""
    return safe_ratio(product_revenue(), summed_customers()).alias(
        "revenue_per_customer"
    )


# Measures on the region table.


def regional_revenue() -> Column:
    """Return total revenue across regions."""
    return money_sum("gross_revenue").alias("regional_revenue")


def avg_transaction_value() -> Column:
    """Return the unweighted mean of the regions' average transaction values."""
    column = "avg_transaction_value"
    return F.try_divide(money_sum(column), F.count(column)).alias(column)


# Window functions across the rows of a visual. These are intended for data already aggregated to one row per
# region, category or similar; use ``operators.ranking`` for groups that grow with the data.


def window_total(amount_column: str, *partition_by: str) -> Column:
    """Sum ``amount_column`` over each window partition."""
    return money_sum(amount_column, over=Window.partitionBy(*partition_by))


def share_of_total(amount_column: str, *partition_by: str) -> Column:
    """Return each row's share of :func:`window_total`."""
    return safe_ratio(amount_column, window_total(amount_column, *partition_by))


def rank_with_ties(amount_column: str, *partition_by: str) -> Column:
    """Rank rows by descending amount within each partition. Ties share a rank and leave gaps."""
    return F.rank().over(
        Window.partitionBy(*partition_by).orderBy(F.desc(amount_column))
    )


def is_above_average(amount_column: str) -> Column:
    """Return whether a row's amount is strictly above the mean of all rows, cross-multiplying to avoid division."""
    return money_product(amount_column, "count(*) OVER ()") > window_total(
        amount_column
    )
