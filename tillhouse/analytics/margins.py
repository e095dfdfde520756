"""Impact of discounts and returns on revenue, by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_difference, money_sum, safe_ratio
from tillhouse.plans.silver import with_product


def return_rates(online_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute return rate and net revenue per category and sub-channel. Unknown flags do not count as returns."""
    count_cols = ("num_orders", "flagged_orders", "returned_orders")
    per_product = online_sales.groupBy(
        "product_id", F.col("channel").alias("sub_channel")
    ).agg(
        F.expr("count(*) AS num_orders"),
        F.expr("count_if(is_returned IN (0, 1)) AS flagged_orders"),
        F.expr("count_if(is_returned = 1) AS returned_orders"),
        money_sum("order_total").alias("gross_revenue"),
        money_sum("if(is_returned = 1, 0, order_total)").alias("net_revenue"),
    )
    return (
        with_product(per_product, catalog, "category")
        .groupBy("category", "sub_channel")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            safe_ratio(F.sum("returned_orders"), F.sum("flagged_orders")).alias(
                "return_rate"
            ),
            money_sum("gross_revenue").alias("gross_revenue"),
            money_sum("net_revenue").alias("net_revenue"),
        )
    )


def discount_margins(store_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute revenue and margin per category and discount level. Margin excludes line items of unknown cost."""
    line_items = with_product(store_sales, catalog, "category", "unit_cost")
    totals = line_items.groupBy("category", "discount_pct").agg(
        F.count("*").alias("num_lines"),
        money_sum("total_amount").alias("revenue"),
        money_sum("if(quantity IS NULL OR unit_cost IS NULL, 0, total_amount)").alias(
            "costed_revenue"
        ),
        F.coalesce(money_sum("unit_cost", times="quantity"), F.lit(0)).alias("cost"),
    )
    margins = totals.withColumn(
        "gross_margin", money_difference("costed_revenue", "cost")
    ).drop("cost")
    return margins.withColumn(
        "gross_margin_pct", safe_ratio("gross_margin", "costed_revenue")
    )


def discount_response(store_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a linear regression of quantity on discount per category and sub-category; null if discount is constant."""
    line_items = store_sales.filter(
        "quantity IS NOT NULL AND discount_pct BETWEEN 0 AND 100"
    )
    discount_varies = F.min("discount_pct") < F.max("discount_pct")
    return (
        with_product(line_items, catalog, "category", "sub_category")
        .groupBy("category", "sub_category")
        .agg(
            F.count("*").alias("num_lines"),
            F.when(discount_varies, F.regr_intercept("quantity", "discount_pct")).alias(
                "intercept"
            ),
            F.when(discount_varies, F.regr_slope("quantity", "discount_pct")).alias(
                "slope"
            ),
        )
    )
