"""Approximate aggregates from mergeable sketches, for metrics whose exact computation would shuffle every sale.

Each sketch has a fixed size and is built before the shuffle, however many rows its group has.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.operators.calendar import fill_gaps

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_REGISTER_BITS = 14
# A percentile's rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def rolling_customers(sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Count identified sales and estimate distinct customers over the last ``window_days``, per date and region."""
    per_day = (
        sales.filter("sale_date IS NOT NULL")
        .groupBy(F.col("sale_date").alias("calendar_date"), "region")
        .agg(
            F.count("customer_id").alias("sales"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("region")
        .orderBy("calendar_date")
        .rowsBetween(1 - window_days, 0)
    )
    return fill_gaps(per_day, ["region"], "calendar_date").select(
        "calendar_date",
        "region",
        F.coalesce(F.sum("sales").over(rolling_window), F.lit(0)).alias(
            "identified_sales"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "unique_customers"
        ),
    )


def order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of sale amounts per month, region and channel."""
    percentiles = F.percentile_approx(
        "total_amount", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    monthly_stats = sales.groupBy(
        F.trunc("sale_date", "month").alias("year_month"), "region", "channel"
    ).agg(
        F.count("*").alias("num_sales"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        F.max("total_amount").alias("max_amount"),
    )
    return monthly_stats.withColumn("year_month", year_month("year_month"))


def best_sellers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product with at least ``min_share`` of its region's sales, and none with under half that share.

    A frequent-items sketch of m counters has an error of at most 3.5 / m of the rows. It is sized for an error of
    a quarter of ``min_share``, and a product is included if its estimated share reaches three quarters of it.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    share_threshold = min_share * 3 / 4
    per_region = (
        sales.filter("product_id IS NOT NULL")
        .groupBy("region")
        .agg(
            F.count("*").alias("region_sales"),
            F.expr(
                f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {num_counters}) AS frequent"
            ),
        )
    )
    estimates = per_region.selectExpr(
        "region", "inline(frequent) AS (product_id, estimated_sales)", "region_sales"
    )
    return estimates.filter(
        F.col("estimated_sales") >= F.col("region_sales") * share_threshold
    )
