"""Distinct customer metrics. These are non-additive, so they are computed directly from the sales fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, year_month
from tillhouse.functions.money import money_sum
from tillhouse.operators.frames import union_all
from tillhouse.session import checkpoint

#: Approximate maximum number of (customer, group) pairs that one task deduplicates.
PAIRS_PER_TASK = 1_000_000


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase-month cohort."""
    customer_months = (
        sales.filter("customer_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(money_sum("total_amount").alias("revenue"))
        # Each customer has at most one row per month here, so large customers do not skew the window.
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohorts = customer_months.groupBy(
        "cohort", (month_index("month") - month_index("cohort")).alias("months_since")
    ).agg(F.count("*").alias("active_customers"), money_sum("revenue").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohorts.select(
        year_month("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def slicer_totals(sales: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Compute totals and exact distinct customer counts for every grouping set of ``slicers``.

    ``cube`` with a distinct count would shuffle every sale once per grouping set. Instead, sales are pre-aggregated
    by customer and all slicers, which limits each customer to one row per finest-grain group. Sums are rolled up
    from those groups alone. Rows are repartitioned by customer once, and each task counts its customers in all
    grouping sets. Rows are exploded only after that shuffle, where Spark cannot estimate the growth, so the number
    of partitions is derived from a row count.
    """
    subsets = [
        [name for bit, name in enumerate(slicers) if mask >> bit & 1]
        for mask in range(2 ** len(slicers))
    ]

    def explode_subsets(df: DataFrame) -> DataFrame:
        masked_cols = {
            name: F.expr(f"if(getbit(mask, {bit}) = 1, {name}, NULL)")
            for bit, name in enumerate(slicers)
        }
        return df.withColumn(
            "mask", F.expr(f"explode(sequence(0, {len(subsets) - 1}))")
        ).withColumns(masked_cols)

    per_customer = checkpoint(
        sales.groupBy("customer_id", *slicers).agg(
            F.count("*").alias("num_sales"),
            F.sum("quantity").alias("units_sold"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    sums = [
        *(F.sum(name).alias(name) for name in ("num_sales", "units_sold")),
        money_sum("revenue").alias("revenue"),
    ]
    subtotals = explode_subsets(per_customer.groupBy(*slicers).agg(*sums))
    num_partitions = max(
        per_customer.count() * len(subsets) // PAIRS_PER_TASK + 1,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    customers = explode_subsets(
        per_customer.select("customer_id", *slicers).repartition(
            num_partitions, "customer_id"
        )
    ).distinct()
    counts = customers.groupBy("mask", *slicers).agg(
        F.count("customer_id").alias("customers")
    )
    totals = (
        union_all([subtotals, counts])
        .groupBy("mask", *slicers)
        .agg(*sums, F.expr("sum(customers) unique_customers"))
    )
    subset_labels = F.lit([",".join(subset) for subset in subsets])
    return totals.select(
        F.get(subset_labels, "mask").alias("grouped_by"), *totals.columns[1:]
    )
