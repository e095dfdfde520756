"""Gold report tables, aggregated from the sales fact and the silver catalog.

The fact has one row per channel and sale id. Within a channel, transactions are therefore counted as rows;
only groups that span both channels require a distinct count.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.money import money_difference, money_sum, rounded_ratio
from tillhouse.operators.calendar import build_calendar
from tillhouse.operators.dedupe import Materializer, build_duplicate_key_filter
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import flag_by_filter
from tillhouse.operators.ranking import with_row_number
from tillhouse.plans.silver import with_product

DAILY_GRAIN = ("sale_date", "region", "channel")

#: Maximum row count at which the product cost lookup is broadcast.
MAX_BROADCAST_COSTS = 1_000_000


def _channel_totals() -> list[Column]:
    return [
        F.count("*").alias("num_transactions"),
        F.sum("quantity").alias("units_sold"),
        money_sum("total_amount").alias("gross_revenue"),
    ]


def daily_sales(sales: DataFrame) -> DataFrame:
    """Compute the columns of :func:`sales_performance_daily` that do not require a catalog join."""
    return sales.groupBy(*DAILY_GRAIN).agg(*_channel_totals())


def with_margin_and_order_value(totals: DataFrame) -> DataFrame:
    """Add the daily fact's non-additive measures, gross margin and average order value, rounded to cents."""
    return totals.withColumns(
        {
            "gross_margin": F.round(money_difference("gross_revenue", "total_cost"), 2),
            "avg_order_value": rounded_ratio("gross_revenue", "num_transactions", 2),
        }
    )


def product_costs(catalog: DataFrame) -> DataFrame:
    """Select unit costs from a materialized catalog, with a join hint that avoids sorting the sales fact."""
    costs = catalog.select("product_id", "unit_cost")
    return costs.hint(
        "broadcast" if costs.count() <= MAX_BROADCAST_COSTS else "shuffle_hash"
    )


def sales_performance_daily(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate transactions, units, revenue, cost, margin and average order value by day, region and channel.

    Sales with an unknown cost contribute revenue but no cost. Undated sales are grouped under a null date.
    """
    daily_groups = with_product(sales, catalog, "unit_cost").groupBy(*DAILY_GRAIN)
    total_cost = money_sum("unit_cost", times="quantity").alias("total_cost")
    return with_margin_and_order_value(daily_groups.agg(*_channel_totals(), total_cost))


def sales_performance_monthly(daily: DataFrame) -> DataFrame:
    """Roll up the daily fact to transactions, units and revenue by month, region and channel."""
    return daily.groupBy(
        year_month("sale_date").alias("year_month"), "region", "channel"
    ).agg(
        F.sum("num_transactions").alias("num_transactions"),
        F.sum("units_sold").alias("units_sold"),
        money_sum("gross_revenue").alias("gross_revenue"),
    )


def _units_and_revenue() -> list[Column]:
    return [
        F.sum("quantity").alias("units_sold"),
        money_sum("total_amount").alias("revenue"),
    ]


def product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue for each product sold."""
    return sales.groupBy("product_id").agg(*_units_and_revenue())


def with_product_details(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join categories and names onto per-product totals. Joining after aggregation avoids skew from best sellers."""
    enriched = with_product(totals, catalog, "category", "sub_category", "product_name")
    return enriched.select(
        "category", "sub_category", "product_id", "product_name", *totals.columns[1:]
    )


def flag_shared_id_candidates(sales: DataFrame) -> DataFrame:
    """Add ``id_may_be_shared`` to a materialized fact, set to false for ids outside every other channel's range.

    Those ids are unique, so the report tables count their rows instead of shuffling them for a distinct count.
    """
    id_ranges = sales.groupBy("channel").agg(
        F.min("sale_id").alias("first"), F.max("sale_id").alias("last")
    )
    in_overlap = F.lit(False)
    for left, right in combinations(id_ranges.filter("first IS NOT NULL").collect(), 2):
        in_overlap |= F.col("sale_id").between(left.first, left.last) & F.col(
            "sale_id"
        ).between(right.first, right.last)
    return sales.withColumn("id_may_be_shared", in_overlap)


def unflag_unique_ids(flagged_sales: DataFrame, store: Materializer) -> DataFrame:
    """Narrow the flag from :func:`flag_shared_id_candidates` to an approximate set of duplicate ids.

    Requires a single shuffle of only the ids.
    """
    duplicate_filter = store(
        build_duplicate_key_filter(
            flagged_sales.filter("id_may_be_shared"), F.col("sale_id")
        ),
        "shared-ids",
    )
    return flag_by_filter(
        flagged_sales, duplicate_filter, ["sale_id"], "id_may_be_shared"
    )


def _with_distinct_counts(
    sales: DataFrame, by: str, ids: str, *totals: Column
) -> DataFrame:
    """Group by ``by`` and compute ``totals``, the distinct sale id count (named by ``ids``) and ``unique_customers``.

    A materialized fact is scanned once for each of the three, because a single aggregation would triple its rows
    and widen them with the columns for all the totals.
    """
    distinct_ids = F.count_distinct("sale_id").alias(ids)
    distinct_customers = F.count_distinct("customer_id").alias("unique_customers")
    if "id_may_be_shared" not in sales.columns:
        return sales.groupBy(by).agg(*totals, distinct_ids, distinct_customers)
    base_totals = sales.groupBy(by).agg(*totals, F.count("sale_id").alias(ids))
    candidate_groups = sales.filter("id_may_be_shared AND sale_id IS NOT NULL").groupBy(
        by, "sale_id"
    )
    duplicate_adjustments = candidate_groups.agg((1 - F.count("*")).alias(ids)).filter(
        f"{ids} < 0"
    )
    customer_counts = (
        sales.filter("customer_id IS NOT NULL").groupBy(by).agg(distinct_customers)
    )
    groups = union_all([base_totals, duplicate_adjustments, customer_counts]).groupBy(
        by
    )
    return groups.agg(
        *(F.max(name).alias(name) for name in base_totals.columns[1:-1]),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in (ids, "unique_customers")
        ),
    )


def product_totals(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute :func:`product_trends` without the rank column."""
    return with_product_details(
        _with_distinct_counts(sales, "product_id", "num_orders", *_units_and_revenue()),
        catalog,
    )


def product_ranking_order() -> list[Column]:
    """Return the sort order for all product rankings: revenue descending, then product id ascending."""
    return [F.desc("revenue"), F.asc_nulls_last("product_id")]


def product_trends(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate units, revenue, orders and customers for each product sold, ranked by revenue within its category."""
    ranked = with_row_number(
        product_totals(sales, catalog),
        product_ranking_order(),
        "rank_in_category",
        ["category"],
    )
    return ranked.withColumn("rank_in_category", F.col("rank_in_category").cast("int"))


def category_trends_monthly(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate units and revenue by month and category.

    Pre-aggregates by product and month so that best sellers do not skew the catalog join.
    """
    month = F.trunc("sale_date", "month").alias("month")
    monthly_product_sales = sales.groupBy("product_id", month).agg(
        *_units_and_revenue()
    )
    return (
        with_product(monthly_product_sales, catalog, "category")
        .groupBy("month", "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            year_month("month").alias("year_month"), "category", "units_sold", "revenue"
        )
    )


def regional_insights(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, customers, units, revenue and average transaction value by region, ranked by revenue."""
    totals = [
        F.sum("quantity").alias("units_sold"),
        money_sum("total_amount").alias("gross_revenue"),
    ]
    region_totals = _with_distinct_counts(
        sales, "region", "num_transactions", *totals, F.count("*").alias("sales")
    ).select(
        "region",
        "num_transactions",
        "unique_customers",
        "units_sold",
        "gross_revenue",
        "sales",
    )
    avg_value = rounded_ratio("gross_revenue", "sales", 2)
    return region_totals.withColumns(
        {"avg_transaction_value": avg_value, "revenue_rank": region_row_number()}
    ).drop("sales")


def region_row_number() -> Column:
    """Rank regions by descending ``gross_revenue``, breaking ties by name. Expects one row per region."""
    return F.row_number().over(Window.orderBy(F.desc("gross_revenue"), "region"))


def regional_channel_mix(daily: DataFrame) -> DataFrame:
    """Roll up the daily fact to revenue and transactions by region and channel."""
    return daily.groupBy("region", "channel").agg(
        money_sum("gross_revenue").alias("revenue"),
        F.sum("num_transactions").alias("num_transactions"),
    )


def dim_date(sales: DataFrame) -> DataFrame:
    """Build a contiguous date dimension spanning the ``sale_date`` range of the sales fact or a daily table."""
    date_col = "calendar_date"
    return build_calendar(sales, "sale_date", date_col).withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "year_month": year_month(date_col),
        }
    )
