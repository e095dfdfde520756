"""Datasets for the region dashboard, computed from tables at region or region-channel grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.labels import format_dollars
from tillhouse.functions.money import money_sum, safe_ratio
from tillhouse.operators.frames import explode_records
from tillhouse.plans.gold import region_row_number
from tillhouse.reports import measures
from tillhouse.schemas import CHANNELS


def revenue_ranks(daily: DataFrame) -> DataFrame:
    """Compute revenue and rank per region, avoiding the distinct counts of the full region table."""
    regions = daily.groupBy("region").agg(
        measures.total_revenue().alias("gross_revenue")
    )
    return regions.withColumn("revenue_rank", region_row_number())


def kpi_cards(regions: DataFrame) -> DataFrame:
    """Return a single row of regional KPIs."""
    return regions.withColumn(
        "above_average", measures.is_above_average("gross_revenue")
    ).agg(
        measures.regional_revenue(),
        F.count("*").alias("regions_covered"),
        F.count_if("above_average").alias("regions_above_average"),
        F.min_by("region", "revenue_rank").alias("top_region"),
        measures.avg_transaction_value(),
    )


def top_regions(regions: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` regions by revenue. ``bar_position`` ascends with revenue to match the plotting order."""
    top_n = regions.filter(F.col("revenue_rank") <= n).select(
        "region", "gross_revenue", "revenue_rank"
    )
    return top_n.withColumn(
        "bar_position", F.row_number().over(Window.orderBy(F.desc("revenue_rank")))
    )


def detail_table(regions: DataFrame) -> DataFrame:
    """Return revenue, share, rank (with ties), customer count and average transaction value for each region."""
    return regions.select(
        "region",
        F.col("gross_revenue").alias("regional_revenue"),
        measures.share_of_total("gross_revenue").alias("revenue_share"),
        measures.rank_with_ties("gross_revenue").alias("region_rank"),
        measures.is_above_average("gross_revenue").alias("above_average"),
        "num_transactions",
        "unique_customers",
        "avg_transaction_value",
        format_dollars(F.col("avg_transaction_value"), 2).alias("avg_value_label"),
    )


def channel_shares(channel_mix: DataFrame) -> DataFrame:
    """Return each channel's share of regional revenue. Channels without sales get a zero-filled row."""
    channel_totals = [
        money_sum(f"if(channel = '{name}', revenue, 0)").alias(name)
        for name in CHANNELS
    ]
    regions = channel_mix.groupBy("region").agg(
        money_sum("revenue").alias("total"), *channel_totals
    )
    rows = [
        {
            "channel": name,
            "revenue": F.col(name),
            "channel_share": safe_ratio(name, "total"),
        }
        for name in CHANNELS
    ]
    return regions.select("region", explode_records(rows))


def store_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate the sales fact table by store for the region drill-down. Stores without sales are zero-filled."""
    totals = (
        sales.filter("store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("num_transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    valid_stores = stores.filter("store_id IS NOT NULL").select(
        "store_id", "store_name", "store_type", "region"
    )
    return (
        valid_stores.join(totals, "store_id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in totals.columns[1:]})
        .withColumn("share_of_region", measures.share_of_total("revenue", "region"))
        .withColumn("rank_in_region", measures.rank_with_ties("revenue", "region"))
    )
