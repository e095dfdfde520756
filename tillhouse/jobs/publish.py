"""Rebuild the silver layer from raw tables, and the gold layer from the published silver tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.dedupe import Materializer
from tillhouse.operators.frames import count_table_rows, union_all
from tillhouse.plans import gold
from tillhouse.plans.quarantine import validate_all_sources, build_quarantine
from tillhouse.plans.silver import CLEANSING_SPECS, unify_sales
from tillhouse.schemas import DATASETS, SALES_DATASETS
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import Tables

SALES_FACT = "sales_unified"
DAILY_FACT = "sales_performance_daily"
QUARANTINE = "dq_quarantine"
SILVER_TABLES = (*DATASETS, SALES_FACT)

_BUILDERS_FROM_SILVER = {
    DAILY_FACT: lambda sales, catalog: gold.sales_performance_daily(
        sales, gold.product_costs(catalog)
    ),
    "product_trends": gold.product_trends,
    "category_trends_monthly": gold.category_trends_monthly,
    "regional_insights": lambda sales, catalog: gold.regional_insights(sales),
}
_BUILDERS_FROM_DAILY_FACT = {
    "sales_performance_monthly": gold.sales_performance_monthly,
    "regional_channel_mix": gold.regional_channel_mix,
}
GOLD_TABLES = (*_BUILDERS_FROM_SILVER, *_BUILDERS_FROM_DAILY_FACT)

#: Unique key columns of each gold table. Keys are compared with null-safe equality.
GOLD_KEYS = {
    DAILY_FACT: gold.DAILY_GRAIN,
    "product_trends": ("product_id",),
    "category_trends_monthly": ("year_month", "category"),
    "regional_insights": ("region",),
    "sales_performance_monthly": ("year_month", "region", "channel"),
    "regional_channel_mix": ("region", "channel"),
}


def mark_stale(lake: Lake) -> None:
    """Mark all gold tables as stale. Call this before modifying the sales fact."""
    for name in GOLD_TABLES:
        lake.gold(name).mark_stale()


def find_stale_tables(lake: Lake) -> list[str]:
    """Return the names of the gold tables that are out of sync with the sales fact."""
    return [name for name in GOLD_TABLES if lake.gold(name).is_stale()]


def invalidate_gold(lake: Lake) -> None:
    """Make the gold tables unreadable until rebuilt. Call this before a change that cannot be applied incrementally."""
    for name in GOLD_TABLES:
        lake.gold(name).withdraw()


def create_staging_store(lake: Lake) -> Materializer:
    """Return a materializer that stages intermediate results in the lake, reusing directories across runs."""
    return lambda df, name: lake.stage(name, df)


def publish_cleansed(lake: Lake, raw: Tables, dataset: str) -> None:
    """Cleanse one source dataset and overwrite its silver table."""
    lake.silver(dataset).replace(CLEANSING_SPECS[dataset].clean(raw[dataset]))


def publish_quarantine(lake: Lake, raw: Tables) -> None:
    """Overwrite the quarantine table with the rejected raw rows."""
    lake.silver(QUARANTINE).replace(build_quarantine(raw))


def publish_silver(lake: Lake, raw: Tables) -> None:
    """Overwrite the four cleansed tables, the sales fact and the quarantine table."""
    publish_silver_and_gold(lake, raw, gold_tables=())


def publish_silver_and_gold(
    lake: Lake, raw: Tables, gold_tables: Collection[str] = GOLD_TABLES
) -> None:
    """Invalidate the existing gold tables, overwrite silver, then rebuild ``gold_tables``.

    Each raw row is parsed once, and the result is reused for its cleansed table, the sales fact and the quarantine.
    """
    validation_results = validate_all_sources(raw, create_staging_store(lake))
    tables = {
        dataset: result.silver() for dataset, result in validation_results.items()
    }
    tables[SALES_FACT] = unify_sales(
        tables["store_sales"], tables["online_sales"], tables["store_master"]
    )
    tables[QUARANTINE] = union_all(
        result.quarantined() for result in validation_results.values()
    )
    invalidate_gold(lake)
    run_concurrently(
        lake.spark,
        [partial(lake.silver(name).replace, df) for name, df in tables.items()],
    )
    if gold_tables:
        publish_gold(lake, gold_tables)


def publish_gold(lake: Lake, tables: Collection[str] = GOLD_TABLES) -> None:
    """Overwrite the given gold tables. Rollups read the daily fact to avoid rescanning all sales."""
    unknown = set(tables) - set(GOLD_TABLES)
    if unknown:
        raise ValueError(f"No such gold tables: {', '.join(sorted(unknown))}")
    sales, catalog = (
        lake.silver(SALES_FACT).read(),
        lake.silver("product_catalog").read(),
    )
    if "product_trends" in tables or "regional_insights" in tables:
        sales = gold.unflag_unique_ids(
            gold.flag_shared_id_candidates(sales), create_staging_store(lake)
        )
    rollup_tables = [name for name in _BUILDERS_FROM_DAILY_FACT if name in tables]
    if rollup_tables and DAILY_FACT in find_stale_tables(lake):
        tables = {*tables, DAILY_FACT}

    def write_table(name: str, df: DataFrame) -> None:
        lake.gold(name).replace(df)
        lake.gold(name).mark_current()

    def publish_rollup(name: str) -> None:
        write_table(name, _BUILDERS_FROM_DAILY_FACT[name](lake.gold(DAILY_FACT).read()))

    def publish_aggregate(name: str) -> None:
        if name in tables:
            write_table(name, _BUILDERS_FROM_SILVER[name](sales, catalog))
        if name == DAILY_FACT:
            run_concurrently(
                lake.spark,
                [partial(publish_rollup, rollup_name) for rollup_name in rollup_tables],
            )

    run_concurrently(
        lake.spark, [partial(publish_aggregate, name) for name in _BUILDERS_FROM_SILVER]
    )


def silver_summary(lake: Lake, raw: Tables) -> DataFrame:
    """Return the raw, clean and dropped row counts for each silver table."""
    sources = {name: raw[name] for name in DATASETS}
    sources[SALES_FACT] = union_all(raw[name].select() for name in SALES_DATASETS)
    targets = {name: lake.silver(name).read() for name in SILVER_TABLES}
    return (
        union_all(
            [
                count_table_rows(sources, "table_name", "raw_rows"),
                count_table_rows(targets, "table_name", "clean_rows"),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.sum("raw_rows").alias("raw_rows"), F.sum("clean_rows").alias("clean_rows")
        )
        .withColumn("rows_dropped", F.col("raw_rows") - F.col("clean_rows"))
    )


def report_summary(name: str, df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with a gold table's name, row count, total revenue and any ``extra_aggs``."""
    revenue = money_sum("revenue" if "revenue" in df.columns else "gross_revenue")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(revenue, F.lit(0)).alias("revenue"),
        *extra_aggs,
    )


def gold_summary(lake: Lake) -> DataFrame:
    """Return the row count and revenue of each published gold table. Revenue totals match if no sales were lost."""
    return union_all(
        report_summary(name, lake.gold(name).read()) for name in GOLD_TABLES
    )
