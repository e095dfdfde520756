"""Restate all published sales using the latest product and store snapshots, and report the impact."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.money import money_sum
from tillhouse.jobs.publish import SALES_FACT, publish_gold, invalidate_gold
from tillhouse.jobs.snapshots import CATALOG_SNAPSHOTS, STORE_SNAPSHOTS
from tillhouse.operators.frames import find_changed_keys, union_all
from tillhouse.plans.silver import (
    SALES_KEY,
    is_valid_region,
    unify_sales,
    with_product,
    with_store_region,
)
from tillhouse.schemas import IN_STORE, SALES_DATASETS
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.lake import Lake, distinct_partitions, partition_filter
from tillhouse.sources.merges import Merges, Rewrite
from tillhouse.sources.raw import Tables

RESTATEMENT_IMPACT_TABLE = "master_data_shifts"

_GRAIN = ("year_month", "region", "category")
_MEASURES = ("sales", "revenue", "cost")


def restate_masters(lake: Lake, deliveries: Tables) -> None:
    """Overwrite the silver master tables with the latest snapshots, then restate the sales fact and all gold tables.

    In-store sales take their store's current region. They are removed from the fact if the store no longer has a
    valid region, and restored if it gains one. A master table with no snapshot is left unchanged. The gold table
    ``master_data_shifts`` compares the totals before and after.

    Baseline totals are persisted first, so an interrupted run can be retried. After a successful run, rerunning with
    the same snapshots is a no-op. The checkpoint is stored in the fact's directory, so a full rebuild clears it.
    """
    snapshots = {
        source: source.latest(deliveries[source.export.deliveries])
        for source in (CATALOG_SNAPSHOTS, STORE_SNAPSHOTS)
    }
    step = "masters." + ".".join(
        str(snapshot.load_date) if snapshot else "kept"
        for snapshot in snapshots.values()
    )
    fact = Merges(lake.silver(SALES_FACT))
    baseline = lake.table("staging", f"{RESTATEMENT_IMPACT_TABLE}.before")
    checkpoint_path = f"{fact.table.path}/_restatement.json"
    checkpoint = files.read_metadata(lake.spark, checkpoint_path)
    if checkpoint == {"step": step, "finished": True}:
        return
    fact.finish_pending()
    if checkpoint is None or checkpoint["finished"]:
        baseline.replace(_published_totals(lake))
        files.write_note(lake.spark, checkpoint_path, {"step": step, "finished": False})

    def publish_impact() -> None:
        lake.gold(RESTATEMENT_IMPACT_TABLE).replace(
            compare_category_totals(baseline.read(), _published_totals(lake))
        )

    invalidate_gold(lake)
    run_concurrently(
        lake.spark,
        [
            partial(source.adopt, lake, snapshot)
            for source, snapshot in snapshots.items()
            if snapshot
        ],
    )
    fact.apply(partial(_plan_region_rewrite, lake), step)
    run_concurrently(lake.spark, [partial(publish_gold, lake), publish_impact])
    files.write_note(lake.spark, checkpoint_path, {"step": step, "finished": True})


def category_totals(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sales, revenue and cost per month, region and category, pre-aggregating before the catalog join."""
    product_totals = sales.groupBy(
        "product_id", F.trunc("sale_date", "month").alias("month"), "region"
    ).agg(
        F.count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        money_sum("total_amount").alias("revenue"),
    )
    enriched_df = with_product(
        product_totals, catalog, "category", "unit_cost"
    ).withColumn("year_month", year_month("month"))
    return enriched_df.groupBy(*_GRAIN).agg(
        F.sum("sales").alias("sales"),
        money_sum("revenue").alias("revenue"),
        money_sum("unit_cost", times="units").alias("cost"),
    )


def compare_category_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new :func:`category_totals` side by side. Missing measures default to 0."""
    versions = {"old": old, "new": new}
    combined_df = union_all(
        versions[version].withColumnsRenamed(
            {name: f"{version}_{name}" for name in _MEASURES}
        )
        for version in versions
    )
    columns = [f"{version}_{name}" for name in _MEASURES for version in versions]
    return combined_df.groupBy(*_GRAIN).agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in columns)
    )


def _published_totals(lake: Lake) -> DataFrame:
    return category_totals(
        lake.silver(SALES_FACT).read(), lake.silver("product_catalog").read()
    )


def _plan_region_rewrite(lake: Lake) -> Rewrite:
    """Plan a rewrite of only the date partitions in which sales are reassigned, removed or restored.

    A catalog-only change rewrites no partitions.
    """
    existing_df = lake.silver(SALES_FACT).read()
    stores = lake.silver("store_master").read()
    rebuilt_df = unify_sales(
        *(lake.silver(name).read() for name in SALES_DATASETS), stores
    )
    if "last_load_date" in existing_df.columns:
        # Upserted sales exist only in the fact and must still supersede their older versions in the cleansed feeds.
        upserted_df = _apply_current_regions(
            existing_df.filter("last_load_date IS NOT NULL"), stores
        )
        rebuilt_df = union_all(
            [rebuilt_df.join(upserted_df, list(SALES_KEY), "left_anti"), upserted_df]
        )
    region_counts = (
        sales.groupBy("sale_date", "store_id", "region").count()
        for sales in (existing_df, rebuilt_df)
    )
    changed_dates = distinct_partitions(
        find_changed_keys(*region_counts, ["sale_date"]), "sale_date"
    )
    return Rewrite(
        changed_dates,
        rebuilt_df.filter(partition_filter("sale_date", changed_dates)).select(
            existing_df.columns
        ),
    )


def _apply_current_regions(sales: DataFrame, stores: DataFrame) -> DataFrame:
    is_in_store = F.col("channel") == IN_STORE
    store_sales = with_store_region(
        sales.filter(is_in_store).drop("region"), stores
    ).filter(is_valid_region("region"))
    return sales.filter(~is_in_store).unionByName(store_sales)
