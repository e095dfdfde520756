"""Backfills that replay the tables in ``data_dir`` through a streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.publish import publish_cleansed
from tillhouse.schemas import SALES_DATASETS
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import SourceTables
from tillhouse.streaming import jobs
from tillhouse.streaming.sources import run_available_now, replay_as_stream


def _replay_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_as_stream(SourceTables(spark, data_dir, declared=True), name)


def stream_pos_exports_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream POS exports into bronze and return the ingested and rejected row counts per file."""
    lake = Lake.scratch(spark)
    run_available_now(
        jobs.land_till_exports(
            _replay_source_table(spark, data_dir, "pos_export_files"), lake
        )
    )
    return jobs.summarize_ingested_pos_files(lake)


def stream_silver_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed POS lines, with duplicates removed and corrections applied across batches."""
    lake = Lake.scratch(spark)
    run_available_now(
        jobs.maintain_store_sales(
            _replay_source_table(spark, data_dir, "store_sales"), lake
        )
    )
    return jobs.get_live_store_sales(lake).read()


def stream_sales_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales fact table, built incrementally from both sales streams."""
    lake = Lake.scratch(spark)
    dimensions = ("product_catalog", "store_master")
    setup_tasks = [
        partial(_replay_source_table, spark, data_dir, name) for name in SALES_DATASETS
    ]
    setup_tasks += [
        partial(publish_cleansed, lake, SourceTables(spark, data_dir), name)
        for name in dimensions
    ]
    pos_df, orders_df, *_ = run_concurrently(spark, setup_tasks)
    run_available_now(
        jobs.maintain_daily_fact(
            pos_df, orders_df, *(lake.silver(name).read() for name in dimensions), lake
        )
    )
    return lake.gold(jobs.LIVE_DAILY_FACT).read()


def stream_order_pages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online orders, units and revenue by hour and region from streamed order API pages."""
    lake = Lake.scratch(spark)
    run_available_now(
        jobs.maintain_hourly_orders(
            _replay_source_table(spark, data_dir, "order_api_pages"), lake
        )
    )
    return lake.gold(jobs.HOURLY_ORDERS).read()


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly percentage of each store's POS lines that violate a cleansing rule."""
    lake = Lake.scratch(spark)
    run_available_now(
        jobs.monitor_store_quality(
            _replay_source_table(spark, data_dir, "store_sales"), lake
        )
    )
    return lake.gold(jobs.STORE_MONITOR).read()
