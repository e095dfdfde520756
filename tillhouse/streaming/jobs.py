"""Streaming jobs whose output is independent of batch boundaries, arrival order and restarts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import truncate_to_utc_hour, week_start
from tillhouse.functions.money import split_money_components
from tillhouse.operators.frames import union_all
from tillhouse.plans import gold, silver
from tillhouse.plans.quarantine import find_rule_violations
from tillhouse.plans.silver import ONLINE_SALES, STORE_SALES
from tillhouse.quality.checks import failure_rate_pct, check_status
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import Bronze, load_dates
from tillhouse.sources.csv_exports import POS_EXPORTS
from tillhouse.sources.json_pages import ORDER_PAGES
from tillhouse.sources.lake import Lake, Table
from tillhouse.streaming.state import RunningTotals, for_each_batch
from tillhouse.streaming.survivors import DeduplicatedTable

LIVE_STORE_SALES = "store_sales_live"
LIVE_DAILY_FACT = "sales_performance_daily_live"
HOURLY_ORDERS = "online_sales_hourly"
STORE_MONITOR = "dq_store_monitor"


def get_batch_partitioned_table(lake: Lake, *segments: str) -> Table:
    """Return a table partitioned by micro-batch ID."""
    return lake.table(*segments, partition_by="batch_id")


def land_till_exports(exports: DataFrame, lake: Lake) -> DataStreamWriter:
    """Ingest POS exports into bronze by load date as they arrive, and record the ingested files in a manifest."""
    bronze = Bronze(lake, POS_EXPORTS)
    manifest = get_batch_partitioned_table(lake, "bronze", "till_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = POS_EXPORTS.own_files(batch_df)
        ingest_tasks = [
            partial(bronze.land, files_df, load_date, batch_id)
            for load_date in load_dates(files_df)
        ]
        run_concurrently(lake.spark, ingest_tasks)
        manifest.append(files_df.select("file_id", "load_date", "file_path"), batch_id)

    return for_each_batch(exports, lake, "till_exports", process_batch)


def summarize_ingested_pos_files(lake: Lake) -> DataFrame:
    """Return each streamed POS export file with its counts of ingested and rejected rows in bronze."""
    files_df = (
        get_batch_partitioned_table(lake, "bronze", "till_files")
        .read()
        .drop("batch_id")
    )
    bronze = Bronze(lake, POS_EXPORTS)
    loads = load_dates(files_df)
    for name, df in {
        "rows_landed": bronze.read(loads),
        "rejects": bronze.rejects(loads),
    }.items():
        files_df = files_df.join(
            df.groupBy("file_id").agg(F.count("*").alias(name)), "file_id", "left"
        ).fillna({name: 0})
    return files_df


def get_live_store_sales(lake: Lake) -> DeduplicatedTable:
    """Return the table of cleansed POS lines maintained by :func:`maintain_store_sales`."""
    return DeduplicatedTable(lake, ("silver", LIVE_STORE_SALES), STORE_SALES)


def maintain_store_sales(till_lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert cleansed POS lines into silver and quarantine the lines that violate a rule."""
    table = get_live_store_sales(lake)
    quarantine = get_batch_partitioned_table(lake, "silver", "dq_quarantine_live")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_rejects = partial(
            quarantine.append, find_rule_violations(batch_df, STORE_SALES), batch_id
        )
        run_concurrently(
            lake.spark, [partial(table.record, batch_df, batch_id), write_rejects]
        )

    return for_each_batch(till_lines, lake, LIVE_STORE_SALES, process_batch)


def maintain_daily_fact(
    till_lines: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    stores: DataFrame,
    lake: Lake,
) -> DataStreamWriter:
    """Incrementally update the daily sales fact table from both raw sales streams.

    A superseded sale is retracted using the cost and region from the silver ``catalog`` and ``stores``, so these
    must not change for the lifetime of the job's state.
    """
    amounts = {
        "gross_revenue": split_money_components("total_amount"),
        "total_cost": split_money_components("unit_cost", "quantity"),
    }
    totals = RunningTotals(lake, LIVE_DAILY_FACT, gold.DAILY_GRAIN, amounts)
    streams = {STORE_SALES.dataset: till_lines, ONLINE_SALES.dataset: orders}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_dataset(dataset: str) -> DataFrame:
            raw_df = batch_df.filter(F.col("dataset") == dataset).select(
                streams[dataset].columns
            )
            dedup_table = DeduplicatedTable(
                lake,
                ("streams", LIVE_DAILY_FACT, dataset),
                silver.CLEANSING_SPECS[dataset],
            )
            return dedup_table.record(raw_df, batch_id)

        change_dfs = run_concurrently(
            lake.spark, [partial(upsert_dataset, dataset) for dataset in streams]
        )
        sales_df = silver.with_product(
            silver.unify_sales(*change_dfs, stores, carrying=["weight"]),
            catalog,
            "unit_cost",
        )
        daily_df = totals.add(sales_df, batch_id).withColumnRenamed(
            "rows", "num_transactions"
        )
        lake.gold(LIVE_DAILY_FACT).replace(gold.with_margin_and_order_value(daily_df))

    combined_df = union_all(
        stream.withColumn("dataset", F.lit(dataset))
        for dataset, stream in streams.items()
    )
    return for_each_batch(combined_df, lake, LIVE_DAILY_FACT, process_batch)


def maintain_hourly_orders(pages: DataFrame, lake: Lake) -> DataStreamWriter:
    """Aggregate order pages into orders, units and revenue by UTC hour and region, deduplicating refetched orders."""
    dedup_table = DeduplicatedTable(
        lake, ("streams", HOURLY_ORDERS, ONLINE_SALES.dataset), ONLINE_SALES
    )
    totals = RunningTotals(
        lake,
        HOURLY_ORDERS,
        ("hour_start", "region"),
        {"revenue": split_money_components("order_total")},
    )
    rejects_table = get_batch_partitioned_table(
        lake, "bronze", "rejects", "order_pages_live"
    )

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = dedup_table.record(ORDER_PAGES.rows(batch_df), batch_id)
        orders_df = changes_df.filter(
            F.col("order_ts").isNotNull() & silver.is_valid_region("shipping_region")
        ).select(
            truncate_to_utc_hour("order_ts").alias("hour_start"),
            F.col("shipping_region").alias("region"),
            "quantity",
            "order_total",
            "weight",
        )
        lake.gold(HOURLY_ORDERS).replace(
            totals.add(orders_df, batch_id).withColumnRenamed("rows", "num_orders")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_rejects = partial(
            rejects_table.append, ORDER_PAGES.rejects(batch_df), batch_id
        )
        run_concurrently(
            lake.spark,
            [partial(update_hourly_totals, batch_df, batch_id), write_rejects],
        )

    return for_each_batch(pages, lake, HOURLY_ORDERS, process_batch)


def monitor_store_quality(till_lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Track the percentage of POS lines that violate a cleansing rule, by load week and store.

    This aggregation needs no retractions, so the two counters per group are kept in Spark's built-in state store.
    """
    count_columns = ("records_checked", "records_failed")
    weekly_df = (
        STORE_SALES.assess(till_lines)
        .groupBy(week_start("load_date").alias("week_start"), "store_id")
        .agg(
            F.count("*").alias("records_checked"),
            F.count("reason").alias("records_failed"),
        )
        .withColumns(
            {
                "failure_rate_pct": failure_rate_pct(*count_columns),
                "status": check_status(*count_columns),
            }
        )
    )
    writer = for_each_batch(
        weekly_df,
        lake,
        STORE_MONITOR,
        lambda df, _: lake.gold(STORE_MONITOR).replace(df),
    )
    return writer.outputMode("complete")
