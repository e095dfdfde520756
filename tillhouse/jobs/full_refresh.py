"""Full refresh job: rebuild the entire lake from complete raw tables."""

import time
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.jobs.publish import DAILY_FACT, publish_silver_and_gold
from tillhouse.jobs.validate import CHECK_LOG, restart_check_log
from tillhouse.operators.frames import combine_summaries
from tillhouse.quality.suites import REFRESH_CHECKS
from tillhouse.schemas import DATASETS
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import Tables


def run_full_refresh(lake: Lake, source: Tables) -> DataFrame:
    """Overwrite bronze, the check log, silver and all gold tables, and return one row of run metrics.

    The metrics and runtime are also written to ``runs/full_refresh.json``. The raw tables are copied to
    ``bronze/<source>/full``, alongside the dated loads. Data quality checks are non-blocking (failures are only
    logged), so they run concurrently with the rebuild.
    """
    start_time = time.monotonic()
    bronze_tables = {name: lake.table("bronze", name, "full") for name in DATASETS}
    run_concurrently(
        lake.spark,
        [partial(table.replace, source[name]) for name, table in bronze_tables.items()],
    )
    raw = {name: table.read() for name, table in bronze_tables.items()}
    rebuild = partial(publish_silver_and_gold, lake, raw)
    run_concurrently(
        lake.spark, [rebuild, partial(restart_check_log, lake, raw, REFRESH_CHECKS)]
    )

    metrics_df = _compute_run_metrics(lake, raw)
    path = lake.path("runs", "full_refresh.json")
    metrics = metrics_df.first().asDict()
    files.write_note(
        lake.spark,
        path,
        {**metrics, "runtime_seconds": round(time.monotonic() - start_time, 1)},
    )
    return lake.spark.read.schema(metrics_df.schema).json(path, multiLine=True)


def _compute_run_metrics(lake: Lake, raw: Tables) -> DataFrame:
    return combine_summaries(
        raw["store_sales"].selectExpr("count(*) AS till_lines"),
        raw["online_sales"].selectExpr("count(*) AS orders"),
        lake.gold(DAILY_FACT)
        .read()
        .selectExpr("coalesce(sum(num_transactions), 0) AS clean"),
        lake.gold("regional_insights").read().selectExpr("count(*) AS regions"),
        lake.log(CHECK_LOG)
        .read()
        .selectExpr("count(*) AS checks", "sum(records_failed) AS flagged"),
    ).selectExpr(
        f"{len(raw)}L AS source_datasets_integrated",
        "till_lines + orders AS raw_sales_records",
        "till_lines AS raw_store_sales_records",
        "orders AS raw_online_sales_records",
        "clean AS clean_sales_records_silver",
        "till_lines + orders - clean AS records_quarantined_by_dq",
        "regions AS regions_covered",
        "checks AS total_dq_checks_run",
        "flagged AS total_records_flagged",
    )
