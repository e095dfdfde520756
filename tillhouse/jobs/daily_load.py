"""Scheduled job that processes one load from the source extracts through to the report tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.money import money_sum
from tillhouse.jobs.ingest import land_load, read_bronze_tables
from tillhouse.jobs.publish import (
    GOLD_TABLES,
    SILVER_TABLES,
    publish_silver_and_gold,
    report_summary,
)
from tillhouse.jobs.validate import log_checks, read_check_log, score_loads
from tillhouse.operators.frames import count_table_rows, combine_summaries, union_all
from tillhouse.quality.checks import PASSED
from tillhouse.quality.gate import enforce_gate, evaluate_gate
from tillhouse.schemas import SALES_DATASETS
from tillhouse.sources import files
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import Tables

RUN_LOG = "load_runs"
TABLE_LOG = "load_tables"

_RUN_SCHEMA = """
    status string, raw_sales_records bigint, checks_warning bigint, checks_failed bigint,
    clean_sales_records bigint, gross_revenue double, regions_covered bigint, products_sold bigint,
    published_load_date date
"""
_TABLE_SCHEMA = """
    layer string, table_name string, verdict string, blocking_checks string, row_count bigint, revenue double
"""


def run_daily_load(lake: Lake, source_tables: Tables, load_date: date) -> bool:
    """Ingest one load into bronze, then run :func:`publish_load`."""
    land_load(lake, source_tables, load_date)
    return publish_load(lake, load_date)


def publish_load(lake: Lake, load_date: date) -> bool:
    """Validate a load in bronze and, if no check fails, overwrite silver and gold with it and score its quality.

    A failed load stays in bronze and in the check log, and leaves the published tables unchanged. Either
    way the outcome is recorded in the run log. Returns whether the load passed.
    """
    raw = read_bronze_tables(lake, [load_date])
    gate_result = evaluate_gate(log_checks(lake, raw, load_date))
    passed = gate_result.first().verdict == PASSED
    if passed:
        _record_published_load(lake, None)
        publish_silver_and_gold(lake, raw)
        _record_published_load(lake, load_date)
        score_loads(lake, load_date)
    lake.log(RUN_LOG).append(
        _build_run_record(lake, raw, gate_result, passed), load_date
    )
    return passed


def publish_from_bronze(
    lake: Lake, load_date: date, raise_on_failure: bool = False
) -> None:
    """Run :func:`publish_load` on a load ingested by the nightly copy or the POS stream, and log all row counts.

    Nothing is fetched and bronze is only read. With ``raise_on_failure``, a failed load is logged and then raises
    ``QualityGateError`` with its blocking checks.
    """
    publish_load(lake, load_date)
    check_results = read_check_log(lake, load_date)
    gate_cols = {
        name: F.lit(value)
        for name, value in evaluate_gate(check_results).first().asDict().items()
    }
    counts = _table_counts(lake, load_date).withColumns(gate_cols)
    lake.log(TABLE_LOG).append(counts.to(StructType.fromDDL(_TABLE_SCHEMA)), load_date)
    if raise_on_failure:
        enforce_gate(check_results, load_date)


def table_history(lake: Lake) -> DataFrame:
    """Return the verdict, bronze row counts and post-run silver and gold row counts of each load run from bronze.

    Unpublished tables count as empty. Revenue is populated only for gold tables.
    """
    return lake.log(TABLE_LOG).read_or_empty(f"load_date date, {_TABLE_SCHEMA}")


def run_history(lake: Lake) -> DataFrame:
    """Return one row per processed load. Silver and gold metrics are null for a failed load."""
    return lake.log(RUN_LOG).read_or_empty(f"load_date date, {_RUN_SCHEMA}")


def get_published_load_date(lake: Lake) -> date | None:
    """Return the date of the load in silver and gold; None before the first publish or while one is incomplete."""
    metadata = files.read_metadata(lake.spark, lake.path("runs", "published_load.json"))
    return (
        date.fromisoformat(metadata["load_date"])
        if metadata and metadata["load_date"]
        else None
    )


def _record_published_load(lake: Lake, load_date: date | None) -> None:
    files.write_note(
        lake.spark, lake.path("runs", "published_load.json"), {"load_date": load_date}
    )


def _table_counts(lake: Lake, load_date: date) -> DataFrame:
    fallback_schema = "revenue double"
    silver = {
        name: lake.silver(name).read_or_empty(fallback_schema) for name in SILVER_TABLES
    }
    counts_by_layer = {
        "bronze": count_table_rows(
            read_bronze_tables(lake, [load_date]), "table_name", "row_count"
        ),
        "silver": count_table_rows(silver, "table_name", "row_count"),
        "gold": union_all(
            report_summary(name, lake.gold(name).read_or_empty(fallback_schema))
            for name in GOLD_TABLES
        ),
    }
    return union_all(
        counts.withColumn("layer", F.lit(layer))
        for layer, counts in counts_by_layer.items()
    )


def _published_metrics(lake: Lake) -> list[DataFrame]:
    channel_mix = lake.gold("regional_channel_mix").read()
    return [
        channel_mix.agg(
            F.coalesce(F.sum("num_transactions"), F.lit(0)).alias(
                "clean_sales_records"
            ),
            F.coalesce(money_sum("revenue"), F.lit(0)).alias("gross_revenue"),
        ),
        lake.gold("regional_insights").read().selectExpr("count(*) AS regions_covered"),
        lake.gold("product_trends").read().selectExpr("count(*) AS products_sold"),
    ]


def _build_run_record(
    lake: Lake, raw: Tables, gate_result: DataFrame, passed: bool
) -> DataFrame:
    record = combine_summaries(
        gate_result.withColumnRenamed("verdict", "status"),
        union_all(raw[name].select() for name in SALES_DATASETS).selectExpr(
            "count(*) AS raw_sales_records"
        ),
        *(_published_metrics(lake) if passed else []),
    ).withColumn("published_load_date", F.lit(get_published_load_date(lake)))
    return record.to(StructType.fromDDL(_RUN_SCHEMA))
