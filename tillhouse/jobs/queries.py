"""Dry runs: each query runs a job on the tables in ``data_dir`` in its own scratch lake and returns the output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import daily_load, dashboards, ingest, publish, validate
from tillhouse.jobs.full_refresh import run_full_refresh
from tillhouse.jobs.restatement import RESTATEMENT_IMPACT_TABLE, restate_masters
from tillhouse.jobs.snapshots import (
    CATALOG_SNAPSHOTS,
    STORE_SNAPSHOTS,
    SnapshotSource,
    with_affected_sales,
)
from tillhouse.jobs.transform import TransformRun
from tillhouse.plans.model import SalesModel
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_exports import CATALOG_EXPORTS, POS_EXPORTS, STORE_EXPORTS
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import SourceTables
from tillhouse.streaming.jobs import land_till_exports
from tillhouse.streaming.sources import run_available_now, replay_as_stream


def _open_lake_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, SourceTables]:
    return Lake.scratch(spark), SourceTables(spark, data_dir)


def _publish_sales(
    lake: Lake, source: SourceTables, *masters: str, by_day: bool
) -> None:
    """Write the sales fact and the given master tables. Only jobs that merge into the fact need daily partitions."""
    fact = (
        lake.silver(publish.SALES_FACT)
        if by_day
        else lake.table("silver", publish.SALES_FACT)
    )
    cleanse_tasks = [
        partial(publish.publish_cleansed, lake, source, name) for name in masters
    ]
    run_concurrently(
        lake.spark,
        [
            lambda: fact.replace(
                SalesModel(source, publish.create_staging_store(lake)).sales
            ),
            *cleanse_tasks,
        ],
    )


def _prepare_silver_lake(
    spark: SparkSession, data_dir: str, *masters: str, by_day: bool
) -> tuple[Lake, SourceTables]:
    lake = Lake.scratch(spark)
    source = SourceTables(spark, data_dir, declared=True)
    _publish_sales(lake, source, *masters, by_day=by_day)
    return lake, source


def _prepare_gold_lake(lake: Lake, data_dir: str) -> Lake:
    _publish_sales(
        lake,
        SourceTables(lake.spark, data_dir, declared=True),
        "product_catalog",
        by_day=False,
    )
    publish.publish_gold(lake)
    return lake


def _run_snapshot_merge(
    spark: SparkSession, data_dir: str, snapshots: SnapshotSource
) -> DataFrame:
    lake, source = _open_lake_and_source(spark, data_dir)
    publish.publish_cleansed(lake, source, snapshots.export.dataset)
    snapshots.merge(lake, source[snapshots.export.deliveries])
    return snapshots.logged_changes(lake)


def ingest_sources_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four sources and return the counts of deliveries, landed rows and rejects per source and load."""
    return ingest.land_all(*_open_lake_and_source(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four sources and return the rejected lines and pages with their source metadata."""
    lake, source = _open_lake_and_source(spark, data_dir)
    ingest.land_all(lake, source)
    return ingest.read_bronze_rejects(lake)


def validate_bronze(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Run the eleven data quality checks on the two full sales feeds and return the logged results."""
    job = validate.validate if raise_on_failure else validate.log_checks
    return job(*_open_lake_and_source(spark, data_dir))


def dq_log_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the check log for every ingested load and return it."""
    lake, source = _open_lake_and_source(spark, data_dir)
    validate.backfill_check_log(lake, source)
    return lake.log(validate.CHECK_LOG).read()


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard with per-load and cumulative scores for every ingested load."""
    lake, source = _open_lake_and_source(spark, data_dir)
    validate.backfill_check_log(lake, source)
    validate.score_loads(lake)
    return lake.log(validate.SCORECARD).read()


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the quarantine table, which holds every rejected raw row and its rejection reason."""
    lake, source = _open_lake_and_source(spark, data_dir)
    publish.publish_quarantine(lake, source)
    return lake.silver(publish.QUARANTINE).read()


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five silver tables and return their raw, clean and dropped row counts."""
    lake, source = _open_lake_and_source(spark, data_dir)
    publish.publish_silver(lake, source)
    return publish.silver_summary(lake, source)


def build_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six gold tables from the published silver tables and return their row counts and revenue."""
    return publish.gold_summary(_prepare_gold_lake(Lake.scratch(spark), data_dir))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each visual of the four dashboard pages from gold to CSV, and summarize its columns and rows."""
    lake, source = _open_lake_and_source(spark, data_dir)

    def score_quality() -> None:
        validate.backfill_check_log(lake, source)
        validate.score_loads(lake)

    run_concurrently(
        spark, [partial(_prepare_gold_lake, lake, data_dir), score_quality]
    )
    return dashboards.export_summary(lake, dashboards.export_dashboards(lake))


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, the check log, silver and gold, and return the run metrics."""
    return run_full_refresh(*_open_lake_and_source(spark, data_dir))


def transform_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after silver, resume it, and return each table's row count and the attempt that wrote it."""
    run = TransformRun(*_open_lake_and_source(spark, data_dir), name="transform")
    run.start(until="silver")
    run.start()
    return run.summary()


def master_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, revenue and cost per month, region and category, before and after applying the latest snapshots."""
    lake, source = _open_lake_and_source(spark, data_dir)
    publish.publish_silver_and_gold(lake, source)
    restate_masters(lake, source)
    return lake.gold(RESTATEMENT_IMPACT_TABLE).read()


def catalog_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivered product snapshot into the silver catalog and return the change log."""
    return _run_snapshot_merge(spark, data_dir, CATALOG_SNAPSHOTS)


def store_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores opened, closed, renamed or reassigned in each snapshot, with the affected sales totals."""
    changes = _run_snapshot_merge(spark, data_dir, STORE_SNAPSHOTS)
    return with_affected_sales(changes, SalesModel.over(spark, data_dir).store_sales)
