"""Data quality reports, each computed from the raw tables in ``data_dir``."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.plans.model import SalesModel
from tillhouse.quality import drift, profiles, reconciliation
from tillhouse.quality.acceptance import acceptance_checks
from tillhouse.quality.checks import run_checks
from tillhouse.quality.gate import enforce_gate, evaluate_gate
from tillhouse.quality.scorecard import health_kpis, build_scorecard
from tillhouse.quality.suites import LOAD_CHECKS, SALES_TYPES_CHECK, POS_COLUMNS_CHECK
from tillhouse.schemas import DATASETS, SALES_DATASETS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_exports import POS_EXPORTS
from tillhouse.sources.raw import SourceTables


def _log_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks(SourceTables(spark, data_dir), LOAD_CHECKS, by=["load_date"])


def _for_each(
    spark: SparkSession,
    data_dir: str,
    datasets: tuple[str, ...],
    profile: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    raw = SourceTables(spark, data_dir)
    return union_all(
        run_concurrently(
            spark, [partial(profile, raw[dataset], dataset) for dataset in datasets]
        )
    )


def dq_gate(
    spark: SparkSession,
    data_dir: str,
    raise_on_failure: bool = False,
    load_date: date | None = None,
) -> DataFrame:
    """Report whether each load (or only ``load_date``) can be promoted to silver and which checks block it."""
    log_df = _log_by_load(spark, data_dir)
    if load_date:
        log_df = log_df.filter(log_df["load_date"] == load_date)
    if raise_on_failure:
        enforce_gate(log_df)
    return evaluate_gate(log_df, by=["load_date"])


def dq_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check pass rate and flagged record rate by month and dataset, and overall."""
    return health_kpis(build_scorecard(_log_by_load(spark, data_dir)))


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw column per load."""
    return drift.infer_column_types(SourceTables(spark, data_dir), DATASETS)


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns whose inferred type differs from the expected type, per sales feed and load."""
    return drift.check_type_conformance(
        SourceTables(spark, data_dir), SALES_DATASETS, SALES_TYPES_CHECK
    )


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each POS export's header."""
    files_df = SourceTables(spark, data_dir)[POS_EXPORTS.deliveries]
    return drift.check_header_conformance(files_df, POS_EXPORTS, POS_COLUMNS_CHECK)


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in every raw column."""
    return _for_each(spark, data_dir, DATASETS, profiles.null_profile)


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and product IDs referenced by sales but missing from master data."""
    return profiles.find_orphan_keys(SourceTables(spark, data_dir), LOAD_CHECKS)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated sale IDs with the number of distinct versions of each."""
    return _for_each(spark, data_dir, SALES_DATASETS, profiles.duplicate_keys)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sales arrival delays, which determine the lookback window a refresh needs."""
    return _for_each(spark, data_dir, SALES_DATASETS, profiles.arrival_delays)


def dq_load_volumes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each sales feed's daily row count with its historical baseline."""
    raw = SourceTables(spark, data_dir)
    return profiles.profile_load_volumes(
        {dataset: raw[dataset] for dataset in SALES_DATASETS}, as_of
    )


def lenient_timestamp_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that fail strict timestamp parsing, recovering timestamps in other ISO formats."""
    return _for_each(spark, data_dir, SALES_DATASETS, profiles.recovered_times)


def run_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a rebuild from the raw tables has the expected volume, coverage and quarantine rate."""
    model = SalesModel.over(spark, data_dir)
    return acceptance_checks(model.raw, model.anonymous_sales)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's source totals with reported revenue, accounting for repairs and rejections."""
    model = SalesModel.over(spark, data_dir)
    return reconciliation.build_revenue_bridge(model.raw, model.stores)


def dq_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted sales whose total is inconsistent with their quantity, price and discount."""
    model = SalesModel.over(spark, data_dir)
    return reconciliation.find_total_mismatches(model.store_sales, model.online_sales)
