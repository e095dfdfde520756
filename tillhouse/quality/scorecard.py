"""Aggregate the check log into a scorecard, and the scorecard into KPIs for the data quality dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.functions.money import safe_ratio
from tillhouse.operators.frames import explode_records
from tillhouse.quality.checks import FAILED, PASSED, WARNING

_METRICS = {
    "checks_run": "count(*)",
    "checks_passed": f"count_if(status = '{PASSED}')",
    "checks_warning": f"count_if(status = '{WARNING}')",
    "checks_failed": f"count_if(status = '{FAILED}')",
    "total_records_checked": "sum(records_checked)",
    "total_records_flagged": "sum(records_failed)",
}


def build_scorecard(log_df: DataFrame) -> DataFrame:
    """Return two rows per load and dataset: that load's metrics (``run``) and cumulative metrics (``to_date``).

    A row that fails two checks is flagged twice. Full-table checks have no load date and are excluded.
    """
    runs_df = (
        log_df.filter("load_date IS NOT NULL")
        .groupBy("load_date", "dataset")
        .agg(
            *(
                F.expr(f"{metric_sql} AS {name}")
                for name, metric_sql in _METRICS.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("dataset").orderBy("load_date")
    scopes = [
        {"scope": "run", **{name: F.col(name) for name in _METRICS}},
        {"scope": "to_date", **{name: F.col(f"all_{name}") for name in _METRICS}},
    ]
    cumulative_df = runs_df.withColumns(
        {f"all_{name}": F.sum(name).over(cumulative_window) for name in _METRICS}
    )
    return cumulative_df.select("load_date", "dataset", explode_records(scopes))


def health_kpis(scores: DataFrame) -> DataFrame:
    """Return the check pass rate and flagged record rate by month and dataset, with ``ALL`` rows as totals."""
    runs_df = scores.filter("scope = 'run'").withColumn(
        "year_month", year_month("load_date")
    )
    flagged_count = F.sum("total_records_flagged")
    cube_df = runs_df.cube("year_month", "dataset").agg(
        safe_ratio(F.sum("checks_passed"), F.sum("checks_run")).alias(
            "checks_passed_pct"
        ),
        flagged_count.alias("records_flagged"),
        safe_ratio(flagged_count, F.sum("total_records_checked")).alias("flagged_rate"),
    )
    return cube_df.fillna("ALL", ["year_month", "dataset"])
