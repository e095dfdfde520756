"""Quality gate that uses the check log to decide whether data can be promoted to silver. Warnings never block."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.quality.checks import FAILED, PASSED, WARNING


class QualityGateError(RuntimeError):
    """Raised when checks fail. ``blocked`` lists them as ``dataset.check_name`` by load date (None for full tables)."""

    def __init__(self, blocked: Mapping[date | None, Sequence[str]]):
        checks_by_label = {
            f"Load {load_date}" if load_date else "The data": checks
            for load_date, checks in blocked.items()
        }
        super().__init__(
            "\n".join(
                f"{label} is blocked by {', '.join(checks)}"
                for label, checks in checks_by_label.items()
            )
        )
        self.blocked = dict(blocked)


def evaluate_gate(log_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the gate verdict and blocking checks for a check log, optionally per ``by`` group."""
    has_failed = F.col("status") == FAILED
    blocking_checks = F.collect_set(
        F.when(has_failed, F.concat_ws(".", "dataset", "check_name"))
    )
    return log_df.groupBy(*by).agg(
        F.when(F.count_if(has_failed) > 0, FAILED).otherwise(PASSED).alias("verdict"),
        F.count_if(has_failed).alias("checks_failed"),
        F.count_if(F.col("status") == WARNING).alias("checks_warning"),
        F.array_join(F.array_sort(blocking_checks), ",").alias("blocking_checks"),
    )


def enforce_gate(log_df: DataFrame, load_date: date | None = None) -> None:
    """Raise :class:`QualityGateError` if any check failed. ``load_date`` is used if the log has no such column."""
    dated_log_df = (
        log_df
        if "load_date" in log_df.columns
        else log_df.withColumn("load_date", F.lit(load_date))
    )
    failed_loads = (
        evaluate_gate(dated_log_df, ["load_date"])
        .filter(F.col("verdict") == FAILED)
        .orderBy("load_date")
        .collect()
    )
    if failed_loads:
        raise QualityGateError(
            {load.load_date: load.blocking_checks.split(",") for load in failed_loads}
        )
