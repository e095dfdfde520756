"""Maintain the data quality check log and scorecard. Both have one partition per load, overwritten on rerun."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.quality.checks import Suites, run_checks
from tillhouse.quality.gate import enforce_gate
from tillhouse.quality.scorecard import build_scorecard
from tillhouse.quality.suites import LOAD_CHECKS
from tillhouse.sources.lake import Lake, partition_filter
from tillhouse.sources.raw import Tables

CHECK_LOG = "dq_check_results"
SCORECARD = "dq_scorecard"


def log_checks(
    lake: Lake, raw: Tables, load_date: date | None = None, suites: Suites = LOAD_CHECKS
) -> DataFrame:
    """Run checks on one load (or full tables if no date is given), append the results to the log and read them back."""
    lake.log(CHECK_LOG).append(run_checks(raw, suites), load_date)
    return read_check_log(lake, load_date)


def restart_check_log(lake: Lake, raw: Tables, suites: Suites) -> None:
    """Overwrite the entire check log with full-table check results, which have a null load date."""
    lake.log(CHECK_LOG).replace(
        run_checks(raw, suites).selectExpr("CAST(NULL AS date) AS load_date", "*")
    )


def read_check_log(lake: Lake, load_date: date | None) -> DataFrame:
    """Return the logged check results for one load."""
    return (
        lake.log(CHECK_LOG)
        .read()
        .filter(partition_filter("load_date", [load_date]))
        .drop("load_date")
    )


def validate(
    lake: Lake, raw: Tables, load_date: date | None = None, suites: Suites = LOAD_CHECKS
) -> DataFrame:
    """Run :func:`log_checks` and raise ``QualityGateError`` if any check failed."""
    results = log_checks(lake, raw, load_date, suites)
    enforce_gate(results, load_date)
    return results


def backfill_check_log(lake: Lake, raw: Tables, suites: Suites = LOAD_CHECKS) -> None:
    """Backfill the check log for every load in ``raw`` in a single query, with the same results as daily runs."""
    lake.log(CHECK_LOG).replace_partitions(run_checks(raw, suites, by=["load_date"]))


def score_loads(lake: Lake, load_date: date | None = None) -> None:
    """Write the scorecard partition for one logged load, or for all logged loads if no date is given."""
    scores = build_scorecard(lake.log(CHECK_LOG).read())
    lake.log(SCORECARD).replace_partitions(
        scores.filter(F.col("load_date") == load_date) if load_date else scores
    )
