"""Data profiling to investigate nulls, orphan keys, duplicates, late-arriving data and malformed timestamps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, to_utc_date
from tillhouse.functions.parsing import parse_iso_timestamp, parse_timestamp
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.dedupe import flag_duplicate_candidates
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.quality.checks import (
    FAILED,
    PASSED,
    WARNING,
    ForeignKey,
    Suites,
    check_status,
)
from tillhouse.schemas import AMOUNT_COLUMN, KEY_COLUMN, RAW_COLUMNS, TIME_COLUMN
from tillhouse.sources.raw import Tables, cast_columns_to_string


def null_profile(raw: DataFrame, dataset: str) -> DataFrame:
    """Return null, blank and distinct non-blank counts and a completeness status for each source column.

    Columns are scanned and aggregated separately, so a task only holds one column's distinct values for one split.
    """
    string_df = cast_columns_to_string(raw, dataset)

    def profile_column(column: str) -> DataFrame:
        value_counts_df = string_df.groupBy(F.col(column).alias("text")).count()
        return value_counts_df.agg(
            F.lit(dataset).alias("dataset"),
            F.lit(column).alias("column_name"),
            F.expr("coalesce(sum(count), 0) AS records_checked"),
            F.expr("coalesce(sum(if(text IS NULL, count, 0)), 0) AS null_count"),
            F.expr("coalesce(sum(if(trim(text) = '', count, 0)), 0) AS blank_count"),
            F.expr("count_if(trim(text) <> '') AS distinct_values"),
        )

    profiles_df = union_all(map(profile_column, RAW_COLUMNS[dataset]))
    return profiles_df.withColumn(
        "status", check_status("records_checked", "null_count + blank_count")
    )


def find_orphan_keys(raw: Tables, suites: Suites) -> DataFrame:
    """Return the orphan keys of every foreign key check, with row counts and first and last load dates."""
    aggregates = [
        F.count("*").alias("orphan_rows"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    ]
    return union_all(
        check.orphans(raw[dataset], raw, (), *aggregates).select(
            F.lit(dataset).alias("dataset"),
            F.lit(check.column).alias("column_name"),
            "*",
        )
        for dataset, checks in suites.items()
        for check in checks
        if isinstance(check, ForeignKey)
    )


def duplicate_keys(raw: DataFrame, dataset: str) -> DataFrame:
    """Return duplicated sale IDs. One version indicates exact duplicates; more indicate conflicting records."""
    columns = RAW_COLUMNS[dataset]
    key_column = KEY_COLUMN[dataset]
    candidates_df = flag_duplicate_candidates(
        cast_columns_to_string(raw, dataset), empty_to_null(key_column), "_repeated"
    ).filter("_repeated")
    return (
        candidates_df.withColumns({name: empty_to_null(name) for name in columns})
        .groupBy(F.lit(dataset).alias("dataset"), F.col(key_column).alias("record_key"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(*) - 1 AS surplus_rows"),
            F.expr(
                f"count(*) - count(DISTINCT struct({AMOUNT_COLUMN[dataset]})) AS surplus_with_amount"
            ),
            F.expr(f"count(DISTINCT struct({', '.join(columns)})) AS versions"),
            F.expr("count(DISTINCT load_date) AS loads"),
        )
        .filter("row_count > 1")
    )


def arrival_delays(raw: DataFrame, dataset: str) -> DataFrame:
    """Return row counts and cumulative share by days from sale to load. A one-day delay is on time."""
    sales_df = raw.select(
        "load_date", parse_timestamp(TIME_COLUMN[dataset]).alias("time")
    )
    delays_df = (
        sales_df.groupBy("load_date", to_utc_date("time").alias("sale_date"))
        .agg(F.count("time").alias("rows"))
        .filter("rows > 0")
        .groupBy(
            F.lit(dataset).alias("dataset"),
            F.datediff("load_date", "sale_date").alias("delay_days"),
        )
        .agg(F.sum("rows").alias("row_count"), F.count("*").alias("sale_dates"))
    )
    dataset_window = Window.partitionBy("dataset")
    cumulative_rows = F.sum("row_count").over(dataset_window.orderBy("delay_days"))
    return delays_df.withColumn(
        "cumulative_share", cumulative_rows / F.sum("row_count").over(dataset_window)
    )


def profile_load_volumes(
    feeds: Tables,
    as_of: date | None = None,
    lookback_weeks: int = 4,
    tolerance_factor: float = 2.0,
) -> DataFrame:
    """Compare each feed's daily row count with a baseline to detect missing data, which row checks cannot see.

    The baseline is the median of the previous ``lookback_weeks`` non-empty loads on the same weekday. An empty day
    with a baseline is FAILED, however long the outage lasts, and a count that deviates by more than
    ``tolerance_factor`` in either direction gets a WARNING. All feeds share one date range, which ends at the
    latest load of any feed or, if given, at ``as_of``, the date of the last expected load.
    """
    count_dfs = [
        df.groupBy(F.lit(dataset).alias("dataset"), "load_date").count()
        for dataset, df in feeds.items()
    ]
    loads_df = union_all(count_dfs).filter("load_date IS NOT NULL")
    if as_of:
        end_date = date_literal(as_of)
        placeholders = explode_records(
            {"dataset": dataset, "load_date": end_date, "count": 0} for dataset in feeds
        )
        bounded_df = loads_df.filter(F.col("load_date") <= end_date).union(
            loads_df.sparkSession.range(1).select(placeholders)
        )
        loads_df = bounded_df.groupBy("dataset", "load_date").agg(
            F.sum("count").alias("count")
        )
    weekday_window = Window.partitionBy("dataset", F.weekday("load_date")).orderBy(
        "load_date"
    )
    prior_counts = [
        F.expr(f"lag(nullif(row_count, 0), {week + 1}) IGNORE NULLS").over(
            weekday_window
        )
        for week in range(lookback_weeks)
    ]
    median_sql = "(get(earlier, int((size(earlier) - 1) / 2)) + get(earlier, int(size(earlier) / 2))) / 2"
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = F.when(row_count == 0, FAILED).when(
        ~row_count.between(baseline / tolerance_factor, baseline * tolerance_factor),
        WARNING,
    )
    return (
        fill_gaps(loads_df, ["dataset"], "load_date")
        .selectExpr("dataset", "load_date", "coalesce(count, 0) AS row_count")
        .withColumn("earlier", F.sort_array(F.array_compact(F.array(*prior_counts))))
        .selectExpr("dataset", "load_date", "row_count", f"{median_sql} AS usual_rows")
        .withColumn("status", F.coalesce(F.when(baseline > 0, status), F.lit(PASSED)))
    )


def recovered_times(raw: DataFrame, dataset: str) -> DataFrame:
    """Return rows that fail strict timestamp parsing, with the recovered value if it is in another ISO format."""
    time_column = TIME_COLUMN[dataset]
    malformed_df = raw.filter(
        (F.col(time_column) != "") & parse_timestamp(time_column).isNull()
    )
    return malformed_df.select(
        F.lit(dataset).alias("dataset"),
        F.col(KEY_COLUMN[dataset]).alias("record_key"),
        F.col(time_column).alias("raw_ts"),
        parse_iso_timestamp(time_column).alias("recovered_ts"),
    ).withColumn("sale_date", to_utc_date("recovered_ts"))
