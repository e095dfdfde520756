"""Date spine generation and time series gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint


def get_date_bounds(df: DataFrame, date_col: str) -> list[Column]:
    """Return the minimum and maximum of ``date_col`` as constant columns, both null if there are no dates."""
    bounds = df.agg(F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))).first()
    return [F.date_from_unix_date(F.lit(epoch_day).cast("int")) for epoch_day in bounds]


def build_calendar(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Build a daily date spine from the minimum to the maximum of ``date_col``; empty if there are no dates."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(F.explode(F.sequence("first", "last")).alias(output_col))


def fill_gaps(
    series: DataFrame, group_cols: Sequence[str], period_col: str, unit: str = "day"
) -> DataFrame:
    """Add rows for missing periods so that every group covers the global date range.

    ``series`` must have one row per group and non-null ``period_col``: a date, or the first of the month when
    ``unit="month"``. Added rows are null in all other columns. Each row generates the missing periods after it,
    which avoids joining groups to a date spine. A single outlier date can make the range very long, so the
    result is rebalanced across partitions.
    """
    series = checkpoint(series)
    min_date, max_date = get_date_bounds(series, period_col)
    step = F.expr(f"INTERVAL 1 {unit}")
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    value_cols = [
        name for name in series.columns if name not in (*group_cols, period_col)
    ]
    ranges = series.withColumns(
        {
            "_from": F.when(
                F.lag(period_col).over(window).isNull(), min_date
            ).otherwise(F.col(period_col)),
            "_to": F.coalesce(F.lead(period_col).over(window) - step, max_date),
        }
    )
    filled = ranges.withColumn(
        "_period", F.explode(F.sequence("_from", "_to", step))
    ).select(
        F.col("_period").alias(period_col),
        *group_cols,
        *(
            F.when(F.col("_period") == F.col(period_col), F.col(name)).alias(name)
            for name in value_cols
        ),
    )
    return filled.hint("rebalance", *group_cols)
