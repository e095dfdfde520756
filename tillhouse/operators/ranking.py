"""Row numbers and running totals over groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.session import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total for each entry in ``totals``, including the current row and ignoring nulls.

    Totals are partitioned by ``within`` and ordered by ``order_by``, which should have no ties. Each group's
    grand total is also added as ``<name>_overall``.

    A plain window would sort each group in a single task. Instead, rows are range partitioned, each range is
    summed independently, and only one subtotal per range and group is accumulated across ranges. The ranges
    are checkpointed because their boundaries are sampled and both downstream reads must see the same ones.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.struct(*within, F.spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(f"_range.{name}" for name in within))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_range",
            *(F.sum(name).over(preceding_window).alias(name) for name in totals),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in totals
            ),
        )
    )
    # Prepend each range's offsets as an extra row to seed its running totals.
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all(
            [
                partitioned.withColumns({**totals, "_is_row": F.lit(True)}),
                offsets.withColumn("_is_row", F.lit(False)),
            ]
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in offsets.columns[1:]}
        )
        .filter("_is_row")
        .drop("_range", "_is_row")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a bigint ``row_number`` column that scales to groups of any size."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, within).drop(
        f"{name}_overall"
    )
