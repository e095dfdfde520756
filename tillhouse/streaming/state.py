"""Checkpointing for streaming jobs, and running totals persisted in lake tables.

The state covers all history, and a correction must retract the superseded row's contribution. Spark's state
store supports neither cheaply, so each batch is converted to signed changes: weight 1 for an insertion and
-1 for a retraction.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import combine_money_components
from tillhouse.operators.frames import union_all
from tillhouse.sources.lake import Lake, Table


def for_each_batch(
    df: DataFrame, lake: Lake, job: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints under ``streams/<job>``."""
    return df.writeStream.option(
        "checkpointLocation", lake.path("streams", job, "progress")
    ).foreachBatch(process_batch)


@dataclass(frozen=True)
class RunningTotals:
    """Running aggregates per group: the net row count (``rows``), ``units_sold`` and the configured amount sums.

    Batches alternate between two state directories, so the previous totals stay intact until a batch completes.
    """

    lake: Lake
    job: str
    by: Sequence[str]
    #: Maps each output column to the ``split_money_components`` expressions for a row's amount.
    amounts: Mapping[str, Sequence[str]]

    def add(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch's changes and return the totals. A sum is null if all of its remaining values are null.

        State is also grouped by the large amount components and by which values are null, so retracting a row leaves
        neither a rounding error nor a zero in place of a null.
        """
        extra_keys, measures = {"lacks_quantity": "quantity IS NULL"}, {
            "rows": "1",
            "units_sold": "quantity",
        }
        for name, (large, cents, remainder) in self.amounts.items():
            extra_keys[f"{name}_large"] = large
            measures |= {f"{name}_cents": cents, f"{name}_rest": remainder}
        columns = extra_keys | {
            name: f"({expr}) * weight" for name, expr in measures.items()
        }
        dfs = [
            changes_df.selectExpr(
                *self.by, *(f"{expr} AS {name}" for name, expr in columns.items())
            )
        ]
        if batch_id > 0:
            dfs.append(self._after(batch_id - 1).read())
        sums = {name: F.sum(name).alias(name) for name in measures}
        self._after(batch_id).replace(
            union_all(dfs)
            .groupBy(*self.by, *extra_keys)
            .agg(*sums.values())
            .filter("rows > 0")
        )
        amounts = (
            combine_money_components(
                F.expr(f"sum({name}_large * rows)"),
                F.sum(f"{name}_cents"),
                F.sum(f"{name}_rest"),
            ).alias(name)
            for name in self.amounts
        )
        return (
            self._after(batch_id)
            .read()
            .groupBy(*self.by)
            .agg(sums["rows"], sums["units_sold"], *amounts)
        )

    def _after(self, batch_id: int) -> Table:
        return self.lake.table("streams", self.job, f"totals-{batch_id % 2}")
