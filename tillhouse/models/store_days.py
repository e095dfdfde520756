"""Estimate daily store revenue as store factor times day factor, to detect incomplete point-of-sale uploads."""

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.schemas import IN_STORE
from tillhouse.session import checkpoint

_MAX_ITERATIONS_PER_CHECK = 6
# Sparse tables converge slowly. Overrelaxation speeds them up by raising small corrections to this power
# (Thibault, Chizat, Dossal and Papadakis, 2017).
_OVERSHOOT, _SMALL_CORRECTION = 1.6, 0.25
# Convergence checks that use overrelaxation. Dense tables converge before this range; after it, fall back to
# standard iterations, which always converge.
_OVERRELAXATION_CHECKS = range(1, 20)


def estimate_store_revenue(sales: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Return actual revenue, expected revenue and their ratio for each store and day with revenue.

    Iterative proportional fitting alternately rescales the estimates by store and by day, until every marginal
    total has a relative error within ``tolerance``. Days without revenue are treated as missing rather than zero,
    so closures do not lower any estimate. Each window holds one store's or one day's aggregates, never raw sales.
    """
    store_days = (
        sales.filter(F.col("channel") == IN_STORE)
        .groupBy("store_id", "sale_date")
        .agg(money_sum("total_amount").alias("revenue"))
        .filter("revenue > 0")
        .withColumn("expected_revenue", F.lit(1.0))
    )
    best_error, stalled_checks = inf, 0
    for check_index in count():
        for _ in range(min(2 + 2 * check_index, _MAX_ITERATIONS_PER_CHECK)):
            for dimension in ("store_id", "sale_date"):
                store_days = store_days.withColumn(
                    "expected_revenue",
                    _rescale_to_marginal(
                        dimension, check_index in _OVERRELAXATION_CHECKS
                    ),
                )
        store_days = checkpoint(store_days)
        error = _max_marginal_error(store_days)
        if error <= tolerance:
            return store_days.withColumn(
                "revenue_ratio", F.col("revenue") / F.col("expected_revenue")
            )
        best_error, stalled_checks = (
            (error, 0) if error < best_error else (best_error, stalled_checks + 1)
        )
        if stalled_checks > _OVERRELAXATION_CHECKS.stop:
            raise RuntimeError(
                f"The store and day factors stopped improving at an error of {best_error:.3g}."
            )


def _rescale_to_marginal(dimension: str, overrelax: bool) -> Column:
    window = Window.partitionBy(dimension)
    correction = F.sum("revenue").over(window) / F.sum("expected_revenue").over(window)
    if overrelax:
        correction = F.pow(
            correction,
            F.when(F.abs(correction - 1) < _SMALL_CORRECTION, _OVERSHOOT).otherwise(
                1.0
            ),
        )
    return F.col("expected_revenue") * correction


def _max_marginal_error(store_days: DataFrame) -> float:
    marginals = store_days.groupingSets(
        [["store_id"], ["sale_date"]], "store_id", "sale_date"
    )
    errors = marginals.agg(
        F.expr("abs(sum(expected_revenue) / sum(revenue) - 1) AS error")
    )
    return errors.agg(F.max("error")).first()[0] or 0.0
