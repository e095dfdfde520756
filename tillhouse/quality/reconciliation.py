"""Revenue reconciliation: trace source amounts to reported revenue and find inconsistent totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import discounted_total, money_difference, money_sum
from tillhouse.functions.parsing import parse_number
from tillhouse.operators.frames import union_all
from tillhouse.plans.quarantine import Outcomes
from tillhouse.plans.silver import CLEANSING_SPECS, unify_sales
from tillhouse.schemas import AMOUNT_COLUMN, IN_STORE, ONLINE, SALES_DATASETS
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import Tables, cast_columns_to_string


def build_revenue_bridge(raw: Tables, stores_df: DataFrame) -> DataFrame:
    """Reconcile each sales feed's source totals with the revenue in the sales fact table.

    The ``total_sent`` and ``total_missing`` steps cover all raw rows, the latter using repaired amounts. Each
    quarantine reason then contributes a negative row count and amount. The initial steps are computed from raw
    data and ``reported`` from the fact table, so they balance only if nothing was dropped or double-counted.
    """
    validation_tasks = [
        partial(Outcomes.of, raw[dataset], CLEANSING_SPECS[dataset], stores_df)
        for dataset in SALES_DATASETS
    ]
    outcomes = dict(
        zip(SALES_DATASETS, run_concurrently(stores_df.sparkSession, validation_tasks))
    )

    def build_steps(dataset: str) -> DataFrame:
        amount_column = AMOUNT_COLUMN[dataset]
        source_step = F.when(
            parse_number(amount_column).isNull(), "total_missing"
        ).otherwise("total_sent")
        assessed_df = CLEANSING_SPECS[dataset].assess(
            cast_columns_to_string(raw[dataset], dataset).withColumn(
                "step", source_step
            )
        )
        return union_all(
            df.selectExpr(
                f"'{dataset}' AS dataset",
                f"{step} AS step",
                f"{amount_column} AS amount",
                f"{sign} AS sign",
            )
            for df, step, sign in (
                (assessed_df, "step", 1),
                (outcomes[dataset].rejected(), "reason", -1),
            )
        )

    reported_df = unify_sales(
        *(outcome.silver() for outcome in outcomes.values()), stores_df
    ).selectExpr(
        f"if(channel = '{ONLINE}', 'online_sales', 'store_sales') AS dataset",
        "'reported' AS step",
        "total_amount AS amount",
        "1 AS sign",
    )
    return (
        union_all([*map(build_steps, SALES_DATASETS), reported_df])
        .groupBy("dataset", "step")
        .agg(
            F.sum("sign").alias("row_count"),
            money_sum("coalesce(amount, 0)", times="sign").alias("amount"),
        )
    )


def find_total_mismatches(
    store_sales_df: DataFrame, online_sales_df: DataFrame, tolerance_cents: int = 1
) -> DataFrame:
    """Return silver sales whose total differs from quantity times price, less discount, by more than the tolerance.

    Cleansing does not recompute parseable totals, so every report includes these sales at their source amount.
    """
    common_columns = ("sale_date", "product_id", "quantity", "unit_price")
    pos_df = store_sales_df.selectExpr(
        f"'{IN_STORE}' AS channel",
        "transaction_id AS sale_id",
        *common_columns,
        "discount_pct",
        "total_amount",
    )
    orders_df = online_sales_df.selectExpr(
        f"'{ONLINE}' AS channel",
        "order_id AS sale_id",
        *common_columns,
        "0D AS discount_pct",
        "order_total AS total_amount",
    )
    return (
        pos_df.unionByName(orders_df)
        .withColumn(
            "expected_amount",
            discounted_total("quantity", "unit_price", "discount_pct"),
        )
        .withColumn("difference", money_difference("total_amount", "expected_amount"))
        .filter(F.abs("difference") > tolerance_cents / 100)
    )
