"""Test sketch estimates against exact aggregates of the same sales data."""

import numpy as np
import pandas as pd
import pytest

from tillhouse.analytics import sketches


@pytest.fixture(scope="module")
def sales(spark):
    """Build sales with enough distinct values to exceed the capacity of every sketch.

    Includes nulls, date gaps and skew: one product and one customer each account for a third of the rows.
    """
    return spark.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 1000 = 1, 'Small', 'Large') AS region",
        "if(id % 97 = 0, NULL, date_add(DATE'2025-01-01', int(if(id % 41 = 0, 99, id % 41)))) AS sale_date",
        "CASE WHEN id % 3 = 0 THEN 'trade' WHEN id % 11 > 0 THEN string(id % 50021) END AS customer_id",
        "CASE WHEN id % 3 = 1 THEN 'hit' WHEN id % 3 = 2 THEN string(int(90000 / id)) ELSE string(-id) END product_id",
        "if(id % 3 = 2, 9.99D, round(exp(pmod(hash(id), 9000) / 1000), 2)) AS total_amount",
    )


def test_rolling_distinct_customer_estimates_are_within_five_percent(sales):
    non_null_pdf = (
        sales.toPandas()
        .dropna(subset=["sale_date", "customer_id"])
        .astype({"sale_date": "datetime64[ns]"})
    )
    estimates = sketches.rolling_customers(sales).collect()
    assert len(estimates) == 2 * 99
    for day, region, n_identified_sales, estimate in estimates:
        age_days = (pd.Timestamp(day) - non_null_pdf.sale_date).dt.days
        customer_ids = non_null_pdf.customer_id[
            age_days.between(0, 27) & (non_null_pdf.region == region)
        ]
        assert n_identified_sales == len(customer_ids)
        assert estimate == pytest.approx(
            customer_ids.nunique(), rel=0.05, abs=2 if n_identified_sales else 0
        )


def test_percentiles_are_observed_values_within_half_percent_rank_error(sales):
    sales_pdf = sales.selectExpr(
        "coalesce(left(sale_date, 7), '') AS month", "region", "total_amount"
    ).toPandas()
    groups = sales_pdf.groupby(["month", "region"]).total_amount
    estimates = sketches.order_value_percentiles(
        sales.selectExpr("*", "'Online' AS channel")
    ).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        amounts = groups.get_group((row.year_month or "", row.region)).to_numpy()
        assert (row.num_sales, row.max_amount) == (len(amounts), amounts.max())
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in amounts
            assert np.sum(amounts < estimate) <= (quantile + 0.005) * len(amounts) + 1
            assert np.sum(amounts <= estimate) >= (quantile - 0.005) * len(amounts) - 1


def test_best_sellers_include_all_with_one_percent_share_and_none_below_half_percent(
    sales,
):
    estimates_pdf = sketches.best_sellers(sales).toPandas()
    for region, product_ids in sales.toPandas().groupby("region").product_id:
        shares = product_ids.value_counts(normalize=True)
        region_pdf = estimates_pdf[estimates_pdf.region == region].set_index(
            "product_id"
        )
        assert (
            set(shares[shares >= 0.01].index)
            <= set(region_pdf.index)
            <= set(shares[shares >= 0.005].index)
        )
        assert (region_pdf.region_sales == len(product_ids)).all()
        assert (
            region_pdf.estimated_sales / len(product_ids) - shares[region_pdf.index]
        ).abs().max() <= 0.005
