"""Tests for gold tables and measures against hand-calculated values, covering ties, gaps, nulls and rounding."""

from datetime import date

import pytest

from tests.builders import create_df, order, tables, till_line
from tests.compare import values
from tillhouse.plans import gold
from tillhouse.plans.model import SalesModel
from tillhouse.reports import measures, periods, products, regions, sales


@pytest.fixture(scope="module")
def model(spark) -> SalesModel:
    pos_rows = [
        till_line("A"),
        till_line("B", product_id="unlisted", total_amount="0.01", customer_id=None),
    ]
    orders = [
        order("A"),
        order(
            "C",
            product_id="also unlisted",
            order_ts=None,
            order_total="0.01",
            customer_id="C2",
        ),
    ]
    return SalesModel(tables(spark, store_sales=pos_rows, online_sales=orders))


def create_revenue_df(spark, key_ddl: str, amount_col: str, amounts: dict):
    return create_df(spark, f"{key_ddl}, {amount_col} double", amounts.items())


def days(spark, amounts: dict[str, int]):
    return create_revenue_df(
        spark,
        "sale_date date",
        "gross_revenue",
        {date.fromisoformat(d): n for d, n in amounts.items()},
    )


def test_sale_with_unknown_cost_adds_revenue_but_no_cost(model):
    assert values(model.daily_performance) == [
        (date(2025, 3, 1), "North", "In-Store", 2, 4, 10.01, 6, 4.01, 5.01),
        (date(2025, 3, 1), "North", "Online", 1, 1, 5, 3, 2, 5),
        (None, "North", "Online", 1, 1, 0.01, None, None, 0.01),
    ]


def test_cross_channel_id_counts_once_per_region_and_product(model):
    assert values(model.regions) == [("North", 3, 2, 6, 15.02, 3.76, 1)]
    ranked = values(
        gold.product_trends(model.sales, model.catalog),
        "product_id",
        "num_orders",
        "rank_in_category",
    )
    assert ranked == [("P1", 1, 1), ("also unlisted", 1, 1), ("unlisted", 1, 2)]


def test_measures_respect_filters_and_grouping(model):
    by_channel = model.daily_performance.filter("sale_date IS NOT NULL").groupBy(
        "channel"
    )
    measures_df = by_channel.agg(
        measures.online_revenue_share(), measures.avg_order_value()
    )
    assert values(measures_df) == [("In-Store", 0, 5.005), ("Online", 1, 5)]


def test_running_totals_carry_forward_over_gaps_and_reset_each_period(spark):
    totals_df = periods.revenue_to_date(
        days(spark, {"2024-12-30": 1, "2025-01-02": 2, "2025-02-01": 4})
    )
    metrics = [row[1:] for row in values(totals_df)]
    assert metrics[:4] == [(1, 1, 1), (None, 1, 1), (None, None, None), (2, 2, 2)]
    assert metrics[-2:] == [(None, 2, 2), (4, 4, 6)]


def test_rolling_revenue_uses_calendar_days_and_trend_uses_trading_days(spark):
    daily_df = days(spark, {"2025-03-01": 1, "2025-03-07": 2, "2025-03-08": 6})
    assert [row[-1] for row in values(periods.rolling_revenue(daily_df))] == [
        1,
        1,
        1,
        1,
        1,
        1,
        3,
        8,
    ]
    trend_df = sales.smoothed_trend(daily_df.selectExpr("*", "1 AS num_transactions"))
    assert [row[-1] for row in values(trend_df)] == [1, 1.5, 3]


def test_month_over_month_uses_previous_calendar_month(spark):
    monthly_df = periods.month_over_month(
        days(spark, {"2024-12-31": 4, "2025-01-01": 6, "2025-03-31": 9})
    )
    assert values(monthly_df) == [
        ("2024-12", 4, None, 0),
        ("2025-01", 6, 4, 0.5),
        ("2025-02", None, 6, -1),
        ("2025-03", 9, None, 0),
    ]


def test_year_over_year_includes_prior_year_leap_day(spark):
    monthly_df = periods.year_over_year(days(spark, {"2024-02-29": 4, "2025-02-28": 5}))
    assert values(monthly_df)[-1] == ("2025-02", 5, 4, 0.25)


def test_top_and_bottom_days_break_ties_by_earliest_date(spark):
    top_bottom_df = sales.top_bottom_days(
        days(spark, {"2025-03-02": 5, "2025-03-01": 5}), n=1
    )
    assert values(top_bottom_df, "side", "sale_date") == [
        ("bottom", date(2025, 3, 1)),
        ("top", date(2025, 3, 1)),
    ]


def test_top_names_aggregates_by_product_name_and_keeps_ties(spark):
    revenue_df = create_revenue_df(
        spark,
        "product_id string",
        "revenue",
        {"a1": 3, "a2": 3, "b1": 5, "c1": 5, "d1": 4},
    )
    products_df = revenue_df.selectExpr(
        "*", "left(product_id, 1) AS product_name", "'Home' AS category"
    )
    top_df = products.top_names(products_df, n=2).filter("scope = 'all'")
    assert values(top_df, "product_name", "name_rank", "top_names_revenue") == [
        ("a", 1, 16),
        ("b", 2, 16),
        ("c", 2, 16),
    ]
    assert values(products.top_products(products_df, n=1), "product_id") == ["b1"]


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(spark):
    revenue_df = create_revenue_df(
        spark,
        "product_id string",
        "revenue",
        {"a": 60, "b": 20, "c": 15, "d": 5, None: 1000},
    )
    assert [row[-1] for row in values(products.assign_abc_classes(revenue_df))] == [
        "A",
        "A",
        "B",
        "C",
    ]


def test_tied_regions_share_rank_and_above_average_is_strict(spark):
    regions_df = create_revenue_df(
        spark, "region string", "gross_revenue", {"a": 3, "b": 2, "c": 2, "d": 1}
    ).selectExpr(
        "*",
        "1 AS num_transactions",
        "1 AS unique_customers",
        "gross_revenue AS avg_transaction_value",
    )
    ranks = values(regions.detail_table(regions_df), "region_rank", "above_average")
    assert ranks == [(1, True), (2, False), (2, False), (4, False)]


def test_channel_without_sales_has_zero_share(spark):
    revenue_df = create_revenue_df(
        spark, "channel string", "revenue", {"Online": 7}
    ).selectExpr("'North' AS region", "*")
    assert values(regions.channel_shares(revenue_df)) == [
        ("North", "In-Store", 0, 0),
        ("North", "Online", 7, 1),
    ]


def test_ranking_preserves_ten_decimal_places(spark):
    totals = {"a": "1.0000000001", "b": "1.0000000004"}
    pos_rows = [
        till_line(key, product_id=key, total_amount=total)
        for key, total in totals.items()
    ]
    revenue_df = gold.product_sales(
        SalesModel(tables(spark, store_sales=pos_rows)).sales
    )
    assert values(products.assign_abc_classes(revenue_df), "position", "revenue") == [
        (1, 1.0000000004),
        (2, 1.0000000001),
    ]


def test_totals_and_comparisons_use_history_before_date_filter(spark):
    daily_df = days(spark, {"2024-03-05": 8, "2025-02-27": 1, "2025-03-02": 2})
    date_range = date(2025, 3, 2), date(2025, 3, 9)
    assert values(periods.revenue_to_date(daily_df, shown=date_range)) == [
        (date(2025, 3, 2), 2, 2, 3)
    ]
    assert values(periods.rolling_revenue(daily_df, shown=date_range)) == [
        (date(2025, 3, 2), 2, 3)
    ]
    assert values(periods.month_over_month(daily_df, shown=date_range)) == [
        ("2025-03", 2, 1, 1)
    ]
    assert values(periods.year_over_year(daily_df, shown=date_range)) == [
        ("2025-03", 2, 8, -0.75)
    ]


def test_mistyped_year_extends_calendar_without_error(spark):
    totals_df = periods.revenue_to_date(days(spark, {"0202-03-01": 1, "2025-03-01": 2}))
    assert totals_df.count() == (date(2025, 3, 1) - date(202, 3, 1)).days + 1


def test_time_measures_use_history_before_date_filter_and_compare_equivalent_periods(
    spark,
):
    amounts = {
        "2024-02-29": 1,
        "2025-01-26": 2,
        "2025-01-28": 4,
        "2025-01-31": 8,
        "2025-02-02": 16,
    }
    daily_df = days(
        spark, amounts | {"2025-02-22": 32, "2025-02-28": 60, "2025-03-03": 128}
    )
    result_df = periods.time_measures(
        daily_df, shown=(date(2025, 2, 27), date(2025, 3, 2))
    )
    actual = {
        (grain, f"{start:%m-%d}", f"{end:%m-%d}"): metrics
        for grain, start, end, *metrics in values(result_df)
    }
    # A period ending on February 28 is compared through January 31 and the prior year's leap day; the single day is not.
    assert actual == {
        ("day", "02-27", "02-27"): [None, 48, 62, 32, None, None, 0, 0],
        ("day", "02-28", "02-28"): [60, 108, 122, 92, 4, None, 14, 0],
        ("day", "03-01", "03-01"): [None, None, 122, 60, None, None, 0, 0],
        ("day", "03-02", "03-02"): [None, None, 122, 60, 16, None, -1, 0],
        ("month", "02-27", "02-28"): [60, 108, 122, 92, 12, 1, 4, 59],
        ("month", "03-01", "03-02"): [None, None, 122, 60, 16, None, -1, 0],
        ("range", "02-27", "03-02"): [60, None, 122, 60, 28, 1, 32 / 28, 59],
    }
    assert periods.time_measures(
        daily_df, shown=(date(2026, 1, 1), date(2026, 1, 31))
    ).isEmpty()
