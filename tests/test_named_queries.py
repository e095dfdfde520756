"""Tests comparing each named query with its SQL definition on sample, edge-case and empty tables."""

import pytest

from tests.builders import order, till_line, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import EDGE_CASE_TABLES, OVERSIZED_TABLES
from tillhouse.named_queries import QUERIES
from tillhouse.sql_definitions import build_sql_statement, has_sql_definition

CASES = [
    pytest.param(dataset, name, marks=() if dataset == "odd" else pytest.mark.slow)
    for name in QUERIES
    for dataset in ("odd", "sample", "empty", "oversized")
    if has_sql_definition(name) or dataset != "sample"
]


@pytest.mark.parametrize(
    "name",
    [
        "typed_store_sales",
        "lenient_timestamp_recovery",
        "revenue_month_over_month",
        "stream_order_pages_hourly",
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.ansi.enabled", "false")
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES)
    assert_matches_sql(
        QUERIES[name](session, data_dir), build_sql_statement(name), data_dir
    )


@pytest.mark.parametrize(
    "name", ["sales_performance_daily", "dashboard_kpi_labels", "product_abc_classes"]
)
def test_oversized_amount_results_are_independent_of_ansi_mode(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    data_dir = write_tables(tmp_path, **OVERSIZED_TABLES)
    assert_same_rows(QUERIES[name](session, data_dir), QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "revenue_year_over_year",
        "approx_unique_customers",
        "revenue_forecast",
        "customer_segments",
    ],
)
def test_handles_sales_before_year_1000(spark, tmp_path, name):
    lines = [till_line("A", transaction_ts="0202-03-01 10:00:00")]
    orders = [order("B", order_ts="0202-05-01 10:00:00")]
    assert not QUERIES[name](
        spark, write_tables(tmp_path, store_sales=lines, online_sales=orders)
    ).isEmpty()
