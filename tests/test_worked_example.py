"""Tests for named queries on a synthetic dataset of seven sales. All expected values are calculated by hand.

==== ===== ======= ===== ======== ===== ===== ========
Sale Day   Where   Item  Quantity Total Cost  Customer
==== ===== ======= ===== ======== ===== ===== ========
T1   02-10 S1      P1    2        10    6     C1
T2   02-10 S1      P2    1        10    6     C1
T3   03-01 S2      P1    4        18    12    C1
T4   03-01 S2      P2    3        27    18    C1
O1   03-01 South   P3    1        20    1     C2
O2   03-02 South   P3    2        10    2     C2
O3   03-02 North   P9    1        5
==== ===== ======= ===== ======== ===== ===== ========
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests import builders
from tests.builders import MONDAY, export_file, order, page, product, store, till_line
from tests.compare import values
from tillhouse.named_queries import QUERIES

FEBRUARY_LOAD = date(2025, 2, 11)
FIRST_VISIT = {"transaction_ts": "2025-02-10 10:00:00", "load_date": FEBRUARY_LOAD}
SECOND_VISIT = {"store_id": "S2", "discount_pct": "10"}
APRON_ORDER = {"product_id": "P3", "shipping_region": "South", "customer_id": "C2"}
SUNDAY = "2025-03-02 12:00:00"
POS_FILE = "exports/pos/store_sales.csv"
NEW_STORES = [
    store("S1", store_name="Station"),
    store("S2", region="West"),
    store("S4"),
]

SOURCE_ROWS = {
    "store_sales": [
        till_line("T1", **FIRST_VISIT),
        till_line("T2", **FIRST_VISIT, product_id="P2", quantity="1"),
        till_line("T3", **SECOND_VISIT, quantity="4", total_amount="18.00"),
        till_line(
            "T4", **SECOND_VISIT, product_id="P2", quantity="3", total_amount="27.00"
        ),
    ],
    "online_sales": [
        order("O1", **APRON_ORDER, order_total="20.00", is_returned="1"),
        order("O2", **APRON_ORDER, order_total="10.00", quantity="2", order_ts=SUNDAY),
        order(
            "O3", product_id="P9", customer_id=None, is_returned="Y", order_ts=SUNDAY
        ),
    ],
    "product_catalog": [
        product("P1"),
        product("P2", product_name="Pan", unit_cost="6"),
        product("P3", product_name="Apron", category="Wear", unit_cost="1"),
    ],
    "store_master": [store("S1"), store("S2"), store("S3", region="South")],
    "pos_export_files": [
        export_file(
            1,
            POS_FILE,
            'quantity,transaction_id,store_id,product_id\n1,T5,S1,P1\n1,"T6',
        )
    ],
    "order_api_pages": [page(2, '{"error": "busy"}')],
    "store_export_files": builders.build_source_load(MONDAY, stores=NEW_STORES)[
        "store_export_files"
    ],
}

TYPE_CHECK = "column_type_conformance"
DISCOUNT_TYPE_WARNING = (
    "store_sales",
    "WARNING",
    8,
    1,
    12.5,
    "discount_pct: expected double, got int",
)

#: Expected rows for each query, in sorted order, after applying its entry in ``RESULT_FILTERS``, if any.
EXPECTED = {
    "sales_kpi_cards": [(100, 14, 7, 100 / 7, 0.5, 0.35, "2025-03", 3)],
    "product_kpi_cards": [(100, 14, 3, 100 / 3, 100)],
    "region_kpi_cards": [(100, 2, 1, "North", 14.5)],
    "dashboard_kpi_labels": [
        ("product", "product_revenue", "$0.0M"),
        ("product", "product_units_sold", "14"),
        ("product", "summed_customers", "3"),
        ("region", "avg_transaction_value", "$15"),
        ("region", "regions_covered", "2"),
        ("region", "top_region", "North"),
        ("sales", "avg_order_value", "$14"),
        ("sales", "online_revenue_share", "35.0%"),
        ("sales", "total_revenue", "$0.0M"),
        ("sales", "total_transactions", "7"),
    ],
    "top_regions": [("North", 70, 1, 2), ("South", 30, 2, 1)],
    "category_rank_table": [
        ("Home", 65, 10, 0.65, 1),
        ("Wear", 30, 3, 0.3, 2),
        (None, 5, 1, 0.05, 3),
    ],
    "category_treemap": [
        ("Home", "Kitchen", 65, 1, 65 / 95),
        ("Wear", "Kitchen", 30, 1, 30 / 95),
        (None, None, 5, 1, 1),
    ],
    "sales_star_slice": [
        ("2025-02", "North", "In-Store", 1, 20, 3, 2, 10, 0.4),
        ("2025-03", "North", "In-Store", 1, 45, 7, 2, 22.5, 1 / 3),
        ("2025-03", "North", "Online", 1, 5, 1, 1, 5, None),
        ("2025-03", "South", "Online", 2, 30, 3, 2, 15, 0.9),
    ],
    "store_performance": [
        ("S1", "High Street", "Mall", "North", 2, 1, 20, 20 / 65, 2),
        ("S2", "High Street", "Mall", "North", 2, 1, 45, 45 / 65, 1),
        ("S3", "High Street", "Mall", "South", 0, 0, 0, 0, 1),
    ],
    "sales_slicer_totals": [
        ("", None, None, None, None, 7, 14, 100, 2),
        ("region,category", None, "North", None, "Home", 4, 10, 65, 1),
        ("region,category", None, "North", None, None, 1, 1, 5, 0),
        ("region,category", None, "South", None, "Wear", 2, 3, 30, 1),
        ("year_month", "2025-02", None, None, None, 2, 3, 20, 1),
        ("year_month", "2025-03", None, None, None, 5, 11, 80, 2),
    ],
    "customer_cohort_retention": [
        ("2025-02", 0, 1, 1, 1, 20),
        ("2025-02", 1, 1, 1, 1, 45),
        ("2025-03", 0, 1, 1, 1, 30),
    ],
    "online_return_rates": [
        ("Wear", "App", 2, 2, 1, 0.5, 30, 10),
        (None, "App", 1, 0, 0, 0, 5, 5),
    ],
    "discount_margin": [
        ("Home", 0, 2, 20, 20, 8, 0.4),
        ("Home", 10, 2, 45, 45, 15, 1 / 3),
    ],
    "discount_response_fit": [("Home", "Kitchen", 4, 1.5, 0.2)],
    "product_affinity_pairs": [("P1", "P2", 2, 2, 2, 1)],
    "product_affinity_groups": [("P1", "P1", 2, 1), ("P2", "P1", 2, 1)],
    "late_arrival_profile": [
        ("online_sales", 1, 2, 1, 2 / 3),
        ("online_sales", 2, 1, 1, 1),
        ("store_sales", 1, 2, 1, 0.5),
        ("store_sales", 2, 2, 1, 1),
    ],
    "dq_orphan_keys": [("online_sales", "product_id", "P9", 1, MONDAY, MONDAY)],
    "dq_null_profile": [
        ("online_sales", "customer_id", 3, 1, 0, 1, "FAILED"),
        ("store_sales", "customer_id", 4, 0, 0, 1, "PASSED"),
    ],
    "dq_health_kpis": [
        ("2025-02", "ALL", 1, 0, 0),
        ("2025-03", "ALL", 10 / 11, 1, 1 / 33),
        ("ALL", "ALL", 21 / 22, 1, 1 / 54),
    ],
    "dq_column_types": [
        (FEBRUARY_LOAD, TYPE_CHECK, *DISCOUNT_TYPE_WARNING),
        (
            MONDAY,
            TYPE_CHECK,
            "online_sales",
            "WARNING",
            8,
            1,
            12.5,
            "is_returned: expected int, got string",
        ),
        (MONDAY, TYPE_CHECK, *DISCOUNT_TYPE_WARNING),
    ],
    "dq_required_columns": [
        (1, MONDAY, POS_FILE, "FAILED", 6, 2, "total_amount,transaction_ts")
    ],
    "ingest_rejects": [
        ("online_sales", 2, '{"error": "busy"}'),
        ("store_sales", 1, '1,"T6'),
    ],
    "store_change_impact": [
        (MONDAY, "S1", "update", "store_name", "North", "North", 0, 0),
        (MONDAY, "S2", "update", "region", "North", "West", 2, 45),
        (MONDAY, "S3", "delete", None, "South", None, 0, 0),
        (MONDAY, "S4", "insert", None, None, "North", 0, 0),
    ],
    "dashboard_export": [
        ("product", "category_ranks", 3),
        ("product", "category_treemap", 3),
        ("product", "category_trend", 4),
        ("product", "kpi_cards", 1),
        ("product", "top_names", 8),
        ("product", "top_products", 4),
        ("quality", "health_kpis", 9),
        ("quality", "scorecard", 8),
        ("region", "channel_shares", 4),
        ("region", "detail_table", 2),
        ("region", "kpi_cards", 1),
        ("region", "top_regions", 2),
        ("sales", "calendar", 21),
        ("sales", "kpi_cards", 1),
        ("sales", "month_over_month", 2),
        ("sales", "online_share", 3),
        ("sales", "revenue_by_channel", 2),
        ("sales", "revenue_over_time", 4),
        ("sales", "revenue_to_date", 21),
        ("sales", "revenue_vs_margin", 3),
        ("sales", "rolling_7_days", 21),
        ("sales", "smoothed_trend", 3),
        ("sales", "top_bottom_days", 6),
        ("sales", "year_over_year", 2),
    ],
}

RESULT_FILTERS = {
    "sales_slicer_totals": lambda df: df.filter(
        "grouped_by IN ('', 'year_month', 'region,category')"
    ),
    "dq_null_profile": lambda df: df.filter("column_name = 'customer_id'"),
    "dq_health_kpis": lambda df: df.filter("dataset = 'ALL'"),
    "ingest_rejects": lambda df: df.select("source", "delivery_id", "text"),
    "dashboard_export": lambda df: df.select("page", "visual", "row_count"),
}


def round_floats(rows: list[tuple]) -> list[list]:
    return [
        [round(value, 12) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = builders.write_tables(tmp_path_factory.mktemp("shop"), **SOURCE_ROWS)

    def run_query(name: str) -> list[tuple]:
        df = QUERIES[name](spark, data_dir)
        return values(RESULT_FILTERS[name](df) if name in RESULT_FILTERS else df)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert round_floats(results[name].result()) == round_floats(EXPECTED[name])
