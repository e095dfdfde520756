"""Tests for the cleansing rules, sales fact and quarantine. All invalid rows are synthetic."""

import json
from datetime import date

from tests.builders import order, product, store, tables, till_line
from tests.compare import assert_same_rows, values
from tests.odd_tables import EDGE_CASE_TABLES
from tillhouse.plans.model import SalesModel
from tillhouse.plans.quarantine import (
    validate_all_sources,
    build_quarantine,
    find_rule_violations,
)
from tillhouse.plans.silver import ONLINE_SALES, STORE_SALES, enrich_sales


def test_pos_row_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ("missing_key", till_line("", quantity="-1")),
        ("quantity_not_positive", till_line("A", quantity="0.5", total_amount="-1")),
        ("amount_invalid", till_line("B", total_amount="-1", transaction_ts="never")),
        ("amount_invalid", till_line("C", total_amount="NaN", discount_pct="")),
        ("bad_timestamp", till_line("D", transaction_ts="31-13-2026", store_id=None)),
        ("orphan_store", till_line("E", store_id="STR-9999")),
        ("orphan_store", till_line("F", store_id="")),
        (
            None,
            till_line(" ", quantity=None, product_id="PRD-999999", total_amount="0"),
        ),
    ]
    validated_df = STORE_SALES.assess(
        tables(spark, store_sales=[row for _, row in cases])["store_sales"]
    )
    assert [row.reason for row in validated_df.collect()] == [
        reason for reason, _ in cases
    ]


def test_order_requires_quantity_and_total_but_not_timestamp(spark):
    cases = [
        ("missing_key", order(None, shipping_region=None)),
        ("missing_region", order("A", shipping_region="  ", quantity=None)),
        ("quantity_not_positive", order("B", quantity=None)),
        ("amount_invalid", order("C", order_total=None)),
        ("orphan_product", order("D", product_id="PRD-999999")),
        (None, order("E", order_ts="never", product_id="unlisted")),
    ]
    validated_df = ONLINE_SALES.assess(
        tables(spark, online_sales=[row for _, row in cases])["online_sales"]
    )
    assert [row.reason for row in validated_df.collect()] == [
        reason for reason, _ in cases
    ]


def test_recomputes_only_unparseable_totals(spark):
    pricing = {"quantity": "1", "unit_price": "2.01", "discount_pct": "50"}
    pos_rows = [till_line(total, total_amount=total, **pricing) for total in ("7", "?")]
    model = SalesModel(tables(spark, store_sales=pos_rows))
    assert values(model.store_sales, "transaction_id", "total_amount") == [
        ("7", 7),
        ("?", 1.01),
    ]


def test_deduplication_keeps_earliest_valid_row_and_breaks_ties_by_lowest_values(spark):
    pos_rows = [
        till_line("A", transaction_ts="2025-01-01 00:00:00", quantity="-1"),
        till_line("A", transaction_ts="2025-03-02 00:00:00", quantity="1"),
        *(till_line("A", quantity=quantity) for quantity in (None, "10", "9")),
    ]
    deduplicated_df = SalesModel(tables(spark, store_sales=pos_rows)).store_sales
    assert values(deduplicated_df, "sale_date", "quantity") == [(date(2025, 3, 1), 9)]


def test_sales_fact_is_unaffected_by_row_order_and_duplicates(spark):
    duplicated = {name: rows[::-1] * 2 for name, rows in EDGE_CASE_TABLES.items()}
    assert_same_rows(
        SalesModel(tables(spark, **duplicated)).sales,
        SalesModel(tables(spark, **EDGE_CASE_TABLES)).sales,
    )


def test_anonymous_sales_match_sales_fact_without_customer_id(spark):
    model = SalesModel(tables(spark, **EDGE_CASE_TABLES))
    assert_same_rows(model.anonymous_sales, model.sales.drop("customer_id"))


def test_sales_without_region_are_quarantined(spark):
    raw = tables(
        spark,
        store_sales=[
            till_line("A"),
            till_line("B", store_id="S2"),
            till_line("C", store_id="unlisted"),
        ],
        online_sales=[
            order("A", shipping_region=" north"),
            order("D", shipping_region="NaN"),
            order("D"),
        ],
        store_master=[store("S1", region=" North "), store("S2", region=" ")],
    )
    assert values(
        SalesModel(raw).sales, "sale_id", "channel", "sub_channel", "region"
    ) == [
        ("A", "In-Store", None, "North"),
        ("A", "Online", "App", " north"),
    ]
    assert values(build_quarantine(raw), "record_key", "reason") == [
        ("B", "region_guard"),
        ("C", "region_guard"),
        ("D", "duplicate_key"),
        ("D", "region_guard"),
    ]


def test_quarantine_preserves_raw_record(spark):
    pos_row = till_line("", quantity=" 2.5 ", customer_id=None)
    rejected = find_rule_violations(
        tables(spark, store_sales=[pos_row])["store_sales"], STORE_SALES
    ).first()
    assert json.loads(rejected.raw_record) == pos_row | {
        "load_date": str(pos_row["load_date"])
    }


def test_catalog_join_does_not_duplicate_or_drop_sales(spark):
    catalog = [
        product("P1"),
        product("P1", unit_cost="4"),
        product("P2", unit_price=None),
        product(None),
    ]
    pos_rows = [
        till_line("A"),
        till_line("B", product_id="P2"),
        till_line("C", product_id=None),
    ]
    model = SalesModel(tables(spark, store_sales=pos_rows, product_catalog=catalog))
    enriched_df = enrich_sales(model.sales, model.catalog)
    assert values(enriched_df, "sale_id", "line_cost") == [
        ("A", 6),
        ("B", None),
        ("C", None),
    ]


def test_cleansing_handles_non_string_and_missing_columns(spark):
    raw_df = tables(spark, store_sales=[till_line("A")])["store_sales"]
    drifted_df = raw_df.withColumn("quantity", raw_df.quantity.cast("double")).drop(
        "customer_id"
    )
    assert values(STORE_SALES.clean(drifted_df), "quantity", "customer_id") == [
        (2, None)
    ]


def test_recomputed_total_uses_full_input_precision(spark):
    expected_totals = {
        ("1.01", "50"): 0.51,
        ("1.01", "50.00000001"): 0.5,
        ("1.01", " 50.000000000000000001 "): 0.5,
        ("0.004999999999999999", "0"): 0,
        ("1e-999999999", "0e999999999"): 0,
        ("1234567890123.455", "0"): 1234567890123.46,
        ("1e300", "50"): 5e299,
        ("1e300", "-1e300"): None,
    }
    pos_rows = [
        till_line(
            "A", quantity="1", unit_price=price, discount_pct=discount, total_amount=""
        )
        for price, discount in expected_totals
    ]
    validated_df = STORE_SALES.assess(
        tables(spark, store_sales=pos_rows)["store_sales"]
    )
    assert [row.total_amount for row in validated_df.collect()] == list(
        expected_totals.values()
    )


def test_single_pass_validation_matches_cleansing_when_hot_key_spans_partitions(spark):
    raw = tables(spark, **EDGE_CASE_TABLES)
    for dataset, result in validate_all_sources(
        {name: df.repartition(5) for name, df in raw.items()}
    ).items():
        assert_same_rows(result.silver(), result.cleansing.clean(raw[dataset]))
        assert result.rows.count() == len(EDGE_CASE_TABLES[dataset])
        assert result.quarantined().filter("raw_record IS NULL").isEmpty()
