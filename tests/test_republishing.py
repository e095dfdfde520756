"""Tests for updating a published lake: incremental loads, publishing from bronze and master data restatements."""

from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    TUESDAY,
    merge_table_rows,
    build_source_load,
    order,
    product,
    store,
    tables,
    till_line,
)
from tests.compare import assert_same_rows, values
from tests.faults import fail_before_commit
from tillhouse.jobs import daily_load, publish, validate
from tillhouse.jobs.ingest import land_load
from tillhouse.jobs.restatement import RESTATEMENT_IMPACT_TABLE, restate_masters
from tillhouse.plans import gold
from tillhouse.plans.model import SalesModel
from tillhouse.quality.gate import QualityGateError
from tillhouse.sources.lake import IncompleteTableError, Lake


def get_modification_times(lake: Lake, *path_parts: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.path(*path_parts)).rglob("*")
    }


def test_failed_first_load_logs_empty_tables_before_raising(spark, lake):
    land_load(
        lake,
        tables(
            spark, **build_source_load(MONDAY, [till_line("A", store_id="unlisted")])
        ),
        MONDAY,
    )
    with pytest.raises(QualityGateError) as exc_info:
        daily_load.publish_from_bronze(lake, MONDAY, raise_on_failure=True)
    blocking_check = "store_sales.referential_integrity_store_id"
    assert exc_info.value.blocked == {MONDAY: [blocking_check]}
    history_df = daily_load.table_history(lake).filter("layer <> 'bronze'")
    assert (
        values(history_df, "verdict", "blocking_checks", "row_count")
        == [("FAILED", blocking_check, 0)] * 11
    )
    assert values(history_df, "revenue") == [0] * 6 + [None] * 5


def test_restatement_applies_master_changes_and_recovers_from_interruption(spark, lake):
    pos_rows = [
        till_line(f"T{i}", store_id=f"S{i}", total_amount=f"{i}0") for i in (1, 2, 3)
    ]
    sales = {"store_sales": pos_rows, "online_sales": [order("O1")]}
    old_stores = [store("S1"), store("S2"), store("S3", region="NaN")]
    new_products = [product("P1", category="garden", unit_cost="4.10")]
    new_stores = [store("S1", region="West"), store("S3", region="East")]
    publish.publish_silver_and_gold(
        lake, tables(spark, **sales, store_master=old_stores)
    )
    snapshots = tables(
        spark,
        **merge_table_rows(
            build_source_load(MONDAY),
            build_source_load(TUESDAY, products=new_products, stores=new_stores),
        ),
    )
    with fail_before_commit(publish.SALES_FACT):
        restate_masters(lake, snapshots)
    with pytest.raises(IncompleteTableError):
        publish.gold_summary(lake)
    restate_masters(lake, snapshots)
    assert values(lake.gold(RESTATEMENT_IMPACT_TABLE).read()) == [
        ("2025-03", "East", "Garden", 0, 1, 0, 30, 0, 8.2),
        ("2025-03", "North", "Garden", 0, 1, 0, 5, 0, 4.1),
        ("2025-03", "North", "Home", 3, 0, 35, 0, 15, 0),
        ("2025-03", "West", "Garden", 0, 1, 0, 10, 0, 8.2),
    ]
    expected_model = SalesModel(
        tables(spark, **sales, product_catalog=new_products, store_master=new_stores)
    )
    assert_same_rows(lake.silver(publish.SALES_FACT).read(), expected_model.sales)
    assert_same_rows(
        lake.gold(publish.DAILY_FACT).read(), expected_model.daily_performance
    )
    assert values(publish.gold_summary(lake), "revenue") == [45] * 6
    mtimes_before_rerun = get_modification_times(lake)
    restate_masters(lake, snapshots)
    assert get_modification_times(lake) == mtimes_before_rerun


def test_flags_only_ids_in_channel_range_overlap_and_counts_shared_ids_once(
    spark, lake
):
    raw = tables(
        spark,
        store_sales=list(map(till_line, "ABCE")),
        online_sales=list(map(order, "CDEF")),
    )
    publish.publish_silver_and_gold(lake, raw)
    flagged_df = gold.flag_shared_id_candidates(lake.silver(publish.SALES_FACT).read())
    assert values(flagged_df.filter("id_may_be_shared"), "sale_id") == list("CCDEE")
    assert values(lake.gold("product_trends").read(), "num_orders") == [6]
    assert values(lake.gold("regional_insights").read(), "num_transactions") == [6]


def test_unflags_unique_ids_in_channel_range_overlap(spark, lake):
    model = SalesModel(
        tables(
            spark,
            store_sales=list(map(till_line, "ACEG")),
            online_sales=list(map(order, "ABFG")),
        )
    )
    flagged_df = gold.flag_shared_id_candidates(lake.stage("sales", model.sales))
    refined_df = gold.unflag_unique_ids(flagged_df, publish.create_staging_store(lake))
    assert values(refined_df.filter("id_may_be_shared"), "sale_id") == list("AAGG")
