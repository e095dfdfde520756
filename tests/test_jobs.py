"""Tests for batch job behavior on quality gate failures, interruptions and reruns."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    merge_table_rows,
    build_source_load,
    order,
    product,
    tables,
    till_line,
)
from tests.compare import values
from tests.faults import fail_before_commit
from tillhouse.jobs import daily_load, publish, validate
from tillhouse.jobs.dashboards import export_dashboards, read_export
from tillhouse.jobs.full_refresh import run_full_refresh
from tillhouse.jobs.ingest import read_bronze_tables
from tillhouse.jobs.snapshots import CATALOG_SNAPSHOTS
from tillhouse.jobs.transform import TransformRun
from tillhouse.plans.gold import sales_performance_daily
from tillhouse.plans.model import SalesModel
from tillhouse.quality.gate import QualityGateError
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.lake import IncompleteTableError, Lake, Table


def list_parquet_files(lake: Lake, *path_parts: str) -> set[Path]:
    return set(Path(lake.path(*path_parts)).rglob("*.parquet"))


def test_failed_load_preserves_published_tables(spark, lake):
    loads = merge_table_rows(
        build_source_load(MONDAY, [till_line("A")]),
        build_source_load(TUESDAY, [till_line("B", store_id="STR-9999")]),
    )
    assert daily_load.run_daily_load(lake, tables(spark, **loads), MONDAY)
    published_files = list_parquet_files(lake, "silver") | list_parquet_files(
        lake, "gold"
    )
    assert not daily_load.run_daily_load(lake, tables(spark, **loads), TUESDAY)
    assert published_files <= list_parquet_files(lake)
    runs = values(
        daily_load.run_history(lake),
        "load_date",
        "status",
        "gross_revenue",
        "published_load_date",
    )
    assert runs == [(MONDAY, "PASSED", 10, MONDAY), (TUESDAY, "FAILED", None, MONDAY)]
    assert set(values(lake.log(validate.SCORECARD).read(), "load_date")) == {MONDAY}


def test_rerunning_interrupted_load_is_idempotent(spark, lake):
    source_tables = tables(
        spark, **build_source_load(MONDAY, [till_line("A")], [order("B")])
    )
    with fail_before_commit(daily_load.RUN_LOG):
        daily_load.run_daily_load(lake, source_tables, MONDAY)
    daily_load.run_daily_load(lake, source_tables, MONDAY)
    assert read_bronze_tables(lake, [MONDAY])["store_sales"].count() == 1
    logs = (validate.CHECK_LOG, validate.SCORECARD, daily_load.RUN_LOG)
    assert [lake.log(name).read().count() for name in logs] == [11, 4, 1]


def test_validation_logs_before_raising_and_overwrites_only_current_load(spark, lake):
    validate.backfill_check_log(
        lake,
        tables(spark, store_sales=[till_line("A"), till_line("B", load_date=TUESDAY)]),
    )
    with pytest.raises(
        QualityGateError, match="store_sales.referential_integrity_product_id"
    ):
        validate.validate(
            lake,
            tables(spark, store_sales=[till_line("B", product_id="unlisted")]),
            TUESDAY,
        )
    status_counts = (
        lake.log(validate.CHECK_LOG).read().groupBy("load_date", "status").count()
    )
    assert values(status_counts) == [
        (MONDAY, "PASSED", 11),
        (TUESDAY, "FAILED", 1),
        (TUESDAY, "PASSED", 10),
    ]


def test_full_refresh_overwrites_previous_run_and_feeds_dashboards(spark, lake):
    run_full_refresh(
        lake,
        tables(
            spark, store_sales=[till_line("old", transaction_ts="2020-01-01 00:00:00")]
        ),
    )
    raw = tables(
        spark, store_sales=[till_line("A"), till_line(None)], online_sales=[order("B")]
    )
    metrics = run_full_refresh(lake, raw).first()
    assert metrics == (4, 3, 2, 1, 2, 1, 1, 10, 1)
    saved_metrics = json.loads(Path(lake.path("runs", "full_refresh.json")).read_text())
    assert saved_metrics.pop("runtime_seconds") > 0
    assert saved_metrics == metrics.asDict()
    assert values(publish.gold_summary(lake), "revenue") == [15] * 6
    with pytest.raises(IncompleteTableError, match=validate.SCORECARD):
        export_dashboards(lake)
    exported = {visual.name: visual for visual in export_dashboards(lake, ["sales"])}
    assert values(
        read_csv(spark, exported["calendar"].folder(lake)), "calendar_date"
    ) == ["2025-03-01"]
    channels = values(
        read_export(lake, exported["revenue_by_channel"]),
        "channel",
        "total_revenue",
        "share_label",
    )
    assert channels == [("In-Store", 10, "67%"), ("Online", 5, "33%")]


def test_transform_reports_failure_and_resumes_from_failed_stage(spark, lake):
    run = TransformRun(lake, tables(spark, store_sales=[till_line("A")]), "nightly")
    with fail_before_commit("regional_insights"):
        run.start()
    assert (
        json.loads(Path(lake.path("runs", "nightly", "failure-1.json")).read_text())[
            "stage"
        ]
        == "gold"
    )
    assert not lake.log(validate.SCORECARD).is_complete()
    silver_files = list_parquet_files(lake, "silver")
    run.start()
    assert run.finished() == {"silver": 1, "gold": 2, "report": 2}
    assert list_parquet_files(lake, "silver") == silver_files
    assert set(values(publish.gold_summary(lake), "row_count", "revenue")) == {(1, 10)}
    with fail_before_commit("product_trends"):
        publish.publish_gold(lake, ["product_trends"])
    assert run.finished() == {"silver": 1}


@pytest.fixture
def published(spark, lake) -> Lake:
    lines = [till_line("A"), till_line("B", transaction_ts="2025-01-01 09:00:00")]
    model = SalesModel(tables(spark, store_sales=lines))
    silver = {
        publish.SALES_FACT: model.sales,
        "product_catalog": model.catalog,
        "store_master": model.stores,
    }
    for name, df in silver.items():
        lake.silver(name).replace(df)
    publish.publish_gold(lake, [publish.DAILY_FACT])
    return lake


def test_snapshot_changes_are_logged_exactly_once_after_interruption(spark, lake):
    snapshots = merge_table_rows(
        build_source_load(
            MONDAY, products=[product("P1", category=" HOME"), product("P2")]
        ),
        build_source_load(
            TUESDAY,
            products=[
                product("P1", unit_price="6", supplier=None),
                product("P2", unit_price="?"),
            ],
        ),
        build_source_load(WEDNESDAY, products=[]),
    )
    raw = tables(spark, **snapshots)
    publish.publish_cleansed(lake, raw, "product_catalog")
    with fail_before_commit("product_catalog"):
        CATALOG_SNAPSHOTS.merge(lake, raw["catalog_export_files"])
    for _ in range(2):
        CATALOG_SNAPSHOTS.merge(lake, raw["catalog_export_files"])
    assert values(CATALOG_SNAPSHOTS.logged_changes(lake)) == [
        (MONDAY, "P2", "insert", None, None, 5),
        (TUESDAY, "P1", "update", "unit_price,supplier", 5, 6),
        (TUESDAY, "P2", "delete", None, 5, None),
    ]
    assert values(
        lake.silver("product_catalog").read(), "product_id", "unit_price"
    ) == [("P1", 6)]
