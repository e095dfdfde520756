"""Tests for corrections across micro-batches. Each job fails after writing its second batch and replays it on restart."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    TUESDAY,
    append_parquet_file,
    export_file,
    order,
    page,
    tables,
    till_line,
)
from tests.compare import assert_same_rows, values
from tillhouse.plans.model import SalesModel
from tillhouse.streaming import jobs, state
from tillhouse.streaming.sources import read_parquet_stream, run_available_now

EARLY = "2024-06-01 08:00:00"
EARLIER = "2024-01-01 08:00:00"
OVERSIZED_SALES = [
    till_line("X", total_amount="1e300"),
    till_line("Y", total_amount="1e17"),
]
POS_BATCHES = [
    [
        till_line("A"),
        till_line("B", transaction_ts="2025-02-01 08:00:00"),
        till_line("C", quantity=None),
        *OVERSIZED_SALES,
    ],
    [
        till_line("A", transaction_ts=EARLY),
        till_line("C", quantity="-1"),
        till_line("D", store_id="S2"),
    ],
    [till_line(key, transaction_ts=EARLIER, total_amount="7") for key in "AABXY"]
    + [till_line("C", quantity=None)],
]


@pytest.fixture
def run(spark, tmp_path):
    def failing_for_each_batch(stream, lake, name, process):
        def process_then_fail_second_batch(batch_df, batch_id):
            process(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the batch was committed")

        return state.for_each_batch(stream, lake, name, process_then_fail_second_batch)

    def run_job(job, *args, **sources: list[list[dict]]) -> None:
        def run_stream() -> None:
            run_available_now(
                job(
                    *(
                        read_parquet_stream(spark, name, str(tmp_path / name), 1)
                        for name in sources
                    ),
                    *args,
                )
            )

        for name, batches in sources.items():
            for rows in batches:
                append_parquet_file(tmp_path, name, rows)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(jobs, "for_each_batch", failing_for_each_batch)
            run_stream()
        run_stream()

    return run_job


def test_each_pos_export_is_ingested_exactly_once(run, lake):
    content = 'transaction_id\nA\nA\n"cut off'
    files = [(1, content, TUESDAY), (2, content, MONDAY), (3, "", MONDAY)]
    batches = [
        [export_file(file_id, "exports/pos/store_sales.csv", *rest)]
        for file_id, *rest in files
    ]
    run(jobs.land_till_exports, lake, pos_export_files=batches)
    ingested = values(
        jobs.summarize_ingested_pos_files(lake), "file_id", "rows_landed", "rejects"
    )
    assert ingested == [(1, 2, 1), (2, 2, 1), (3, 0, 0)]


def test_streaming_store_sales_match_batch_result(spark, run, lake):
    run(jobs.maintain_store_sales, lake, store_sales=POS_BATCHES)
    live_df = jobs.get_live_store_sales(lake).read()
    assert_same_rows(
        live_df, SalesModel(tables(spark, store_sales=sum(POS_BATCHES, []))).store_sales
    )
    rejected_df = jobs.get_batch_partitioned_table(
        lake, "silver", "dq_quarantine_live"
    ).read()
    assert values(rejected_df, "record_key", "reason") == [
        ("C", "quantity_not_positive")
    ]


def test_superseded_sales_are_retracted_from_live_daily_fact(spark, run, lake):
    orders = [
        [order("A", order_ts=None), order("B", order_ts=None)],
        [order("A")],
        [order("A", shipping_region="NaN")],
    ]
    model = SalesModel(
        tables(spark, store_sales=sum(POS_BATCHES, []), online_sales=sum(orders, []))
    )
    run(
        jobs.maintain_daily_fact,
        model.catalog,
        model.stores,
        lake,
        store_sales=POS_BATCHES,
        online_sales=orders,
    )
    assert_same_rows(lake.gold(jobs.LIVE_DAILY_FACT).read(), model.daily_performance)


def test_hourly_totals_count_refetched_and_corrected_orders_once(run, lake):
    original, correction = (
        json.dumps({"orders": orders}, default=str)
        for orders in (
            [order("A"), order("B")],
            [order("B", order_ts=EARLIER, order_total="8")],
        )
    )
    batches = [
        [page(1, original)],
        [page(2, correction), page(3, original[:-1])],
        [page(4, original)],
    ]
    run(jobs.maintain_hourly_orders, lake, order_api_pages=batches)
    hourly_df = (
        lake.gold(jobs.HOURLY_ORDERS)
        .read()
        .selectExpr("string(hour_start)", "num_orders", "revenue")
    )
    assert values(hourly_df) == [(EARLIER, 1, 8), ("2025-03-01 11:00:00", 1, 5)]
    assert values(
        jobs.get_batch_partitioned_table(
            lake, "bronze", "rejects", "order_pages_live"
        ).read(),
        "page_id",
    ) == [3]


def test_quality_monitor_counts_each_row_once(run, lake):
    run(jobs.monitor_store_quality, lake, store_sales=POS_BATCHES)
    weekly_metrics = values(lake.gold(jobs.STORE_MONITOR).read())
    assert weekly_metrics == [
        (MONDAY, "S1", 13, 1, 7.6923, "FAILED"),
        (MONDAY, "S2", 1, 0, 0, "PASSED"),
    ]


def test_batch_io_does_not_grow_with_history(spark, lake):
    def create_raw_df(*rows: dict):
        return tables(spark, store_sales=rows)["store_sales"]

    live_table = jobs.get_live_store_sales(lake)
    pos_rows = [till_line(f"T{i:03}") for i in range(100)]
    for batch_id in range(20):
        batch_df = create_raw_df(*pos_rows[5 * batch_id : 5 * batch_id + 5])
        assert live_table.files_with_keys(batch_df, batch_id) == []
        live_table.record(batch_df, batch_id)
    table_dir = Path(lake.path(*live_table.steps))
    existing_files = set(table_dir.rglob("*.parquet"))
    assert len(existing_files) <= 5

    correction = till_line("T007", transaction_ts=EARLY)
    assert len(live_table.files_with_keys(create_raw_df(correction), 20)) == 1
    assert values(
        live_table.record(create_raw_df(correction), 20), "transaction_id", "weight"
    ) == [("T007", -1), ("T007", 1)]
    (new_file,) = set(table_dir.rglob("*.parquet")) - existing_files
    assert spark.read.parquet(str(new_file)).count() == 1
    assert_same_rows(
        live_table.read(),
        live_table.cleansing.clean(create_raw_df(*pos_rows, correction)),
    )


def record_correction_batch(spark, lake):
    live_table = jobs.get_live_store_sales(lake)
    live_table.record(
        tables(spark, store_sales=list(map(till_line, "ACE")))["store_sales"], 0
    )
    pos_rows = [till_line("C", transaction_ts=EARLY), *map(till_line, "BDE")]
    return live_table.record(tables(spark, store_sales=pos_rows)["store_sales"], 1)


def test_batch_is_matched_to_existing_rows_by_key_only(spark, lake):
    record_correction_batch(spark, lake)
    matched_keys_df = lake.table(
        "staging", f"silver.{jobs.LIVE_STORE_SALES}.contested"
    ).read()
    assert sorted(map(tuple, matched_keys_df.collect())) == [("C",), ("E",)]


def test_rows_with_new_keys_are_not_staged_twice(spark, lake):
    changes_df = record_correction_batch(spark, lake)
    assert values(changes_df, "transaction_id", "weight") == [
        ("B", 1),
        ("C", -1),
        ("C", 1),
        ("D", 1),
    ]
    staged_df = lake.table("staging", f"silver.{jobs.LIVE_STORE_SALES}.changes").read()
    assert values(staged_df, "transaction_id") == ["C", "C"]
