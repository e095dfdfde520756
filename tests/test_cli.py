"""Test the CLI end to end: argument handling, exit codes and output files."""

import csv
import re

import pytest

from tests.builders import (
    MONDAY,
    TUESDAY,
    merge_table_rows,
    build_source_load,
    append_parquet_file,
    order,
    product,
    store,
    till_line,
    write_tables,
)
from tests.compare import values
from tillhouse.cli import BLOCKED, main
from tillhouse.named_queries import QUERIES
from tillhouse.sources.csv_files import read_csv


@pytest.fixture
def tillhouse(spark, lake):
    def run_cli(*args: object) -> int:
        return main([*map(str, args), "--lake", lake.root], spark)

    return run_cli


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_validates_parameters_and_writes_csv(spark, tmp_path):
    sales_rows = [
        till_line(
            str(day), transaction_ts=f"2025-03-0{day} 10:00:00", total_amount=str(day)
        )
        for day in (1, 2, 3)
    ]
    options = [
        "--source",
        write_tables(tmp_path, store_sales=sales_rows),
        "--first",
        "2025-03-02",
        "--n",
        "1",
    ]
    assert (
        main(
            [
                "query",
                "top_bottom_days",
                *options,
                "--format",
                "csv",
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert values(read_csv(spark, f"{tmp_path}/out"), "side", "total_revenue") == [
        ("bottom", "2.0"),
        ("top", "3.0"),
    ]
    assert values(read_csv(spark, f"{tmp_path}/out"), "sale_date") == [
        "2025-03-02",
        "2025-03-03",
    ]
    with pytest.raises(SystemExit, match="dim_date has no parameter first, n"):
        main(["query", "dim_date", *options], spark)


def test_rows_option_limits_output(tillhouse, capsys):
    tillhouse("sql", "SELECT 'row' || id FROM range(9) ORDER BY id", "--rows", 2)
    assert re.findall(r"row\d", capsys.readouterr().out) == ["row0", "row1"]


def test_blocked_load_returns_dedicated_exit_code(tillhouse, tmp_path, capsys):
    source_dir = write_tables(
        tmp_path, **build_source_load(MONDAY, [till_line("A", store_id="unlisted")])
    )
    assert (
        tillhouse("daily-load", "--source", source_dir, "--load-date", MONDAY)
        == BLOCKED
    )
    assert "store_sales.referential_integrity_store_id" in capsys.readouterr().err


def test_landed_loads_are_validated_published_and_merged_from_bronze(
    tillhouse, lake, tmp_path, capsys
):
    loads = build_source_load(MONDAY, [till_line("A")]), build_source_load(
        TUESDAY, [till_line("B", product_id="unlisted")]
    )
    assert (
        tillhouse(
            "land", "--source", write_tables(tmp_path, **merge_table_rows(*loads))
        )
        == 0
    )
    assert tillhouse("validate", "--load-date", TUESDAY) == BLOCKED
    stdout, stderr = capsys.readouterr()
    assert (
        "Load 2025-03-04 is blocked by store_sales.referential_integrity_product_id\n"
        in stderr
    )
    checks = [
        (dataset, check_name)
        for check_name, dataset in re.findall(
            r"^\|(\w+) *\|(\w+_sales)", stdout, re.MULTILINE
        )
    ]
    assert len(checks) == 11 and checks == sorted(checks)
    assert tillhouse("daily-load", "--load-date", MONDAY) == 0
    assert tillhouse("merge-sales", "--landed-until", TUESDAY) == 0
    assert values(lake.gold("regional_insights").read(), "gross_revenue") == [20]


def test_csv_full_refresh_and_merges_are_queryable_with_sql(
    tillhouse, tmp_path, capsys
):
    row_by_table = {
        "store_sales": till_line("A"),
        "online_sales": order("B"),
        "product_catalog": product("P1"),
        "store_master": store("S1"),
    }
    for table_name, row in row_by_table.items():
        with open(tmp_path / f"{table_name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([row.keys(), row.values()])
    load = build_source_load(
        MONDAY,
        [till_line("C", total_amount="100")],
        stores=[store("S1", region="West")],
    )
    incremental_dir = write_tables(tmp_path / "deliveries", **load)
    assert tillhouse("full-refresh", "--source", tmp_path) == 0
    assert tillhouse("merge-snapshots", "stores", "--source", incremental_dir) == 0
    assert tillhouse("merge-sales", "--source", incremental_dir) == 0
    tillhouse(
        "sql",
        "SELECT region || int(sum(gross_revenue)) FROM gold_sales_performance_daily GROUP BY region",
    )
    stdout = capsys.readouterr().out
    assert "North15" in stdout and "West100" in stdout


def test_stream_processes_available_data_and_stops(tillhouse, tmp_path, capsys):
    append_parquet_file(tmp_path, "store_sales", [till_line("A"), till_line("A")])
    assert tillhouse("stream", "store-sales", "--source", tmp_path) == 0
    tillhouse("sql", "SELECT collect_list(transaction_id) FROM silver_store_sales_live")
    assert "[A]" in capsys.readouterr().out


def test_loads_are_published_individually_then_restated(tillhouse, lake, tmp_path):
    load = build_source_load(
        MONDAY,
        [till_line("B", total_amount="100")],
        stores=[store("S1", region="West")],
    )
    source_dir = write_tables(tmp_path, store_sales=[till_line("A")], **load)
    for command in (["full-refresh"], ["merge-sales", "--each-load"], ["restate"]):
        assert tillhouse(*command, "--source", source_dir) == 0
    assert (
        values(lake.log("merge_runs").read(), "revenue", "rows_changed")
        == [(110, 1)] * 6
    )
    assert values(lake.gold("regional_insights").read(), "region", "gross_revenue") == [
        ("West", 110)
    ]
