"""Tests for data quality checks, the quality gate and quality reports. All invalid rows are synthetic."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_df,
    order,
    tables,
    till_line,
    write_tables,
)
from tests.compare import values
from tests.odd_tables import EDGE_CASE_TABLES
from tillhouse.jobs.queries import validate_bronze
from tillhouse.plans.model import SalesModel
from tillhouse.quality import drift, profiles, queries, reconciliation
from tillhouse.quality.acceptance import Expectations, acceptance_checks
from tillhouse.quality.checks import (
    ColumnTypes,
    ForeignKey,
    NonNegative,
    NotNull,
    RequiredColumns,
    RowCheck,
    UniqueKey,
    run_checks,
)
from tillhouse.quality.gate import QualityGateError, enforce_gate
from tillhouse.quality.scorecard import build_scorecard
from tillhouse.quality.suites import LOAD_CHECKS


class OverweightCheck(RowCheck):
    name = "weight_limit"

    def is_broken(self, df):
        return F.col("weight").between(30, 1000)

    def details(self, df):
        return "Parcels of 30 kg or more"


@pytest.fixture(scope="module")
def depot(spark):
    parcels = [
        (1, "north", 2.0),
        (2, " ", -1.0),
        (2, None, float("nan")),
        (None, "east", None),
        (None, "east", 31.0),
    ]
    return {
        "parcels": create_df(
            spark, "id int, route string, weight double", [*parcels, (3, "north", 0.0)]
        ),
        "routes": create_df(
            spark, "name string", [("north",), ("north",), ("east",), (None,)]
        ),
    }


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (RequiredColumns(["id", "route"]), ("PASSED", 2, 0, 0)),
        (RequiredColumns(["id", "Route", "size"]), ("FAILED", 3, 2, 66.6667)),
        (ColumnTypes({"id": "int", "size": "int"}), ("PASSED", 2, 0, 0)),
        (ColumnTypes({"id": "bigint", "weight": "double"}), ("WARNING", 2, 1, 50)),
        (NotNull(["id", "route"]), ("FAILED", 6, 4, 66.6667)),
        (NotNull(["size"]), ("FAILED", 6, 6, 100)),
        (NonNegative(["id"]), ("PASSED", 6, 0, 0)),
        (NonNegative(["id", "weight"]), ("WARNING", 6, 2, 33.3333)),
        (ForeignKey("route", "routes", "name"), ("FAILED", 6, 2, 33.3333)),
        (UniqueKey(["id"]), ("WARNING", 6, 2, 33.3333)),
        (UniqueKey(["id", "route"]), ("WARNING", 6, 1, 16.6667)),
        (OverweightCheck(), ("WARNING", 6, 1, 16.6667)),
    ],
    ids=lambda value: type(value).__name__,
)
def test_checks_run_on_arbitrary_tables(depot, check, expected):
    results_df = run_checks(depot, {"parcels": [check]})
    assert values(
        results_df, "status", "records_checked", "records_failed", "failure_rate_pct"
    ) == [expected]


def test_check_fails_at_two_percent_threshold(spark):
    df = create_df(
        spark,
        "size int, id int",
        [(size, index or None) for size in (50, 51) for index in range(size)],
    )
    results_df = run_checks({"rows": df}, {"rows": [NotNull(["id"])]}, by=["size"])
    assert values(results_df, "size", "status") == [(50, "FAILED"), (51, "WARNING")]


def test_gate_blocks_only_on_failed_checks(depot):
    enforce_gate(run_checks(depot, {"parcels": [UniqueKey(["id"])]}))
    with pytest.raises(QualityGateError) as exc_info:
        enforce_gate(
            run_checks(
                depot, {"parcels": [UniqueKey(["id"]), RequiredColumns(["size"])]}
            )
        )
    assert exc_info.value.blocked == {None: ["parcels.required_columns_present"]}


def test_scorecard_reports_per_load_and_cumulative_results(spark):
    raw = tables(
        spark,
        store_sales=[till_line("A"), till_line("A"), till_line("A", load_date=TUESDAY)],
    )
    scores_df = build_scorecard(run_checks(raw, LOAD_CHECKS, by=["load_date"])).filter(
        F.col("load_date") == TUESDAY
    )
    assert values(
        scores_df,
        "dataset",
        "scope",
        "checks_run",
        "checks_passed",
        "total_records_flagged",
    ) == [
        ("online_sales", "run", 5, 5, 0),
        ("online_sales", "to_date", 10, 10, 0),
        ("store_sales", "run", 6, 6, 0),
        ("store_sales", "to_date", 12, 11, 1),
    ]


def test_single_nonconforming_value_widens_inferred_type(spark):
    cases = [
        ("int", ["+1", "", None]),
        ("bigint", ["1", "2147483648"]),
        ("double", ["1", " 1", "NaN", "9223372036854775808"]),
        ("date", ["2024-02-29"]),
        ("timestamp", ["2024-02-29", "2024-03-01T10:00"]),
        ("string", ["2024-02-29", "1"]),
        ("string", [None]),
    ]
    pos_rows = [
        till_line("A", quantity=raw_value, load_date=MONDAY + timedelta(day))
        for day, (_, raw_values) in enumerate(cases)
        for raw_value in raw_values
    ]
    types_df = drift.infer_column_types(
        tables(spark, store_sales=pos_rows), ("store_sales",)
    ).filter("column_name = 'quantity'")
    assert [dtype for _, dtype in values(types_df, "load_date", "inferred_type")] == [
        dtype for dtype, _ in cases
    ]


def test_flags_low_volume_and_missing_loads(spark):
    row_counts = [10, 12, 10, 4, 0, 10]
    pos_rows = [
        till_line("A", load_date=MONDAY + timedelta(weeks=week))
        for week, n in enumerate(row_counts)
        for _ in range(n)
    ]
    volumes_df = profiles.profile_load_volumes(
        {"store_sales": tables(spark, store_sales=pos_rows)["store_sales"]}
    )
    flagged = values(
        volumes_df.filter("status <> 'PASSED'"), "row_count", "usual_rows", "status"
    )
    assert flagged == [(0, 10, "FAILED"), (4, 10, "WARNING")]


def test_stopped_feed_fails_on_every_expected_load_date(spark, tmp_path):
    pos_rows = [till_line("A", load_date=MONDAY + timedelta(day)) for day in range(28)]
    orders = [order("B", load_date=MONDAY + timedelta(day)) for day in range(14)]
    data_dir = write_tables(tmp_path, store_sales=pos_rows, online_sales=orders)
    expected = {
        None: [("online_sales", 14)],
        30: [("online_sales", 17), ("store_sales", 3)],
        13: [],
    }
    for as_of_offset, failures in expected.items():
        volumes_df = queries.dq_load_volumes(
            spark, data_dir, as_of_offset and MONDAY + timedelta(as_of_offset)
        )
        assert (
            values(volumes_df.filter("status <> 'PASSED'").groupBy("dataset").count())
            == failures
        )


def test_long_outage_does_not_become_volume_baseline(spark):
    pos_rows = [
        till_line("A", load_date=MONDAY + timedelta(day)) for day in (*range(14), 56)
    ]
    volumes_df = profiles.profile_load_volumes(
        {"store_sales": tables(spark, store_sales=pos_rows)["store_sales"]}
    )
    assert values(volumes_df.groupBy("row_count", "status").count()) == [
        (0, "FAILED", 42),
        (1, "PASSED", 15),
    ]


def test_gate_reports_failed_checks_per_load(spark, tmp_path):
    pos_rows = [
        till_line("A", store_id="unlisted"),
        till_line("B", load_date=TUESDAY),
        till_line("C", product_id="unlisted", load_date=WEDNESDAY),
    ]
    data_dir = write_tables(tmp_path, store_sales=pos_rows)
    store_check, product_check = (
        f"store_sales.referential_integrity_{key}" for key in ("store_id", "product_id")
    )
    with pytest.raises(QualityGateError) as exc_info:
        queries.dq_gate(spark, data_dir, raise_on_failure=True)
    assert exc_info.value.blocked == {MONDAY: [store_check], WEDNESDAY: [product_check]}
    with pytest.raises(
        QualityGateError, match=f"^Load 2025-03-05 is blocked by {product_check}$"
    ):
        queries.dq_gate(spark, data_dir, raise_on_failure=True, load_date=WEDNESDAY)
    assert values(
        queries.dq_gate(spark, data_dir, raise_on_failure=True, load_date=TUESDAY),
        "verdict",
    ) == ["PASSED"]
    with pytest.raises(
        QualityGateError,
        match=f"^The data is blocked by {product_check}, {store_check}$",
    ):
        validate_bronze(spark, data_dir, raise_on_failure=True)


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    pos_rows = [
        till_line("A"),
        till_line("A", load_date=TUESDAY),
        till_line("B"),
        till_line("B", total_amount="9"),
    ]
    raw = tables(
        spark, store_sales=[*pos_rows, till_line("C"), till_line(""), till_line(None)]
    )
    duplicates_df = profiles.duplicate_keys(raw["store_sales"], "store_sales")
    assert values(duplicates_df, "record_key", "versions", "loads") == [
        ("A", 1, 2),
        ("B", 2, 1),
        (None, 1, 1),
    ]


def test_revenue_bridge_reconciles_to_sales_fact(spark):
    model = SalesModel(tables(spark, **EDGE_CASE_TABLES))
    differences = Counter()
    for row in reconciliation.build_revenue_bridge(model.raw, model.stores).collect():
        for metric in ("row_count", "amount"):
            differences[row.dataset, metric] += Decimal(str(row[metric])) * (
                -1 if row.step == "reported" else 1
            )
    assert list(differences.values()) == [0, 0, 0, 0]


def test_total_reconciliation_has_one_cent_tolerance(spark):
    pos_rows = [
        till_line("A", total_amount="10.01"),
        till_line("B", discount_pct="10"),
        till_line("C", quantity=None),
    ]
    model = SalesModel(
        tables(
            spark, store_sales=pos_rows, online_sales=[order("D", order_total="4.98")]
        )
    )
    mismatches_df = reconciliation.find_total_mismatches(
        model.store_sales, model.online_sales
    )
    assert values(mismatches_df, "sale_id", "difference") == [("B", 1), ("D", -0.02)]


def test_acceptance_checks_use_configured_expectations(spark):
    model = SalesModel(
        tables(
            spark,
            store_sales=[till_line("A"), till_line("A")],
            online_sales=map(order, "BC"),
        )
    )
    results_df = acceptance_checks(
        model.raw, model.sales, Expectations(4, 4, 1, 1, 2, quarantine_rate=0.25)
    )
    failed_checks = values(results_df.filter("NOT passed"), "check_name", "observed")
    assert failed_checks == [("quarantine_rate", 0.25), ("regions_covered", 1)]


def test_each_foreign_key_uses_its_own_reference_table_and_type(spark):
    parcels = [("a", "b", 1), ("b", "a", 1), ("b", "b", 2), ("", "b", 1)]
    datasets = {
        "parcels": create_df(spark, "route string, van string, zone int", parcels),
        "routes": create_df(spark, "route string", [("a",), ("",)]),
        "vans": create_df(spark, "van string", [("b",), ("b",)]),
        "zones": create_df(spark, "zone double", [(1.0,), (2.0,)]),
    }
    suite = [ForeignKey(column, f"{column}s") for column in ("route", "van", "zone")]
    results_df = run_checks(datasets, {"parcels": suite}).orderBy("check_name")
    assert [row.records_failed for row in results_df.collect()] == [3, 1, 0]
