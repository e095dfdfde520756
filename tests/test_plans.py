"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import MONDAY, create_df, tables, till_line
from tests.compare import assert_same_rows
from tillhouse.analytics import customers
from tillhouse.models.categories import predict_categories
from tillhouse.models.recommendations import recommend
from tillhouse.named_queries import QUERIES
from tillhouse.operators import joins
from tillhouse.plans import gold
from tillhouse.plans.model import SalesModel
from tillhouse.plans.quarantine import validate_rows
from tillhouse.plans.silver import STORE_SALES, with_product
from tillhouse.quality.checks import run_checks
from tillhouse.quality.suites import PRODUCT_FOREIGN_KEY, STORE_FOREIGN_KEY
from tillhouse.reports.sales import between
from tillhouse.session import materialize
from tillhouse.sources.raw import SourceTables


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "sales_performance_daily",
        "regional_insights",
        "sales_slicer_totals",
        "revenue_to_date",
        "dq_gate",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas",
        plan_of(QUERIES[name](spark, sample_dir)),
    )


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    scans = re.findall(
        "ReadSchema: .*",
        plan_of(QUERIES["sales_performance_monthly"](spark, sample_dir)),
    )
    assert len(scans) == 3
    assert not re.search(
        "payment_method|customer_id|is_returned|load_date", " ".join(scans)
    )


def test_deduplication_applies_partial_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(QUERIES["silver_store_sales"](spark, sample_dir)),
    )


@pytest.mark.parametrize("name", ["product_trends", "product_abc_classes"])
def test_product_ranking_windows_are_partitioned_by_range(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert set(re.findall(r"windowspecdefinition\((\w+)[^)]*product_id", plan)) == {
        "_range"
    }


def test_silver_and_quarantine_share_one_shuffle_and_one_parse(
    session, sample_dir, plan_of
):
    model = SalesModel.over(session, sample_dir)
    plan = plan_of(
        validate_rows(model.raw["store_sales"], STORE_SALES, model.raw["store_master"])
    )
    assert (
        plan.count("hashpartitioning")
        == plan.count("store_sales.parquet")
        == plan.count("as timestamp)")
        == 1
    )


def test_foreign_key_checks_share_one_table_scan(spark, sample_dir, plan_of):
    plan = plan_of(
        run_checks(
            SourceTables(spark, sample_dir),
            {"store_sales": [STORE_FOREIGN_KEY, PRODUCT_FOREIGN_KEY]},
        )
    )
    scans = re.findall(r"store_sales.parquet.*\nReadSchema: struct<(.*)>", plan)
    assert sorted(scans) == ["", "store_id:string,product_id:string"]


def test_date_filter_prunes_fact_table_partitions(spark, lake, plan_of):
    fact = lake.silver("sales_unified")
    fact.replace(create_df(spark, "sale_id string, sale_date date", [("A", MONDAY)]))
    assert re.search(
        r"PartitionFilters: .*sale_date#\d+ >= 2025-03-03",
        plan_of(between(fact.read(), MONDAY, MONDAY)),
    )


@pytest.fixture
def session(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_category_prediction_uses_skew_join_for_shared_feature(session, plan_of):
    catalog = session.range(0, 30_000, 1, 12).selectExpr(
        "string(id) AS product_id",
        "string(id % 3) AS category",
        "string(id % 997) AS product_name",
        "string(NULL) AS supplier",
        *(f"double(NULL) AS {name}" for name in ("unit_price", "unit_cost")),
    )
    predictions = predict_categories(catalog)
    assert len(predictions.collect()) == 30_000
    assert re.search(r"skew=true\).*\nLeft keys \[1\]: \[clue", plan_of(predictions))


def test_recommendations_use_skew_join_for_top_ranked_products(session, plan_of):
    sales = session.range(0, 30_000, 1, 12).selectExpr(
        "string(id) AS customer_id", "string(id % 50) AS product_id"
    )
    recommendations = recommend(
        sales,
        session.range(50).selectExpr("string(id) AS product_id", "'Home' AS category"),
        n=1,
    )
    assert len(recommendations.collect()) == 30_000
    assert re.search(
        r"skew=true\).*\nLeft keys \[2\]: \[chart", plan_of(recommendations)
    )


def test_hot_product_key_is_split_when_catalog_is_too_large_to_broadcast(session):
    sales = session.range(0, 90_000, 1, 12).selectExpr(
        "string(if(id % 3 = 0, 0, id % 997)) AS product_id", "rand(1) x"
    )
    catalog = session.range(997).selectExpr(
        "string(id) AS product_id", "id AS unit_cost"
    )
    joined = (
        with_product(sales, catalog, "unit_cost")
        .select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
    )
    assert joined.task.value_counts().max() < 10_000


def test_partition_count_scales_with_customer_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(customers, "PAIRS_PER_TASK", 4)
    for size in (1000, 3000):
        sales = spark.range(size).selectExpr(
            "id AS customer_id", "id % 3 AS region", "1 quantity", "1D total_amount"
        )
        plan = plan_of(customers.slicer_totals(sales, ["region"]))
        assert re.findall(r"hashpartitioning\(customer_id#\w+, (\d+)\)", plan) == [
            str(size // 2 + 1)
        ]


def test_null_profile_reads_one_column_per_scan(spark, sample_dir, plan_of):
    scans = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(QUERIES["dq_null_profile"](spark, sample_dir)),
    )
    assert len(scans) == 34 and not any("," in scan for scan in scans)


def count_first_partition_rows(df) -> int:
    """Count the rows of a single-partition input that remain in partition 0."""
    df.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return sum(
        row.task == 0
        for row in df.select(F.spark_partition_id().alias("task"), "*").collect()
    )


@pytest.fixture
def few_resends(session):
    """Build synthetic POS rows in one partition: 201 with unique IDs (one invalid), four with duplicate or blank IDs."""
    lines = [till_line(f"T{i}") for i in range(200)] + [
        till_line("invalid", quantity="0")
    ]
    lines += [
        till_line("resent", total_amount="7"),
        till_line("resent"),
        till_line(""),
        till_line(None),
    ]
    raw = tables(session, store_sales=lines)
    return materialize(raw["store_sales"].coalesce(1), "lines"), raw["store_master"]


def test_validation_shuffles_only_rows_with_duplicate_keys(few_resends, monkeypatch):
    sales, stores = few_resends
    validated_df = validate_rows(sales, STORE_SALES, stores, materialize)
    assert count_first_partition_rows(validated_df) == 201
    assert_same_rows(validated_df, validate_rows(sales, STORE_SALES, stores))
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert_same_rows(
        validated_df, validate_rows(sales, STORE_SALES, stores, materialize)
    )


def test_cleansing_shuffles_only_rows_with_duplicate_keys(few_resends, plan_of):
    sales, _ = few_resends
    cleaned_df = STORE_SALES.clean(sales, store=materialize)
    assert count_first_partition_rows(cleaned_df) == 200
    assert_same_rows(cleaned_df, STORE_SALES.clean(sales))
    assert (
        plan_of(STORE_SALES.clean(sales, store=materialize)).count("as timestamp)") == 2
    )


@pytest.mark.parametrize(
    ("most", "join"), [(50, "BroadcastHashJoin"), (49, "ShuffledHashJoin")]
)
def test_cost_lookup_avoids_sort_merge_join(
    session, sample_dir, plan_of, monkeypatch, most, join
):
    monkeypatch.setattr(gold, "MAX_BROADCAST_COSTS", most)
    costs = gold.product_costs(
        session.range(50).selectExpr(
            "string(id) AS product_id", "double(id) AS unit_cost"
        )
    )
    plan = plan_of(
        gold.sales_performance_daily(SalesModel.over(session, sample_dir).sales, costs)
    )
    assert re.findall(r"(\w+Join).*\nLeft keys \[1\]: \[product_id", plan) == [join]


def test_only_unmatched_foreign_keys_are_counted_per_load(session, plan_of):
    sales = session.range(60).selectExpr(
        "id % 2 AS load", "string(nullif(id % 6, 5)) AS product_id"
    )
    raw = {
        "store_sales": sales,
        "product_catalog": session.range(3).selectExpr("string(id) AS product_id"),
    }
    check_log = run_checks(raw, {"store_sales": [PRODUCT_FOREIGN_KEY]}, by=["load"])
    assert "bit_or" in plan_of(check_log)
    assert sorted(
        check_log.select("load", "records_checked", "records_failed").collect()
    ) == [(0, 30, 10), (1, 30, 20)]
