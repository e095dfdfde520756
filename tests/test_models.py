"""Tests for model holdout accuracy, data leakage and behavior with limited training data."""

import random
import re
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.builders import create_df, order, product, tables
from tests.compare import assert_same_rows, values
from tillhouse.models import queries
from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import backtest
from tillhouse.models.recommendations import recommend
from tillhouse.models.returns import fit_return_model, score_returns
from tillhouse.models.segments import FEATURES, SegmentModel, fit_segments
from tillhouse.models.store_days import estimate_store_revenue
from tillhouse.plans.gold import daily_sales
from tillhouse.plans.model import SalesModel
from tillhouse.session import materialize

HOLDOUT_START_DATE = date(2025, 2, 1)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> SalesModel:
    return SalesModel.over(spark, sample_dir)


@pytest.fixture(scope="module")
def sales(sample):
    return materialize(sample.sales, "sales")


def test_segments_converge_beat_spend_tiers_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    segments = queries.customer_segments(
        spark, sample_dir, str(tmp_path / "segments.json")
    )
    customers = segments.toPandas().sort_values(["spend", "customer_id"])
    log_features = np.log1p(customers[list(FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = customers.segment.to_numpy() - 1

    def squared_distances(groups: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((points - points[groups == group].mean(0)) ** 2).sum(1)
                for group in range(5)
            ]
        )

    tiers = np.arange(len(points)) * 5 // len(points)
    assert set(labels) == set(range(5))
    assert np.mean(squared_distances(labels).argmin(0) == labels) >= 0.98
    assert (
        labels.choose(squared_distances(labels)).sum()
        < tiers.choose(squared_distances(tiers)).sum()
    )
    reloaded = SegmentModel.load(spark, str(tmp_path / "segments.json"))
    assert_same_rows(reloaded.assign(segments.drop("segment")), segments)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_segment_count_is_limited_by_distinct_profiles(spark, distinct):
    rows = [(f"C{i}", 0, 1, float(i if i < distinct else 0)) for i in range(200)]
    profiles = create_df(
        spark,
        "customer_id string, recency_days int, frequency bigint, spend double",
        rows,
    )
    assert set(values(fit_segments(profiles).assign(profiles), "segment")) == set(
        range(1, distinct + 1)
    )


def test_forecast_beats_seasonal_naive_baseline_without_holdout_leakage(sales):
    daily_df = daily_sales(sales)
    backtest_df = backtest(daily_df)
    holdout = backtest_df.toPandas()
    errors = (
        holdout[["forecast_revenue", "baseline_revenue"]]
        .sub(holdout.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert holdout.calendar_date.nunique() == 28
    assert holdout.forecast_revenue.between(0, 1e12).all()
    assert errors.forecast_revenue < errors.baseline_revenue
    scaled_revenue = F.col("gross_revenue") * F.when(
        F.col("sale_date") >= holdout.calendar_date.min(), 9
    ).otherwise(1)
    scaled_backtest_df = backtest(daily_df.withColumn("gross_revenue", scaled_revenue))
    assert_same_rows(
        scaled_backtest_df.drop("actual_revenue"), backtest_df.drop("actual_revenue")
    )


def test_return_scores_beat_base_rate_without_label_leakage(
    spark, sample_dir, sample, tmp_path
):
    scores = queries.return_propensity(
        spark, sample_dir, HOLDOUT_START_DATE, str(tmp_path / "model")
    )
    labelled = scores.where("is_returned IN (0, 1)").toPandas()
    train_df = sample.online_sales.where(F.col("sale_date") < HOLDOUT_START_DATE).where(
        "is_returned IN (0, 1)"
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(labelled.is_returned == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(labelled.return_probability) <= 0.95 * log_loss(
        train_df.agg(F.avg("is_returned")).first()[0]
    )
    relabelled = sample.online_sales.where(
        F.col("sale_date") >= HOLDOUT_START_DATE
    ).withColumn("is_returned", F.lit(1))
    rescored = score_returns(
        PipelineModel.load(str(tmp_path / "model")), relabelled, sample.catalog
    )
    assert_same_rows(rescored.drop("is_returned"), scores.drop("is_returned"))


def test_return_probability_is_nonzero_without_positive_labels(spark):
    model = SalesModel(
        tables(
            spark,
            online_sales=[order("A"), order("B", product_id="unlisted", channel=None)],
        )
    )
    scores = score_returns(
        fit_return_model(model.online_sales, model.catalog),
        model.online_sales,
        model.catalog,
    )
    assert [
        0 < probability < 0.5 for probability in values(scores, "return_probability")
    ] == [True, True]


def test_category_predictions_beat_majority_class_baseline(sample):
    labelled = predict_categories(sample.catalog).where("category <> ''").toPandas()
    baseline_error = 1 - labelled.category.value_counts(normalize=True).max()
    assert (
        labelled.category != labelled.predicted_category
    ).mean() <= baseline_error / 2


def test_category_prediction_excludes_own_label(spark):
    unlabelled = product(
        "C", category=None, product_name=None, supplier=None, unit_cost=None
    )
    for catalog, expected in [
        ([product("A"), unlabelled], [("A", None), ("C", "Home")]),
        (
            [product("A"), product("B", category="Toys", product_name="KETTLE")],
            [("A", "Toys"), ("B", "Home")],
        ),
    ]:
        predictions = predict_categories(
            SalesModel(tables(spark, product_catalog=catalog)).catalog
        )
        assert values(predictions, "product_id", "predicted_category") == expected


def test_expected_revenue_is_multiplicative_and_matches_store_and_day_totals(sales):
    estimates = estimate_store_revenue(sales).toPandas()
    for dimension in ("store_id", "sale_date"):
        sums = estimates.groupby(dimension)[["expected_revenue", "revenue"]].sum()
        assert np.allclose(sums.expected_revenue, sums.revenue, rtol=0.005, atol=0)
    pivoted = estimates.pivot(
        index="sale_date", columns="store_id", values="expected_revenue"
    )
    store_ratios = pivoted.div(pivoted[pivoted.count().idxmax()], axis=0)
    assert (store_ratios.max() / store_ratios.min()).max() == pytest.approx(1)


def test_recommendations_match_brute_force_top_n(spark):
    rng, prior = random.Random(4), 2.0
    category = {
        f"P{i:02}": rng.choice(["Home", "Toys", "Food", None]) for i in range(40)
    }
    history = {
        f"C{size}": set(rng.sample(sorted(category), size))
        for size in [*range(12), 38, 40]
    }
    purchase_rows = [
        (customer, item)
        for customer, items in history.items()
        for item in [*items, *items, "unlisted"]
    ]
    buyer_counts = Counter(item for items in history.values() for item in items)

    def score(items: set[str], item: str) -> float:
        category_items = {
            other for other in category if category[other] == category[item]
        }
        affinity = len(items & category_items) / sum(
            buyer_counts[other] for other in category_items
        )
        return (
            buyer_counts[item]
            * (affinity + prior / buyer_counts.total())
            / (len(items) + prior)
        )

    purchases = create_df(
        spark, "customer_id string, product_id string", [*purchase_rows, (None, "P00")]
    )
    actual = values(
        recommend(
            purchases,
            create_df(spark, "product_id string, category string", category.items()),
            5,
            prior,
        )
    )
    for customer, items in history.items():
        recommended = {
            item: value
            for customer_id, _, item, value in actual
            if customer_id == customer
        }
        top_scores = sorted(
            (score(items, item) for item in category.keys() - items), reverse=True
        )[:5]
        assert not recommended.keys() & items
        assert (
            list(recommended.values())
            == pytest.approx(top_scores)
            == [score(items, item) for item in recommended]
        )


def test_candidates_below_customer_score_threshold_are_not_shuffled(spark, capsys):
    # Each customer bought one product from each of eight large categories and a small one whose products all score higher.
    product_id_expr = "concat(id % 9, '-', id div 9 % if(id % 9 = 0, 20, 200))"
    sales = spark.range(9 * 200).selectExpr(
        "string(id div 9) AS customer_id", f"{product_id_expr} AS product_id"
    )
    recommendations = recommend(
        sales,
        sales.selectExpr("product_id", "left(product_id, 1) AS category").distinct(),
    )
    assert Counter(row.product_id[0] for row in recommendations.collect()) == {
        "0": 10 * 200
    }
    recommendations.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 20 * 200


def test_recommendations_beat_popularity_baseline_on_holdout(sample, sales):
    holdout_df = sales.where(F.col("sale_date") >= HOLDOUT_START_DATE)

    def count_hits(**options) -> int:
        recommendations = recommend(
            sales.where(F.col("sale_date") < HOLDOUT_START_DATE),
            sample.catalog,
            **options,
        )
        return recommendations.join(
            holdout_df, ["customer_id", "product_id"], "left_semi"
        ).count()

    assert count_hits() > 1.1 * count_hits(prior=1e9)
