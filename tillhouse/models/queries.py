"""Named queries that train and apply each model using the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.categories import predict_categories
from tillhouse.models.forecast import backtest
from tillhouse.models.recommendations import recommend
from tillhouse.models.returns import fit_return_model, score_returns
from tillhouse.models.segments import build_customer_profiles, fit_segments
from tillhouse.models.store_days import estimate_store_revenue
from tillhouse.plans.model import SalesModel
from tillhouse.session import materialize, new_scratch_path


def customer_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Assign customers to five segments by recency, frequency and spend, and save the model to score new customers."""
    profiles = build_customer_profiles(SalesModel.over(spark, data_dir).sales)
    segment_model = fit_segments(profiles)
    segment_model.save(
        spark, model_path or f"{new_scratch_path(spark, 'model')}/segments.json"
    )
    return segment_model.assign(profiles)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last four weeks' forecast by region and channel against actuals and a naive baseline."""
    return backtest(SalesModel.over(spark, data_dir).daily_sales)


def return_propensity(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = date(2025, 2, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a model on orders before ``scored_from``, then predict return probabilities from that date on."""
    sales_model = SalesModel.over(spark, data_dir)
    orders = materialize(
        sales_model.online_sales.drop("customer_id", "order_ts", "shipping_region"),
        "orders",
    )
    return_model = fit_return_model(
        orders.filter(F.col("sale_date") < scored_from), sales_model.catalog
    )
    return_model.save(model_path or new_scratch_path(spark, "model"))
    return score_returns(
        return_model,
        orders.filter(F.col("sale_date") >= scored_from),
        sales_model.catalog,
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing product categories, with leave-one-out predictions for labelled products."""
    return predict_categories(SalesModel.over(spark, data_dir).catalog)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per known customer, based on purchases in both channels."""
    sales_model = SalesModel.over(spark, data_dir)
    return recommend(sales_model.sales, sales_model.catalog)


def store_day_expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily revenue with the revenue expected from its store and day factors."""
    return estimate_store_revenue(SalesModel.over(spark, data_dir).anonymous_sales)
