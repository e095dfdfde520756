"""Predict the return probability of online orders with logistic regression on features known at order time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.silver import with_product
from tillhouse.session import checkpoint

_FEATURES = ["category", "channel", "log_quantity", "log_unit_value"]
# Feature hashing needs no vocabulary, so unseen categories and channels can be scored and the model size is fixed.
_NUM_HASHED_FEATURES = 2**12
_MIN_PROBABILITY = 1e-6


def _with_features(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_product(orders, catalog, "category").selectExpr(
        "order_id",
        "is_returned",
        "category",
        "channel",
        "rint(ln(quantity) * 10) / 10 AS log_quantity",
        "rint(log1p(order_total / quantity) * 10) / 10 AS log_unit_value",
    )


def fit_return_model(orders: DataFrame, catalog: DataFrame) -> PipelineModel:
    """Train on silver orders where ``is_returned`` is 0 or 1. Use the model's ``save`` and ``load`` to persist it.

    Log features are rounded to one decimal place, so many orders share a feature vector. The orders are aggregated
    in a single scan, and the optimizer iterates over the distinct rows, weighted by count.
    """
    labelled_counts = (
        _with_features(orders.filter("is_returned IN (0, 1)"), catalog)
        .groupBy("is_returned", *_FEATURES)
        .count()
    )
    # Laplace smoothing: one featureless order per class keeps the fit defined when a class is missing.
    prior = orders.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS is_returned", "1L AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ),
        LogisticRegression(
            labelCol="is_returned", weightCol="count", regParam=1e-3, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(checkpoint(union_all([labelled_counts, prior])))


def score_returns(
    model: PipelineModel, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each silver order's ID, label and return probability, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped_probability = F.greatest(
        F.least(probability, F.lit(1 - _MIN_PROBABILITY)), F.lit(_MIN_PROBABILITY)
    )
    scored = model.transform(_with_features(orders, catalog))
    return scored.select(
        "order_id", "is_returned", clipped_probability.alias("return_probability")
    )
