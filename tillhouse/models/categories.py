"""Predict product categories with leave-one-out naive Bayes on name, supplier and price features.

The model is a table of counts, so a product is excluded from its own training data by subtraction. A single pass
therefore imputes missing categories and produces an out-of-sample prediction for every labelled product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize

# Present on every product. It contributes no evidence and only adds the most frequent categories as candidates.
_BIAS_FEATURE = "*"

_FEATURES_SQL = rf"""array_compact(array_union(
    array(
        '{_BIAS_FEATURE}',
        'supplier:' || lower(supplier),
        'price:' || round(2 * log1p(unit_price)),
        'cost:' || round(2 * log1p(unit_cost))
    ),
    regexp_extract_all(lower(upper(coalesce(product_name, ''))), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)
))"""


def predict_categories(catalog: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """Return ``predicted_category`` for each silver catalog product; null if no other product has a category.

    ``smoothing`` is the pseudocount per feature, distributed according to the category priors. A feature adds
    nothing to the score of a category it never occurred in, so only observed feature-category pairs are joined.
    """
    products = materialize(
        catalog.filter("product_id IS NOT NULL").selectExpr(
            "product_id", "category", f"{_FEATURES_SQL} AS clues"
        ),
        "clues",
    )
    features = products.selectExpr("product_id", "category", "explode(clues) AS clue")
    feature_counts, num_labelled = _count_features(features)
    evidence_sql = f"log1p(seen / ({smoothing}D * size / ({num_labelled} - if(category <> '', 1, 0))))"
    scores = (
        features.join(feature_counts, "clue", "left")
        .withColumn("own", F.expr("int(category <=> candidate)"))
        .withColumns(
            {"seen": F.expr("seen - own"), "size": F.expr("nullif(size - own, 0)")}
        )
        .filter(f"seen > 0 OR clue = '{_BIAS_FEATURE}'")
        .groupBy("product_id", "category", "candidate", "size")
        # Sum scaled integers so that floating-point summation order cannot decide a near tie.
        .agg(
            F.expr(
                f"sum(if(clue = '{_BIAS_FEATURE}', 0, bigint({evidence_sql} * 1e9))) AS evidence"
            )
        )
    )
    prediction_sql = "min_by(candidate, struct(-evidence - bigint(ln(size) * 1e9), candidate)) FILTER (WHERE size > 0)"
    return scores.groupBy("product_id", "category").agg(
        F.expr(f"{prediction_sql} AS predicted_category")
    )


def _count_features(features: DataFrame) -> tuple[DataFrame, int]:
    """Return feature counts per candidate category, with category sizes, and the total number of labelled products."""
    labelled = features.filter("category <> ''").withColumnRenamed(
        "category", "candidate"
    )
    is_bias = F.col("clue") == _BIAS_FEATURE
    sizes = materialize(
        labelled.filter(is_bias).groupBy("candidate").agg(F.count("*").alias("size")),
        "category-sizes",
    )
    counts = (
        labelled.filter(~is_bias)
        .groupBy("clue", "candidate")
        .agg(F.count("*").alias("seen"))
        .join(sizes, "candidate")
    )
    # Without evidence, the most frequent category is predicted. Keep two, as leave-one-out can promote the second.
    top_categories = (
        sizes.orderBy(F.desc("size"), "candidate")
        .limit(2)
        .withColumn("clue", F.lit(_BIAS_FEATURE))
    )
    return (
        counts.unionByName(top_categories, allowMissingColumns=True),
        sizes.agg(F.sum("size")).first()[0] or 0,
    )
