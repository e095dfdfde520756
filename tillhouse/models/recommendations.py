"""Recommend products based on customer category affinity and product popularity within each category.

A product's score is the probability that it is the customer's next new product::

    (owned in its category * its share of the category's buyers + prior * its share of all buyers) / (owned + prior)

Within a category, and across all categories the customer has not bought from, score order matches popularity order.
The top ``n`` unpurchased products are therefore within the top ``n + owned`` entries of a few popularity rankings,
so the cost of an exact result scales with purchases rather than with customers times products.

Each of those rankings has ``n`` unpurchased products that score at least as high as its cutoff rank. The highest
cutoff score is a per-customer lower bound, and candidates below it are pruned before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_range
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize

# Prefix category ranking keys so they cannot collide with the overall ranking key.
_CATEGORY_RANKING_KEY = "'category:' || coalesce(category, '')"
_OVERALL_RANKING_KEY = "'all'"

# Entries per page when joining customers to rankings.
_PAGE_SIZE = 32


def recommend(
    sales: DataFrame, catalog: DataFrame, n: int = 10, prior: float = 8.0
) -> DataFrame:
    """Return each known customer's top ``n`` unpurchased products, among catalog products with at least one buyer.

    ``prior`` is the purchase count at which a customer's category affinity and overall popularity have equal weight.
    """
    products = catalog.selectExpr("product_id", f"{_CATEGORY_RANKING_KEY} AS shelf")
    purchases = (
        sales.filter("customer_id IS NOT NULL")
        .select("customer_id", "product_id")
        .distinct()
    )
    owned_products = materialize(
        purchases.join(products, "product_id", "left"), "owned-products"
    )
    rankings = _rank_by_popularity(owned_products)

    affinities = (
        owned_products.selectExpr(
            "customer_id",
            "shelf",
            f"explode(array_compact(array(shelf, {_OVERALL_RANKING_KEY}))) AS chart",
        )
        .groupBy("customer_id", "chart")
        .agg(F.count("shelf").alias("owned_here"))
        .withColumn(
            "owned", F.max("owned_here").over(Window.partitionBy("customer_id"))
        )
    )
    affinity_sql = f"if(chart = {_OVERALL_RANKING_KEY}, 0, owned_here) * chart_share"
    score = F.expr(f"({affinity_sql} + {prior}D * overall_share) / (owned + {prior}D)")
    max_rank_sql = f"owned_here + {n}"
    lower_bounds = (
        affinities.withColumn("place", F.expr(max_rank_sql))
        .join(rankings, ["chart", "place"], "left")
        .select(*affinities.columns, score.alias("floor"))
        .withColumn("floor", F.max("floor").over(Window.partitionBy("customer_id")))
    )
    pages = rankings.groupBy(
        "chart", F.expr(_page_number_sql("place")).alias("page")
    ).agg(
        F.collect_list(
            F.struct("place", "product_id", "chart_share", "overall_share")
        ).alias("entries")
    )
    scored = (
        explode_range(lower_bounds, _page_number_sql(max_rank_sql), "page")
        .join(pages, ["chart", "page"])
        .select(*lower_bounds.columns, F.inline("entries"))
        .withColumn("score", score)
        .filter(f"place <= {max_rank_sql} AND (floor IS NULL OR score >= floor)")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(owned_products, ["customer_id", "product_id"], "left_anti")
    )
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return scored.select(
        "customer_id", position.alias("position"), "product_id", "score"
    ).filter(F.col("position") <= n)


def _page_number_sql(rank_sql: str) -> str:
    return f"({rank_sql} + {_PAGE_SIZE - 1}) div {_PAGE_SIZE}"


def _rank_by_popularity(owned_products: DataFrame) -> DataFrame:
    """Compute each product's popularity rank and share of buyers, both within its category and overall."""
    catalog_purchases = owned_products.filter("shelf IS NOT NULL")
    buyer_counts = (
        catalog_purchases.groupBy("product_id", "shelf")
        .agg(F.count("*").alias("buyers"))
        .selectExpr(
            "product_id",
            "buyers",
            f"explode(array(shelf, {_OVERALL_RANKING_KEY})) AS chart",
        )
    )
    order_by = [F.desc("buyers"), F.col("product_id")]
    ranked = with_running_totals(
        buyer_counts,
        order_by,
        {"place": F.lit(1), "chart_buyers": F.col("buyers")},
        ["chart"],
    )
    rankings = ranked.selectExpr(
        "chart",
        "place",
        "product_id",
        "buyers / chart_buyers_overall AS chart_share",
        f"try_divide(buyers, {catalog_purchases.count()}) AS overall_share",
    )
    return materialize(rankings, "charts")
