"""Market basket analysis of in-store sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.pairs import find_cooccurring_pairs
from tillhouse.session import checkpoint, materialize, run_concurrently


def affinity_pairs(store_sales_df: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift.

    A basket is the set of products that a known customer bought in one store at the same timestamp.
    """
    line_items_df = store_sales_df.filter(
        "customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    basket_items_df = materialize(
        line_items_df.select("store_id", "customer_id", "transaction_ts", "product_id")
        .distinct()
        .selectExpr(
            "struct(store_id, customer_id, transaction_ts) AS group",
            "product_id AS item",
        ),
        "baskets",
    )
    pairs_df, product_counts_df, basket_count = run_concurrently(
        store_sales_df.sparkSession,
        [
            lambda: find_cooccurring_pairs(basket_items_df).toDF(
                "product_a", "product_b", "pair_baskets"
            ),
            lambda: materialize(
                basket_items_df.groupBy("item").count(), "baskets-per-product"
            ),
            basket_items_df.select("group.*").distinct().count,
        ],
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            product_counts_df.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs_df.selectExpr(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        f"pair_baskets * {basket_count}D / (double(baskets_a) * baskets_b) AS lift",
    )


def affinity_groups(pairs_df: DataFrame, min_share_pct: int = 5) -> DataFrame:
    """Group products into connected components, each identified by its smallest product ID.

    A pair forms an edge if it appears in at least ``min_share_pct`` percent of each product's baskets.
    """
    strong_pairs_df = pairs_df.filter(
        f"pair_baskets * 100 >= greatest(baskets_a, baskets_b) * {min_share_pct}"
    )
    edges_df = checkpoint(strong_pairs_df.select("product_a", "product_b"))
    components_df = connected_components(edges_df, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    group_sizes_df = materialize(
        components_df.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group-sizes",
    )
    endpoints_df = edges_df.selectExpr(
        "explode(array(product_a, product_b)) AS product_id"
    )
    return (
        components_df.join(group_sizes_df, "group_id")
        .join(
            endpoints_df.groupBy("product_id").agg(F.count("*").alias("links")),
            "product_id",
        )
        .select("product_id", "group_id", "group_size", "links")
    )
