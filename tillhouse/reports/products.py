"""Datasets for the product dashboard, computed from the product-level table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.labels import format_thousands
from tillhouse.functions.money import (
    MONEY_COMPONENTS,
    combine_money_components,
    money_product,
    split_money_components,
    safe_ratio,
)
from tillhouse.operators.frames import explode_records, combine_summaries
from tillhouse.operators.ranking import with_running_totals
from tillhouse.plans.gold import product_ranking_order
from tillhouse.reports import measures
from tillhouse.session import checkpoint


def _aggregate_revenue(products: DataFrame, *by: str) -> DataFrame:
    return products.groupBy(*by).agg(measures.product_revenue().alias("revenue"))


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue. Products with the same name are ranked separately."""
    top_n = products.orderBy(*product_ranking_order()).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*product_ranking_order())).alias("position"),
        "product_id",
        "product_name",
        "category",
        "revenue",
        format_thousands(F.col("revenue")).alias("revenue_label"),
    )


def top_names(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by revenue, including ties, overall and per category.

    Spark also applies the rank limit before the shuffle, so a category's task reads only each partition's top rows.
    """
    scopes = explode_records(
        [
            {"scope": "all", "category": None},
            {"scope": "category", "category": F.col("category")},
        ]
    )
    totals = _aggregate_revenue(
        products.select(scopes, "product_name", "revenue"),
        "scope",
        "category",
        "product_name",
    )
    ranked = totals.withColumn(
        "name_rank", measures.rank_with_ties("revenue", "scope", "category")
    )
    top_n = ranked.filter(F.col("name_rank") <= n)
    return top_n.withColumn(
        "top_names_revenue", measures.window_total("revenue", "scope", "category")
    )


def kpi_cards(products: DataFrame) -> DataFrame:
    """Return a single row of product KPIs, including the revenue of the top ten product names."""
    products = checkpoint(
        products.select(
            "category", "product_name", "revenue", "units_sold", "unique_customers"
        )
    )
    totals = products.agg(
        measures.product_revenue(),
        measures.product_units_sold(),
        measures.summed_customers(),
        measures.revenue_per_customer(),
    )
    top_overall = top_names(products).filter("scope = 'all'")
    return combine_summaries(
        totals, top_overall.agg(measures.product_revenue().alias("top_names_revenue"))
    )


def category_treemap(products: DataFrame) -> DataFrame:
    """Return revenue by category and sub-category, with its share of the category and sub-category totals."""
    return _aggregate_revenue(products, "category", "sub_category").withColumns(
        {
            "share_of_category": measures.share_of_total("revenue", "category"),
            "category_share": measures.share_of_total("revenue", "sub_category"),
        }
    )


def category_ranks(products: DataFrame) -> DataFrame:
    """Return revenue, units sold, revenue share and rank for each category."""
    categories = products.groupBy("category").agg(
        measures.product_revenue().alias("revenue"),
        measures.product_units_sold().alias("units_sold"),
    )
    return categories.withColumns(
        {
            "revenue_share": measures.share_of_total("revenue"),
            "category_rank": measures.rank_with_ties("revenue"),
        }
    )


def assign_abc_classes(
    products: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank all products and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    valid_products = products.filter("product_id IS NOT NULL").select(
        "product_id", "revenue"
    )
    components = dict(
        zip(MONEY_COMPONENTS, map(F.expr, split_money_components("revenue")))
    )
    ranked = with_running_totals(
        valid_products, product_ranking_order(), {"position": F.lit(1), **components}
    ).withColumns(
        {
            "before": combine_money_components(
                *(F.col(name) - row_value for name, row_value in components.items())
            ),
            "total": combine_money_components(
                *(f"{name}_overall" for name in MONEY_COMPONENTS)
            ),
        }
    )

    def is_below_threshold(pct: int) -> Column:
        return money_product("before", "100") < money_product("total", str(pct))

    return ranked.select(
        "product_id",
        "revenue",
        "position",
        safe_ratio(combine_money_components(*MONEY_COMPONENTS), "total").alias(
            "cumulative_share"
        ),
        F.when(is_below_threshold(a_pct), "A")
        .when(is_below_threshold(b_pct), "B")
        .otherwise("C")
        .alias("abc_class"),
    )
