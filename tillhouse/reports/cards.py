"""Display labels for the KPI cards on the sales, product and region dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import (
    format_count,
    format_dollars,
    format_millions,
    format_percent,
)
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators.frames import explode_records, union_all


def kpi_labels(
    sales_cards: DataFrame, product_cards: DataFrame, region_cards: DataFrame
) -> DataFrame:
    """Format the ``kpi_cards`` of the three pages as ten (page, card, label) rows.

    Ratios are recomputed from their exact numerators and denominators so that they round half up correctly.
    """
    revenue = F.col("total_revenue")
    pages = {
        "sales": (
            sales_cards,
            {
                "total_revenue": format_millions(revenue),
                "total_transactions": format_count(F.col("total_transactions")),
                "avg_order_value": format_dollars(
                    rounded_ratio(revenue, "total_transactions", 0)
                ),
                "online_revenue_share": format_percent(
                    F.col("online_revenue"), revenue, 1
                ),
            },
        ),
        "product": (
            product_cards,
            {
                "product_revenue": format_millions(F.col("product_revenue")),
                "product_units_sold": format_count(F.col("product_units_sold")),
                "summed_customers": format_count(F.col("summed_customers")),
            },
        ),
        "region": (
            region_cards,
            {
                "regions_covered": F.col("regions_covered").cast("string"),
                "top_region": F.col("top_region"),
                "avg_transaction_value": format_dollars(F.col("avg_transaction_value")),
            },
        ),
    }
    return union_all(
        cards.select(
            explode_records(
                {"page": page, "card": card, "label": label}
                for card, label in labels.items()
            )
        )
        for page, (cards, labels) in pages.items()
    )
