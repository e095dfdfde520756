"""Data quality check suites for the store and online sales feeds."""

from tillhouse.quality.checks import (
    ColumnTypes,
    ForeignKey,
    NonNegative,
    NotNull,
    RequiredColumns,
    Suites,
    UniqueKey,
)

POS_COLUMNS_CHECK = RequiredColumns(
    (
        "transaction_id",
        "store_id",
        "product_id",
        "quantity",
        "total_amount",
        "transaction_ts",
    )
)
ORDER_COLUMNS_CHECK = RequiredColumns(
    ("order_id", "product_id", "quantity", "order_total", "shipping_region")
)
STORE_FOREIGN_KEY = ForeignKey("store_id", "store_master")
PRODUCT_FOREIGN_KEY = ForeignKey("product_id", "product_catalog")

#: The eleven checks that gate a load's promotion to silver.
LOAD_CHECKS: Suites = {
    "store_sales": (
        POS_COLUMNS_CHECK,
        NotNull(("transaction_id", "store_id", "product_id")),
        STORE_FOREIGN_KEY,
        PRODUCT_FOREIGN_KEY,
        NonNegative(("quantity", "total_amount")),
        UniqueKey(("transaction_id",)),
    ),
    "online_sales": (
        ORDER_COLUMNS_CHECK,
        NotNull(("order_id", "product_id", "shipping_region")),
        PRODUCT_FOREIGN_KEY,
        NonNegative(("quantity", "order_total")),
        UniqueKey(("order_id",)),
    ),
}

#: The ten non-blocking checks logged during a full refresh.
REFRESH_CHECKS: Suites = {
    "store_sales": (
        POS_COLUMNS_CHECK,
        NotNull(("transaction_id", "store_id", "product_id")),
        STORE_FOREIGN_KEY,
        PRODUCT_FOREIGN_KEY,
        NonNegative(("quantity",)),
        UniqueKey(("transaction_id",)),
    ),
    "online_sales": (
        ORDER_COLUMNS_CHECK,
        NotNull(("order_id", "product_id")),
        PRODUCT_FOREIGN_KEY,
        UniqueKey(("order_id",)),
    ),
}

#: Expected inferred types for the raw string columns of both feeds.
SALES_TYPES_CHECK = ColumnTypes(
    {
        "quantity": "int",
        "unit_price": "double",
        "discount_pct": "double",
        "total_amount": "double",
        "order_total": "double",
        "transaction_ts": "timestamp",
        "order_ts": "timestamp",
        "is_returned": "int",
    }
)
