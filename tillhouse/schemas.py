"""Schemas and constants shared by the source systems and reports."""

# Raw string columns for each dataset, in source order. The first column is the record key.
RAW_COLUMNS = {
    "store_sales": (
        "transaction_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "total_amount",
        "payment_method",
        "transaction_ts",
        "customer_id",
    ),
    "online_sales": (
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "shipping_region",
        "channel",
        "order_total",
        "order_ts",
        "customer_id",
        "is_returned",
    ),
    "product_catalog": (
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "unit_cost",
        "unit_price",
        "supplier",
        "launch_date",
    ),
    "store_master": (
        "store_id",
        "store_name",
        "region",
        "country",
        "store_type",
        "opened_date",
    ),
}

DATASETS = tuple(RAW_COLUMNS)
SALES_DATASETS = ("store_sales", "online_sales")

KEY_COLUMN = {dataset: columns[0] for dataset, columns in RAW_COLUMNS.items()}
TIME_COLUMN = {"store_sales": "transaction_ts", "online_sales": "order_ts"}
AMOUNT_COLUMN = {"store_sales": "total_amount", "online_sales": "order_total"}

# Sales channels in the conformed fact table.
IN_STORE = "In-Store"
ONLINE = "Online"
CHANNELS = (IN_STORE, ONLINE)

# Placeholder IDs sent by the POS and e-commerce systems for an unknown store or product.
PLACEHOLDER_STORE = "STR-9999"
PLACEHOLDER_PRODUCT = "PRD-999999"


def text_schema(dataset: str) -> str:
    """Return the dataset's DDL schema with every column typed as string."""
    return ", ".join(f"{column} string" for column in RAW_COLUMNS[dataset])


# Explicit schemas for the landed raw tables and the source files and API pages awaiting ingestion.
_EXPORT_FILES_SCHEMA = (
    "file_id bigint, load_date date, file_path string, content string"
)
SOURCE_SCHEMAS = {
    "store_sales": f"{text_schema('store_sales')}, load_date date",
    "online_sales": f"{text_schema('online_sales')}, load_date date",
    "product_catalog": text_schema("product_catalog"),
    "store_master": text_schema("store_master"),
    "pos_export_files": _EXPORT_FILES_SCHEMA,
    "order_api_pages": "page_id bigint, load_date date, body string",
    "catalog_export_files": _EXPORT_FILES_SCHEMA,
    "store_export_files": _EXPORT_FILES_SCHEMA,
}
