-- The eleven checks of a load, with the number of required columns and whether failures can block.
SELECT *
FROM (
    VALUES
        ('store_sales', 'required_columns_present', 6, true),
        ('store_sales', 'not_null_mandatory_fields', NULL, true),
        ('store_sales', 'referential_integrity_store_id', NULL, true),
        ('store_sales', 'referential_integrity_product_id', NULL, true),
        ('store_sales', 'non_negative_values', NULL, false),
        ('store_sales', 'duplicate_primary_key', NULL, false),
        ('online_sales', 'required_columns_present', 5, true),
        ('online_sales', 'not_null_mandatory_fields', NULL, true),
        ('online_sales', 'referential_integrity_product_id', NULL, true),
        ('online_sales', 'non_negative_values', NULL, false),
        ('online_sales', 'duplicate_primary_key', NULL, false)
) AS checks (dataset, check_name, required_columns, can_block)
