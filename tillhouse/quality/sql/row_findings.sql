-- Every raw sales row once per row-level check, with whether it fails that check.
WITH flagged AS (
    SELECT
        'store_sales' AS dataset,
        load_date,
        coalesce(transaction_id, '') AS record_key,
        [transaction_id, store_id, product_id] AS mandatory,
        [quantity, total_amount] AS numbers,
        (store_id IN (SELECT store_id FROM store_master WHERE store_id <> '')) IS NOT TRUE AS unknown_store,
        (product_id IN (SELECT product_id FROM product_catalog WHERE product_id <> '')) IS NOT TRUE AS unknown_product
    FROM store_sales
    UNION ALL
    SELECT
        'online_sales',
        load_date,
        coalesce(order_id, ''),
        [order_id, product_id, shipping_region],
        [quantity, order_total],
        false,
        (product_id IN (SELECT product_id FROM product_catalog WHERE product_id <> '')) IS NOT TRUE
    FROM online_sales
)
SELECT
    dataset,
    load_date,
    record_key,
    unnest([
        'not_null_mandatory_fields', 'referential_integrity_store_id', 'referential_integrity_product_id',
        'non_negative_values', 'duplicate_primary_key'
    ]) AS check_name,
    unnest([
        list_bool_or([coalesce(trim(value, ' '), '') = '' FOR value IN mandatory]),
        unknown_store,
        unknown_product,
        list_bool_or([
            value = 'NaN'
                OR try_cast(regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) < 0
            FOR value IN numbers
        ]),
        false
    ]) AS fails
FROM flagged
