-- What becomes of each raw row: 'kept' or the reason for its rejection.
-- uses: store_sales_outcomes, online_sales_outcomes, product_catalog_outcomes, store_master_outcomes, conformed_sales
SELECT 'store_sales' AS dataset, transaction_id AS record_key, coalesce(broken_rule, 'duplicate_key') AS outcome
FROM store_sales_outcomes
WHERE broken_rule IS NOT NULL OR place > 1
UNION ALL
SELECT 'online_sales', order_id, coalesce(broken_rule, 'duplicate_key')
FROM online_sales_outcomes
WHERE broken_rule IS NOT NULL OR place > 1
UNION ALL
SELECT if(channel = 'Online', 'online_sales', 'store_sales'), sale_id, if(has_region, 'kept', 'region_guard')
FROM conformed_sales
UNION ALL
SELECT 'product_catalog', product_id, coalesce(broken_rule, if(place > 1, 'duplicate_key', 'kept'))
FROM product_catalog_outcomes
UNION ALL
SELECT 'store_master', store_id, if(place > 1, 'duplicate_key', 'kept')
FROM store_master_outcomes
