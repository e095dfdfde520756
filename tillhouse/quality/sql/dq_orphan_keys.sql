-- The ids that sales use and master data lacks.
WITH used AS (
    SELECT 'store_sales' AS dataset, 'store_id' AS column_name, nullif(store_id, '') AS key_value, load_date
    FROM store_sales
    UNION ALL
    SELECT 'store_sales', 'product_id', nullif(product_id, ''), load_date FROM store_sales
    UNION ALL
    SELECT 'online_sales', 'product_id', nullif(product_id, ''), load_date FROM online_sales
), known AS (
    SELECT 'store_id' AS column_name, store_id AS key_value FROM store_master
    UNION ALL
    SELECT 'product_id', product_id FROM product_catalog
)
SELECT
    dataset, column_name, key_value, count(*) AS orphan_rows, min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM used ANTI JOIN known USING (column_name, key_value)
GROUP BY ALL
